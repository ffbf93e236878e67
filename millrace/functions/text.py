"""Tokenisers for the word statistics.

Two token rules are in use and they differ on purpose:

* word counting splits on the five classic whitespace characters - space,
  tab, line feed, carriage return and form feed - and on nothing else (a
  vertical tab or a no-break space stays inside a token);
* the inverted index splits on space, carriage return and line feed only, so
  tabs and form feeds stay inside its terms.

Both keep case, punctuation and Unicode exactly and never yield an empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of word-count tokens: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"
# Separators of inverted-index terms: space, carriage return, line feed.
TERM_SEPARATORS = "[ \\r\\n]+"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_tokens(text: Column | str, separators: str = WORD_SEPARATORS) -> Column:
    """Array of the non-empty runs of ``text`` between ``separators``; null text gives null."""
    return F.filter(F.split(_as_column(text), separators), lambda token: token != F.lit(""))


def word_tokens(text: Column | str) -> Column:
    return split_tokens(text, WORD_SEPARATORS)


def index_terms(text: Column | str) -> Column:
    return split_tokens(text, TERM_SEPARATORS)
