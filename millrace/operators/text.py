"""Word statistics: counts, ranking and inverted indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import index_terms, word_tokens


def word_count(df: DataFrame, text_col: str = "text", word_col: str = "word", count_col: str = "n",
               by: list[str] | None = None) -> DataFrame:
    """Occurrences of each whitespace-separated token (optionally per ``by`` group).

    Tokens are exploded inside one scan stage and counted with a partial
    aggregate before the shuffle, so a very common word costs one row per
    task, not one row per occurrence.
    """
    by = by or []
    tokens = df.select(*by, F.explode(word_tokens(F.col(text_col))).alias(word_col))
    return tokens.groupBy(*by, word_col).agg(F.count(F.lit(1)).alias(count_col))


def word_frequency_rank(counts: DataFrame, word_col: str = "word", count_col: str = "n") -> DataFrame:
    """Counts in descending order, ties by word in binary order; count column first."""
    return counts.select(count_col, word_col).orderBy(F.col(count_col).desc(), F.col(word_col).asc())


def inverted_index_pairs(df: DataFrame, id_col: str, text_col: str, term_col: str = "term",
                         id_alias: str | None = None) -> DataFrame:
    """Distinct ``(term, id)`` pairs: the index without materialising posting lists."""
    out_id = id_alias or id_col
    pairs = df.select(F.explode(index_terms(F.col(text_col))).alias(term_col), F.col(id_col).alias(out_id))
    return pairs.where(F.col(out_id).isNotNull()).distinct()


def inverted_index(df: DataFrame, id_col: str, text_col: str, term_col: str = "term",
                   ids_col: str = "doc_ids") -> DataFrame:
    """For every term, the sorted distinct ids of the rows whose text contains it.

    Sets are built partially per task before the shuffle, so each task sends
    one set per term it saw.  A term's final list is as long as its posting
    list; for terms too common for one value use :func:`inverted_index_pairs`.
    """
    terms = df.select(F.explode(index_terms(F.col(text_col))).alias(term_col), F.col(id_col))
    return terms.groupBy(term_col).agg(F.array_sort(F.collect_set(F.col(id_col))).alias(ids_col))


def document_frequency(pairs: DataFrame, term_col: str = "term", count_col: str = "files") -> DataFrame:
    """Number of distinct ids per term from :func:`inverted_index_pairs`, most common first."""
    counts = pairs.groupBy(term_col).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(term_col).asc())
