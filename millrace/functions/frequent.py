"""Mergeable frequent-item summaries (Misra-Gries) for bounded-memory heavy hitters.

A summary with ``m`` counters undercounts any item by at most ``T / (m + 1)``
where ``T`` is the number of items it has seen, and never overcounts.
Summaries of disjoint parts of the input add up, and the bounds add up
with them, so per-partition summaries can be merged by a plain group-by sum.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

# Ship this module with the functions that use it (workers need only pandas).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Separators of word-count tokens: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = "[ \t\n\r\f]+"


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest count from all."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def summarise_tokens(batches: Iterator[pd.DataFrame], column: str, capacity: int) -> Iterator[pd.DataFrame]:
    """One Misra-Gries summary of the tokens of ``column`` over all batches of a partition."""
    summary = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        tokens = batch[column].dropna().str.split(WORD_SEPARATORS, regex=True).explode()
        tokens = tokens[tokens.notna() & (tokens != "")]
        total += len(tokens)
        counts = tokens.value_counts()
        summary = _prune(summary.add(counts, fill_value=0).astype("int64"), capacity)
    out = pd.DataFrame({"word": summary.index.astype(str), "n": summary.to_numpy(dtype="int64")})
    yield out.assign(seen=0)
    yield pd.DataFrame({"word": [None], "n": [0], "seen": [total]})
