"""Approximate statistics with stated error bounds: distinct counts, heavy hitters, samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import frequent
from millrace.functions.text import word_tokens


def distinct_and_total_tokens(lines: DataFrame, text_col: str, rsd: float = 0.005) -> DataFrame:
    """``(words, tokens)``: HyperLogLog++ estimate of distinct tokens and the exact token count."""
    tokens = lines.select(F.explode(word_tokens(F.col(text_col))).alias("w"))
    return tokens.agg(F.approx_count_distinct("w", rsd).alias("words"), F.count(F.lit(1)).alias("tokens"))


def distinct_per_group(df: DataFrame, group: str, value: Column, output: str) -> DataFrame:
    """Estimated number of distinct non-null strings ``value`` in each group, within about 1 %.

    A sketch holds the few values of a small group as they are and grows to
    16 KB for a large one, so millions of small groups take little memory.
    """
    sketches = df.groupBy(group).agg(F.hll_sketch_agg(value, 14).alias("_sketch"))
    return sketches.select(group, F.hll_sketch_estimate("_sketch").alias(output))


def top_words(lines: DataFrame, text_col: str, top: int = 100, eps: float = 1e-4) -> DataFrame:
    """The ``top`` most frequent tokens with counts undercounted by at most ``eps`` times all tokens.

    Each partition keeps a Misra-Gries summary of ``2/eps`` counters, so its
    memory is bounded whatever the vocabulary; the summaries are merged with a
    group-by sum and the best ``top`` are kept.
    """
    capacity = int(math.ceil(2.0 / eps))
    summaries = lines.select(F.col(text_col).alias("line")).mapInPandas(
        lambda it: frequent.summarise_tokens(it, "line", capacity), "word string, n long, seen long")
    merged = summaries.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("n_est"))
    order = [F.col("n_est").desc(), F.col("word").asc()]
    best = merged.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "word", "n_est")


def seeded_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Rows kept with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the seed and the key values, not on how the
    input is split into partitions, so the same sample comes back every run.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(buckets))
    return df.where(h < F.lit(int(round(fraction * buckets))))


def scaled(col: str, fraction: float) -> Column:
    return (F.col(col) * F.lit(int(round(1 / fraction)))).cast("long")
