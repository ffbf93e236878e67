"""Approximate jobs for quick looks at very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import approximate as ops
from millrace.operators import text
from millrace.plans.common import load

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct tokens (within 2 %) and the exact token count of all lines."""
    return ops.distinct_and_total_tokens(load(spark, base, "text_lines", ["line"], spread=True), "line")


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent words from bounded per-partition summaries."""
    return ops.top_words(load(spark, base, "text_lines", ["line"], spread=True), "line", 100, 1e-4)


def approx_distinct_ips_per_member(spark: SparkSession, base: str) -> DataFrame:
    """Per log name: estimated distinct addresses and the exact number of distinct log rows."""
    log = load(spark, base, "access_log", ["name", "ip", "log_id"]).where(F.col("name").isNotNull())
    return ops.distinct_per_group(log, "name", F.when(F.col("ip") != "", F.col("ip")), "ips_est").join(
        log.select("name", "log_id").distinct().groupBy("name").agg(F.count("log_id").alias("rows")), "name")


def sampled_word_count_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Word counts from a seeded 1 % sample of lines, scaled up by 100."""
    lines = load(spark, base, "text_lines", ["file_name", "line_no", "line"], spread=True)
    sample = ops.seeded_sample(lines, SAMPLE_FRACTION, SAMPLE_SEED, ["file_name", "line_no"])
    counts = text.word_count(sample, "line", count_col="n_sample")
    return counts.select("word", "n_sample", ops.scaled("n_sample", SAMPLE_FRACTION).alias("n_est")).orderBy(
        F.col("n_est").desc(), F.col("word").asc())


def approx_member_log_join_counts(spark: SparkSession, base: str) -> DataFrame:
    """Joined-row counts per member state, computed without materialising the join.

    Log rows are counted per name first (a partial aggregate, so hot names
    cost one row per task), then the per-name counts meet the member table;
    the result is the exact count at the price of an estimate.
    """
    per_name = load(spark, base, "access_log", ["name"]).where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"))
    members = load(spark, base, "members", ["name", "state"])
    return members.join(per_name, "name").groupBy("state").agg(F.sum("rows").cast("long").alias("n_est"))
