"""Approximate jobs stay within their stated error bounds, checked against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from millrace.operators import approximate as operators
from millrace.operators import text
from millrace.plans import approximate


def exact_counts(spark, base):
    lines = spark.read.parquet(os.path.join(base, "text_lines.parquet"))
    return {r["word"]: r["n"] for r in text.word_count(lines, "line").collect()}


def test_distinct_words_and_top_words(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    counts = exact_counts(spark, base)
    total = sum(counts.values())
    row = approximate.approx_distinct_words(spark, base).collect()[0]
    assert row["tokens"] == total
    assert abs(row["words"] - len(counts)) <= 0.02 * len(counts)

    top = approximate.approx_top_words(spark, base).orderBy("position").collect()
    eps_t = 1e-4 * total
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    returned = {r["word"] for r in top}
    assert [r["position"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r["n_est"] - counts[r["word"]]) <= eps_t
        assert counts[r["word"]] >= hundredth - 2 * eps_t
    for w, n in counts.items():
        if n > hundredth + 2 * eps_t:
            assert w in returned


def test_distinct_ips_per_member(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    log = spark.read.parquet(os.path.join(base, "access_log.parquet")).where(F.col("name").isNotNull())
    exact = {r["name"]: r["ips"] for r in log.groupBy("name").agg(
        F.count_distinct(F.when(F.col("ip") != "", F.col("ip"))).alias("ips")).collect()}
    est = {r["name"]: r["ips_est"] for r in approximate.approx_distinct_ips_per_member(spark, base).collect()}
    assert set(est) == set(exact)
    for name, n in exact.items():
        assert abs(est[name] - n) <= max(0.05 * n, 3)


def test_small_groups_are_counted_exactly(spark):
    df = spark.range(2000).selectExpr("concat('g', id % 40) g", "if(id < 40, null, concat('v', id)) v")
    found = operators.distinct_per_group(df.union(df), "g", F.col("v"), "n").collect()
    assert len(found) == 40 and {r["n"] for r in found} == {49}


def test_no_sketch_is_kept_for_each_log_row(spark, data_dir):
    plan = approximate.approx_distinct_ips_per_member(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line or "hll_sketch_agg" in line]
    assert sketches and not any("log_id" in line for line in sketches)


def test_sample_size(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    lines = spark.read.parquet(os.path.join(base, "text_lines.parquet"))
    from millrace.operators.approximate import seeded_sample

    n = lines.count()
    kept = seeded_sample(lines, 0.01, 42, ["file_name", "line_no"]).count()
    assert abs(kept - 0.01 * n) <= 0.01 * (0.01 * n) + 100
    first = approximate.sampled_word_count_ranking(spark, base).collect()
    assert first == approximate.sampled_word_count_ranking(spark, base).collect()
    assert all(r["n_est"] == 100 * r["n_sample"] for r in first)
