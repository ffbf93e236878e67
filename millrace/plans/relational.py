"""Relational jobs over members, the access log, customers, events, orders and line items.

Names compare exactly everywhere: case and leading or trailing blanks
matter, and a null name matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import relational as ops
from millrace.plans.common import in_period, load
from millrace.sources.delimited import write_delimited

LOG_COLUMNS = ["log_id", "action", "ip", "path", "ts", "received_at"]
JANUARY = ("2026-01-01 00:00:00", "2026-02-01 00:00:00")


def joined_member_log(members: DataFrame, log: DataFrame) -> DataFrame:
    """Members joined to their log rows on the exact name, many-to-many.

    The log is the large, skewed side (service accounts write a large share
    of it), so its hot names are split across tasks.
    """
    return ops.equi_join(members.select("name", "age", "state"), log.select("name", *LOG_COLUMNS), "name",
                         skewed_side="right")


def member_log_join(spark: SparkSession, base: str) -> DataFrame:
    """Every (member row, log row) pair with equal names, all attributes of both."""
    return joined_member_log(load(spark, base, "members"), load(spark, base, "access_log"))


def member_log_join_skewed(spark: SparkSession, base: str) -> DataFrame:
    """Members joined to the gateway log, of which one name holds a third: its rows are shared among several tasks."""
    log = load(spark, base, "gateway_log", ["name", "log_id", "action", "ip"])
    return ops.equi_join(load(spark, base, "members", ["name", "age", "state"]), log, "name", skewed_side="right")


def run_member_log_join(spark: SparkSession, members_path: str, log_path: str, output_path: str) -> None:
    """Write the member/log join as tab-separated lines, key first."""
    joined = joined_member_log(spark.read.parquet(members_path), spark.read.parquet(log_path))
    write_delimited(joined, output_path)


def log_name_ip_projection(spark: SparkSession, base: str) -> DataFrame:
    """``name:ip`` for every log row; a null field is written as the empty string."""
    log = load(spark, base, "access_log", ["name", "ip"])
    return ops.project_columns(log, ["name", "ip"], join_with=":", name="value")


def run_log_name_ip_projection(spark: SparkSession, log_path: str, output_path: str) -> None:
    """Write ``name:ip`` for every log row as text lines; fail if ``output_path`` exists."""
    log = spark.read.parquet(log_path)
    write_delimited(ops.project_columns(log, ["name", "ip"], join_with=":", name="value"), output_path)


def _member_names(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "members", ["name"])


def _january_log_names(spark: SparkSession, base: str) -> DataFrame:
    log = load(spark, base, "access_log", ["name", "ts"])
    return log.where(in_period("ts", *JANUARY) & F.col("name").isNotNull()).select("name")


def active_member_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct member names that also appear in the January log."""
    return ops.set_intersect(_member_names(spark, base), _january_log_names(spark, base))


def inactive_member_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct member names without a January log row."""
    return ops.set_difference(_member_names(spark, base), _january_log_names(spark, base))


def active_member_names_exact_counts(spark: SparkSession, base: str) -> DataFrame:
    """Names occurring exactly twice in the member list plus the distinct January log names."""
    return ops.set_intersect(_member_names(spark, base), _january_log_names(spark, base).distinct(),
                             exact_counts=True)


def inactive_member_names_exact_counts(spark: SparkSession, base: str) -> DataFrame:
    """Names stored exactly once among members and never in the January log."""
    return ops.set_difference(_member_names(spark, base), _january_log_names(spark, base), exact_counts=True)


def unknown_log_names(spark: SparkSession, base: str) -> DataFrame:
    """Log names that no member holds, with their number of distinct log rows."""
    log = load(spark, base, "access_log", ["name", "log_id"]).where(F.col("name").isNotNull())
    names = ops.set_difference(log.select("name"), _member_names(spark, base))
    per_name = log.groupBy("name").agg(F.count_distinct("log_id").alias("rows"))
    return per_name.join(names, "name", "left_semi")


def member_actions_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Joined member activity per (state, action): joined rows and distinct names."""
    joined = joined_member_log(load(spark, base, "members"), load(spark, base, "access_log"))
    return joined.groupBy("state", "action").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("name").alias("members")
    )


def customer_event_join(spark: SparkSession, base: str) -> DataFrame:
    """Customers joined to their events on ``c_custkey = user_id``."""
    customers = load(spark, base, "customer", ["c_custkey", "c_name", "c_nationkey"])
    events = load(spark, base, "events", ["user_id", "event_id", "ts", "event_type", "value"])
    events = events.withColumnRenamed("user_id", "c_custkey")
    return ops.equi_join(customers, events, "c_custkey", skewed_side="right")


def repeat_customer_sets(spark: SparkSession, base: str) -> DataFrame:
    """Customers ordering in 1995, marked ``both`` when they also ordered in 1996.

    The intersection (``both``) and the difference (``only_1995``) of the two
    customer sets come out of a single grouped pass over both years' orders
    instead of two separate set operations.
    """
    orders = load(spark, base, "orders", ["o_custkey", "o_orderdate"])
    both_years = orders.where(in_period("o_orderdate", "1995-01-01 00:00:00", "1997-01-01 00:00:00")
                              & F.col("o_custkey").isNotNull())
    is_1995 = F.col("o_orderdate") < F.lit("1996-01-01 00:00:00").cast("timestamp_ntz")
    flags = both_years.groupBy("o_custkey").agg(
        F.max(is_1995).alias("in_r"), F.max(~is_1995).alias("in_t")
    )
    return flags.where("in_r").select(
        "o_custkey", F.when(F.col("in_t"), F.lit("both")).otherwise(F.lit("only_1995")).alias("kind")
    )


def lineitem_secondary_sort(spark: SparkSession, base: str) -> DataFrame:
    """All line items' (supplier, part) keys, sorted by supplier then part, nulls last."""
    items = load(spark, base, "lineitem", ["l_suppkey", "l_partkey"])
    return ops.secondary_sort(items, "l_suppkey", "l_partkey", nulls_last=True)


def member_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Member deliveries merged into a table keyed by name, a later delivery replacing an earlier one.

    Deliveries are ranked by the time their file was written, the file's name
    and the position in it, so a conflicting re-delivery of a name replaces the
    first one.
    """
    deliveries = load(spark, base, "members").select("name", "age", "state", F.struct(
        "_metadata.file_modification_time", "_metadata.file_name", "_metadata.row_index").alias("delivery"))
    empty = spark.createDataFrame([], "name string, age int, state string")
    return ops.upsert_by_key(empty, deliveries, ["name"], "delivery")
