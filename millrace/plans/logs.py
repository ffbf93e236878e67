"""Access-log jobs: clean loading, activity summaries, late rows and timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import logs as ops
from millrace.operators.relational import secondary_sort
from millrace.plans.common import load

LOG_COLUMNS = ["log_id", "name", "action", "ip", "path", "ts", "received_at"]


def access_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Usable log rows, one per log id: rows with a null name or ts are quarantined."""
    usable, _ = ops.split_usable(load(spark, base, "access_log", LOG_COLUMNS), ["name", "ts"])
    return ops.dedupe_by_id(usable)


def run_access_log_ingest(spark: SparkSession, log_path: str, table_path: str, quarantine_path: str) -> None:
    """Load the raw log into a clean table, idempotently.

    Log ids already present in the table are skipped, so running the load
    again on the same input leaves the table unchanged.  Quarantined rows are
    appended to their own table the same way.
    """
    raw = ops.dedupe_by_id(spark.read.parquet(log_path).select(*LOG_COLUMNS))
    usable, quarantined = ops.split_usable(raw, ["name", "ts"])
    for df, path in ((usable, table_path), (quarantined, quarantine_path)):
        fresh = df
        try:
            existing = spark.read.parquet(path).select("log_id")
            fresh = df.join(existing, "log_id", "left_anti")
        except Exception as exc:  # first load: the table does not exist yet
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
        fresh.write.mode("append").parquet(path)


def late_log_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct log rows that arrived at least one hour after their event time."""
    log = load(spark, base, "access_log", ["log_id", "name", "ts", "received_at"])
    log = ops.dedupe_by_id(log.where(F.col("ts").isNotNull()))
    out = log.select("log_id", "name", "ts", "received_at", ops.delay_seconds().alias("delay_seconds"))
    return out.where(F.col("delay_seconds") >= 3600)


def member_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per log name: distinct log rows, distinct addresses, first and last event time."""
    log = load(spark, base, "access_log", ["log_id", "name", "ip", "ts"]).where(F.col("name").isNotNull())
    log = ops.dedupe_by_id(log)
    ip = F.when(F.col("ip") != "", F.col("ip"))
    return log.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(ip).alias("ips"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def member_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Each name's distinct events together, in event-time order (nulls last), then by id."""
    log = load(spark, base, "access_log", ["name", "ts", "log_id", "action"]).where(F.col("name").isNotNull())
    log = ops.dedupe_by_id(log)
    return secondary_sort(log, "name", ["ts", "log_id"], nulls_last=True)


def log_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each name's log events split into sessions, a new one after more than 30 minutes without an event."""
    return ops.sessions(load(spark, base, "access_log", ["log_id", "name", "ts"]).dropDuplicates(["log_id"]))
