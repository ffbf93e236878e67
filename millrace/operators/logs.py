"""Access-log hygiene: de-duplication of re-delivered rows, quarantine and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_by_id(df: DataFrame, id_col: str = "log_id") -> DataFrame:
    """One row per id; rows sharing an id are identical copies, so any copy will do."""
    return df.dropDuplicates([id_col])


def split_usable(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(usable, quarantined)``: rows with a null in any ``required`` column are quarantined."""
    ok = None
    for c in required:
        cond = F.col(c).isNotNull()
        ok = cond if ok is None else ok & cond
    return df.where(ok), df.where(~ok)


def as_utc(column: str) -> F.Column:
    """A timestamp without time zone read as UTC, whatever the session's time zone."""
    return F.concat(F.col(column).cast("timestamp_ntz").cast("string"), F.lit("Z")).cast("timestamp")


def delay_seconds(ts: str = "ts", received: str = "received_at") -> F.Column:
    """Whole seconds from ``ts`` to ``received``, rounded down."""
    micros = F.unix_micros(as_utc(received)) - F.unix_micros(as_utc(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def sessions(events: DataFrame, name_col: str = "name", ts_col: str = "ts", minutes: int = 30) -> DataFrame:
    """``(name, session_no, start_ts, end_ts, events)``: each name's events, parted where none came for over ``minutes``.

    Events in one slot of ``minutes`` are never parted, so they are aggregated
    first, wherever they are stored.  Only slots are put in order, and a name
    has no more of these than its time span allows, however many its events.
    """
    slot = F.floor(F.unix_seconds(F.col(ts_col).cast("timestamp")) / (60 * minutes))
    slots = events.where(F.col(name_col).isNotNull() & F.col(ts_col).isNotNull()).groupBy(F.col(name_col).alias("name"), slot.alias("slot")).agg(
        F.min(ts_col).alias("first"), F.max(ts_col).alias("last"), F.count(F.lit(1)).alias("events"))
    order = Window.partitionBy("name").orderBy("slot")
    new = F.when(F.col("first") - F.lag("last").over(order) <= F.expr(f"interval {minutes} minutes"), 0).otherwise(1)
    return slots.withColumn("new", new).withColumn("session_no", F.sum("new").over(order)).groupBy("name", "session_no").agg(
        F.min("first").alias("start_ts"), F.max("last").alias("end_ts"), F.sum("events").alias("events"))
