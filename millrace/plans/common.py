"""Helpers shared by the job plans."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import ensure_parallelism
from millrace.sources.tables import read_table

SQL_DIR = os.path.dirname(__file__)


def load(spark: SparkSession, base: str, name: str, columns: list[str] | None = None,
         spread: bool = False) -> DataFrame:
    """Read a table; with ``spread`` make sure per-row work uses every core."""
    df = read_table(spark, base, name, columns)
    return ensure_parallelism(df) if spread else df


def ts_literal(text: str) -> Column:
    """A timestamp without time zone, e.g. ``ts_literal('2026-01-01 00:00:00')``."""
    return F.lit(text).cast("timestamp_ntz")


def in_period(col: str, start: str, end: str) -> Column:
    """``start <= col < end`` on a timestamp without time zone; null is outside."""
    return (F.col(col) >= ts_literal(start)) & (F.col(col) < ts_literal(end))


def oracle(name: str) -> str:
    """Reference SQL (DuckDB dialect) stored beside the plans as ``<name>.sql``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
