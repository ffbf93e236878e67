"""Access to a folder of Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``base``, optionally pruned to ``columns``.

    Pruning here is only a convenience: Catalyst already pushes projections
    and filters down to the Parquet scan.
    """
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df
