"""Headerless, unquoted delimited text: reading with a fixed schema and writing.

Lines hold fields separated by one character (tab, comma or space).  Lists
are written comma-joined and nulls as empty fields.  Writers refuse to write
into a location that already exists, so a finished result is never clobbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_delimited(
    spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t", strict: bool = True
) -> DataFrame:
    """Read headerless lines of ``sep``-separated fields into typed columns.

    No quoting or escaping is applied.  An empty field reads back as null.
    With ``strict`` a line with the wrong number of fields or an unparsable
    value fails the job; note that Spark only checks the columns a query
    actually reads, so select every column when validating input.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .option("lineSep", "\n")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )


def field_text(col: Column, dtype: T.DataType) -> Column:
    """Text form of one field: lists comma-joined, nulls as the empty string."""
    if isinstance(dtype, T.ArrayType):
        text = F.array_join(F.transform(col, lambda x: x.cast("string")), ",")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` column holding each row as a ``sep``-joined line."""
    parts = [field_text(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as text part files; fail if ``path`` exists."""
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write rows as ``sep``-separated text lines, keeping the row order of ``df``."""
    write_lines(delimited_lines(df, sep), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines split on line feeds only, with a trailing carriage return removed."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_replace("value", "\\r\\z", "").alias("value"))
