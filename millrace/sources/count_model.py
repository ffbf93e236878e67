"""Saved categorical count models as text lines.

Class totals are written ``label<TAB>n`` and feature counts
``label,pos,value<TAB>n``.  Loading splits each line at its last tab and the
key at its first two commas, so a value may itself hold commas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.delimited import read_lines, write_lines


def write_count_model(model: DataFrame, path: str) -> None:
    key = F.when(F.col("pos").isNull(), F.col("label")).otherwise(
        F.concat_ws(",", F.col("label"), F.col("pos").cast("string"), F.col("value"))
    )
    write_lines(model.select(F.concat(key, F.lit("\t"), F.col("n").cast("string")).alias("value")), path)


def parse_count_model(lines: DataFrame) -> DataFrame:
    key = F.regexp_extract("value", "(?s)\\A(.*)\\t([0-9]+)\\z", 1)
    n = F.regexp_extract("value", "(?s)\\A(.*)\\t([0-9]+)\\z", 2)
    parts = F.split(key, ",", 3)
    return lines.select(
        F.get(parts, 0).alias("label"),
        F.get(parts, 1).cast("int").alias("pos"),
        F.get(parts, 2).alias("value"),
        n.cast("long").alias("n"),
    )


def scan_count_model(spark: SparkSession, path: str) -> DataFrame:
    return parse_count_model(read_lines(spark, path))
