"""Adjacency lines ``node<TAB>rank<TAB>link,link,...`` as a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.graph import adjacency_from_lines
from millrace.sources.delimited import read_lines


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """``(node, rank, links)`` rows from text lines; a missing links field means no links, an empty rank null."""
    fields = F.split(F.col("value"), "\t")
    return lines.select(
        F.get(fields, 0).alias("node"),
        F.get(fields, 1).try_cast("double").alias("rank"),
        F.get(fields, 2).alias("links"),
    )


def scan_adjacency_list(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read adjacency text into ``(vertices, edges)``."""
    return adjacency_from_lines(parse_adjacency_lines(read_lines(spark, path)))
