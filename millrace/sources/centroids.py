"""Fitted centroids as text: one line ``cluster<TAB>v1,...,vn`` for each cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.delimited import write_delimited


def write_centroids(spark: SparkSession, centroids: list[list[float]], path: str) -> None:
    """Write a model in the shortest form that reads back to the same numbers; fails if ``path`` exists."""
    rows = [(j, [float(v) for v in c]) for j, c in enumerate(centroids)]
    write_delimited(spark.createDataFrame(rows, "cluster int, centroid array<double>"), path)


def scan_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model as ``(cluster, pos, value)`` rows; the order of the lines doesn't matter."""
    line = F.split("value", "\t")
    return spark.read.text(path).select(line[0].cast("int").alias("cluster"), F.posexplode(F.split(line[1], ",")).alias("pos", "v")).select(
        "cluster", "pos", F.col("v").cast("double").alias("value"))


def load_centroids(spark: SparkSession, path: str) -> list[list[float]]:
    """Read a saved model in the form that the k-means operators take."""
    rows = scan_centroids(spark, path).groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("c"))
    return [[v.value for v in row.c] for row in rows.orderBy("cluster").collect()]
