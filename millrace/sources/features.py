"""Feature rows as comma-separated text: an id first, features, then the label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.delimited import read_lines, write_lines


def write_feature_rows(df: DataFrame, path: str, id_col: str = "vec_id", features_col: str = "features",
                       label_col: str | None = "label", sep: str = ",") -> None:
    """Write ``id, f1, ..., fn[, label]`` lines; doubles use a form that reads back exactly."""
    parts = [F.array(F.col(id_col).cast("string")),
             F.transform(F.col(features_col), lambda x: x.cast("string"))]
    if label_col is not None:
        parts.append(F.array(F.col(label_col).cast("string")))
    write_lines(df.select(F.array_join(F.concat(*parts), sep).alias("value")), path)


def parse_feature_rows(lines: DataFrame, dtype: str = "double", labelled: bool = True, has_id: bool = True,
                       sep: str = ",", id_col: str = "vec_id", features_col: str = "features",
                       label_col: str = "label", label_type: str = "int") -> DataFrame:
    """Split text lines into an id, a typed feature array of any width and a label.

    Without an id field a ``monotonically_increasing_id`` is attached, which is
    unique but depends on the input splits.
    """
    fields = F.split(F.col("value"), sep)
    start = 2 if has_id else 1
    width = F.size(fields) - (start - 1) - (1 if labelled else 0)
    feats = F.slice(fields, F.lit(start), width)
    cols = [
        (F.get(fields, 0).cast("long") if has_id else F.monotonically_increasing_id()).alias(id_col),
        F.transform(feats, lambda x: x.cast(dtype)).alias(features_col),
    ]
    if labelled:
        cols.append(F.element_at(fields, -1).cast(label_type).alias(label_col))
    return lines.select(*cols)


def scan_feature_rows(spark: SparkSession, path: str, dtype: str = "double", labelled: bool = True,
                      has_id: bool = True, sep: str = ",", **names: str) -> DataFrame:
    """Read feature rows written by :func:`write_feature_rows` (or any such text)."""
    return parse_feature_rows(read_lines(spark, path), dtype=dtype, labelled=labelled, has_id=has_id,
                              sep=sep, **names)
