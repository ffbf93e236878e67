"""Preparing dense vector tables for distance computations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.vectors import is_valid_vector, is_zero_vector, vector_problem


def as_double_array(col: str):
    return F.transform(F.col(col), lambda x: x.cast("double"))


def valid_points(df: DataFrame, dim: int, id_col: str = "vec_id", features_col: str = "features",
                 keep: list[str] | None = None, distinct_ids: bool = True) -> DataFrame:
    """Rows whose vector has exactly ``dim`` non-null elements, as ``(id, features, zero, *keep)``.

    ``features`` is cast to ``array<double>``; ``zero`` marks all-zero vectors,
    which have no direction and so no cosine distance.  Rows sharing an id
    are copies and count once.
    """
    keep = keep or []
    pts = df.select(F.col(id_col).alias("id"), as_double_array(features_col).alias("features"), *keep)
    if distinct_ids:
        pts = pts.dropDuplicates(["id"])
    pts = pts.where(is_valid_vector("features", dim))
    return pts.withColumn("zero", is_zero_vector("features"))


def quarantine(df: DataFrame, dim: int, id_col: str = "vec_id", features_col: str = "features",
               reject_zero: bool = True) -> DataFrame:
    """One row per distinct id whose vector fails, with the first failing reason.

    An all-zero vector has no direction.  Jobs that give it a result of its
    own keep it with ``reject_zero=False``.
    """
    values = as_double_array(features_col)
    reason = vector_problem(values, dim)
    if not reject_zero:
        reason = F.when(~F.coalesce(is_valid_vector(values, dim), F.lit(False)), reason)
    return (
        df.dropDuplicates([id_col])
        .select(F.col(id_col), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
