"""Sparse integer matrices as ``(i, j, v)`` triples.

Absent cells mean zero.  Repeated triples of a cell add up.  Values are
summed exactly: as 64-bit integers for sums and as ``decimal(38,0)`` for
products, which cannot wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import DEFAULT_HOT_ROWS, skew_join

EXACT = "decimal(38,0)"


def cell_totals(triples: DataFrame, by: list[str] | None = None, i: str = "i", j: str = "j",
                v: str = "v") -> DataFrame:
    """One row per cell (and ``by`` group): ``v`` summed and ``triples`` counted; null values dropped."""
    by = by or []
    valid = triples.where(F.col(v).isNotNull())
    return valid.groupBy(*by, i, j).agg(
        F.sum(F.col(v).cast("long")).alias("v"), F.count(F.lit(1)).alias("triples")
    )


def matrix_add(*matrices: DataFrame) -> DataFrame:
    """Cell-wise sum of any number of matrices; zero sums are kept as present cells."""
    if not matrices:
        raise ValueError("matrix_add needs at least one matrix")
    pooled = matrices[0].select("i", "j", "v")
    for m in matrices[1:]:
        pooled = pooled.unionByName(m.select("i", "j", "v"))
    return cell_totals(pooled).select("i", "j", "v")


def matrix_multiply(a: DataFrame, b: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``C[i,k] = sum_j A[i,j] * B[j,k]`` over cells with at least one contributing ``j``.

    Both inputs are first reduced to one value per cell, then joined on the
    inner index.  A dense inner column of ``A`` is a hot join key, so it is
    split across tasks; the products are summed with a partial aggregate.
    """
    left = cell_totals(a.select("i", "j", "v")).select("i", "j", F.col("v").alias("a_v"))
    right = cell_totals(b.select("i", "j", "v")).select(F.col("i").alias("j"), F.col("j").alias("k"),
                                                       F.col("v").alias("b_v"))
    pairs = skew_join(left, right, ["j"], "inner", hot_rows=hot_rows)
    product = F.col("a_v").cast(EXACT) * F.col("b_v").cast(EXACT)
    return pairs.groupBy("i", "k").agg(F.sum(product).cast(EXACT).alias("v"))
