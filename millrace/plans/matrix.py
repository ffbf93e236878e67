"""Sparse matrix jobs over ``matrix_cells`` and over matrices derived from line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import matrix as ops
from millrace.plans.common import load
from millrace.sources.delimited import write_delimited


def _matrix(cells: DataFrame, name: str) -> DataFrame:
    return cells.where(F.col("matrix") == name).select("i", "j", "v")


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "matrix_cells", ["matrix", "i", "j", "v"])


def matrix_cell_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row per (matrix, i, j): the summed value and the number of triples."""
    return ops.cell_totals(_cells(spark, base), by=["matrix"]).select("matrix", "i", "j", "v", "triples")


def matrix_sum(spark: SparkSession, base: str) -> DataFrame:
    """Cell-wise sum of matrices ``a`` and ``c``."""
    cells = _cells(spark, base)
    return ops.matrix_add(_matrix(cells, "a"), _matrix(cells, "c"))


def matrix_product(spark: SparkSession, base: str) -> DataFrame:
    """Exact sparse product ``a`` times ``b``."""
    cells = _cells(spark, base)
    return ops.matrix_multiply(_matrix(cells, "a"), _matrix(cells, "b"))


def matrix_sum_then_product(spark: SparkSession, base: str) -> DataFrame:
    """``(a + c)`` times ``b``; zero sums of the addition still count as present cells."""
    cells = _cells(spark, base)
    total = ops.matrix_add(_matrix(cells, "a"), _matrix(cells, "c"))
    return ops.matrix_multiply(total, _matrix(cells, "b"))


def lineitem_matrix_product(spark: SparkSession, base: str) -> DataFrame:
    """Supplier-by-part-bucket quantities of flag ``A`` times part-bucket-by-line quantities of flag ``R``."""
    items = load(spark, base, "lineitem", ["l_suppkey", "l_partkey", "l_linenumber", "l_quantity",
                                           "l_returnflag"])
    qty = F.col("l_quantity").cast("long")
    bucket = F.col("l_partkey") % 50 + 1
    a = items.where((F.col("l_returnflag") == "A")).select(
        (F.col("l_suppkey") + 1).alias("i"), bucket.alias("j"), qty.alias("v")
    ).dropna()
    b = items.where((F.col("l_returnflag") == "R")).select(
        bucket.alias("i"), F.col("l_linenumber").cast("long").alias("j"), qty.alias("v")
    ).dropna()
    return ops.matrix_multiply(a, b)


def run_matrix_sum(spark: SparkSession, cells_path: str, output_path: str) -> None:
    """Write ``a + c`` as ``i<TAB>j<TAB>v`` lines."""
    cells = spark.read.parquet(cells_path)
    write_delimited(ops.matrix_add(_matrix(cells, "a"), _matrix(cells, "c")), output_path)


def run_matrix_product(spark: SparkSession, cells_path: str, output_path: str) -> None:
    """Write ``a`` times ``b`` as ``i<TAB>k<TAB>v`` lines."""
    cells = spark.read.parquet(cells_path)
    write_delimited(ops.matrix_multiply(_matrix(cells, "a"), _matrix(cells, "b")), output_path)
