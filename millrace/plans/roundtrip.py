"""Jobs that write a table in a text format and scan it back, checking the formats end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.common import load
from millrace.session import scratch_path
from millrace.sources.delimited import scan_delimited, write_delimited
from millrace.sources.features import scan_feature_rows, write_feature_rows
from millrace.sources.files import scan_documents, write_documents

MEMBER_SCHEMA = "name string, age int, state string"


def text_file_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Each document of ``text_lines`` written as its own file, then scanned back with its file name."""
    lines = load(spark, base, "text_lines", ["file_name", "line_no", "line"]).dropDuplicates(["file_name", "line_no"])
    path = scratch_path(spark, "documents")
    write_documents(lines, path)
    return scan_documents(spark, path)


def member_text_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Members written as tab-separated text and read back with a fixed schema, failing on bad lines."""
    path = scratch_path(spark, "members")
    write_delimited(load(spark, base, "members", ["name", "age", "state"]), path, sep="\t")
    return scan_delimited(spark, path, MEMBER_SCHEMA, sep="\t", strict=True)


def vector_text_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Labelled vectors written as ``id,f1,...,fn,label`` lines and read back as typed rows."""
    vectors = load(spark, base, "vectors", ["vec_id", "features", "label"]).dropDuplicates(["vec_id"])
    usable = vectors.where(
        F.col("features").isNotNull() & ~F.exists("features", lambda x: x.isNull()) & F.col("label").isNotNull()
    )
    path = scratch_path(spark, "vectors")
    write_feature_rows(usable, path)
    return scan_feature_rows(spark, path, dtype="double", labelled=True, has_id=True)
