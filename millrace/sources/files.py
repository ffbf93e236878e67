"""One text file per document, and scans that tag each line with its file.

A document corpus is a folder in which every file is one document and its
relative file name is the document id.  Writing gives every document a folder
with one file in it.  Spark escapes the name of this folder, so names with
blanks, '+', '/' or other special characters survive the round trip.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from millrace.rounds import hadoop_path


def _file_writer(root: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write sorted ``(value, __doc)`` rows as files below ``root``; gives the number of files.

    A file gets its name once it is whole, so a repeated task replaces it by
    the same file, and what a stopped task leaves is hidden from readers.
    """
    # Workers need not have this package, so the function carries all that it uses.
    special = re.compile(rb"[\x01-\x1f\"#%'*/:=?\\\x7f{\[\]^]")
    unnamed = b"__HIVE_DEFAULT_PARTITION__"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from uuid import uuid4

        attempt, out, last, files = uuid4().hex.encode(), None, None, 0

        def finish() -> None:
            out.close()
            os.replace(out.name, os.path.join(os.path.dirname(out.name), b"part-00000.txt"))

        try:
            for batch in batches:
                values, docs = (c.to_pylist() for c in batch.columns)
                ends = [i for i in range(1, len(docs)) if docs[i] != docs[i - 1]] + [len(docs)]
                start = 0
                for end in ends if docs else []:
                    if out is None or docs[start] != last:
                        if out is not None:
                            finish()
                        last, files = docs[start], files + 1
                        name = unnamed if last is None else special.sub(lambda m: b"%%%02X" % m[0][0], last)
                        folder = os.path.join(root, b"__doc=" + name)
                        os.makedirs(folder, exist_ok=True)
                        out = open(os.path.join(folder, b"." + attempt), "wb")
                    out.write(b"\n".join(values[start:end]) + b"\n")
                    start = end
            if out is not None:
                finish()
        finally:
            if out is not None:
                out.close()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return write


def write_documents(df: DataFrame, path: str, name_col: str = "file_name", line_col: str = "line",
                    order_col: str | None = "line_no") -> None:
    """Write each distinct ``name_col`` as one text file of its own folder, its lines in ``order_col`` order.

    A file has one writer, so a document's lines go to one task, which sorts
    them on disk if need be.  A null line is written as an empty line.  Fails
    if ``path`` exists.

    On a mounted file system the tasks write the files themselves: Hadoop
    starts a process there for every file and folder that it makes, which
    takes far longer than writing a small document.
    """
    order = ["__doc"] + (["__ord"] if order_col else [])
    lines = df.select(
        F.col(name_col).alias("__doc"),
        *([F.col(order_col).alias("__ord")] if order_col else []),
        F.coalesce(F.col(line_col), F.lit("")).alias("value"),
    )
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fs, target = hadoop_path(spark, path)
    mounted = fs.getUri().getScheme() == "file"
    if mounted:
        lines = lines.withColumn("__doc", F.nullif("__doc", F.lit("")))
    lines = lines.repartition(parts, "__doc").sortWithinPartitions(*order).select("value", "__doc")
    if not mounted:
        (
            lines.write.mode("errorifexists")
            .option("lineSep", "\n")
            .option("maxRecordsPerFile", 0)
            .partitionBy("__doc")
            .text(path)
        )
        return
    if fs.exists(target):
        raise FileExistsError(f"{path} exists")
    fs.mkdirs(target)
    root = fs.makeQualified(target).toUri().getPath().encode()
    as_bytes = lines.select(F.col("value").cast("binary"), F.col("__doc").cast("binary"))
    as_bytes.mapInArrow(_file_writer(root), "files long").agg(F.sum("files")).collect()
    fs.create(target.suffix("/_SUCCESS")).close()


def _text_below(reader: DataFrameReader, spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files below ``path``, its folders listed by a few tasks for each core, not by one for each folder."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), 8 * spark.sparkContext.defaultParallelism))
    try:
        return reader.option("lineSep", "\n").text(path)
    finally:
        spark.conf.set(key, before)


def scan_documents(spark: SparkSession, path: str, name_col: str = "file_name",
                   line_col: str = "line", names: list[str] | None = None) -> DataFrame:
    """Read a folder written by :func:`write_documents`: one row per line with its document name.

    ``names`` keeps only the listed documents; the filter prunes whole
    directories before any file is opened.
    """
    raw = _text_below(spark.read.schema("value string, __doc string").option("basePath", path), spark, path)
    if names is not None:
        raw = raw.where(F.col("__doc").isin(names))
    return raw.select(
        F.col("__doc").alias(name_col),
        F.regexp_replace("value", "\\r\\z", "").alias(line_col),
    )


def _decoded(name: Column) -> Column:
    """A percent-encoded name as it was; a '+' stands for itself."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def scan_with_source_file(spark: SparkSession, path: str, names: list[str] | None = None,
                          name_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """Read every text file below ``path``; tag each line with the name of the file that it is read from.

    This is the file's base name or, for a file that :func:`write_documents`
    wrote, the document's name.  Spark reports paths percent-encoded; they are
    decoded here, so ``a b.txt`` and ``c+d.txt`` come back unchanged.  Files
    whose names start with '_' or '.' are skipped by the reader.
    """
    raw = _text_below(spark.read.option("recursiveFileLookup", "true"), spark, path)
    folder = F.regexp_extract("_metadata.file_path", "/__doc=([^/]*)/[^/]*$", 1)
    # The folder's name was escaped when it was written and once more as part of the path.
    name = F.when(folder != "", _decoded(_decoded(folder))).otherwise(_decoded(F.col("_metadata.file_name")))
    out = raw.select(name.alias(name_col), F.regexp_replace("value", "\\r\\z", "").alias(line_col))
    if names is not None:
        out = out.where(F.col(name_col).isin(names))
    return out
