"""Word statistics jobs over the line table ``text_lines`` and the corpus ``documents``.

``text_lines`` holds one row per line with the file name as the document id;
``documents`` holds one row per whole document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import text as ops
from millrace.plans.common import load
from millrace.session import cut_lineage, ensure_parallelism, scratch_path
from millrace.sources.delimited import write_delimited
from millrace.sources.files import scan_with_source_file, write_documents


def _lines(spark: SparkSession, base: str, distinct_lines: bool = False) -> DataFrame:
    cols = ["file_name", "line_no", "line"] if distinct_lines else ["file_name", "line"]
    df = load(spark, base, "text_lines", cols, spread=True)
    if distinct_lines:
        df = df.dropDuplicates(["file_name", "line_no"])
    return df


def word_count_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Every token of every line counted, most frequent first (``n``, ``word``)."""
    lines = load(spark, base, "text_lines", ["line"], spread=True)
    return ops.word_frequency_rank(ops.word_count(lines, "line"))


def run_word_count_ranking(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Rank the words of a line table at ``input_path``; write ``n<TAB>word`` lines."""
    lines = ensure_parallelism(spark.read.parquet(input_path).select("line"))
    write_delimited(ops.word_frequency_rank(ops.word_count(lines, "line")), output_path)


def file_inverted_index(spark: SparkSession, base: str) -> DataFrame:
    """For every term, the sorted distinct file names whose lines contain it."""
    lines = load(spark, base, "text_lines", ["file_name", "line"], spread=True)
    return ops.inverted_index(lines, "file_name", "line", "term", "file_names")


def run_file_inverted_index(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the file index as ``term<TAB>file,file`` lines."""
    lines = ensure_parallelism(spark.read.parquet(input_path).select("file_name", "line"))
    write_delimited(ops.inverted_index(lines, "file_name", "line", "term", "file_names"), output_path)


def index_folder(spark: SparkSession, folder: str) -> DataFrame:
    """For every term, the sorted distinct base names of the text files below ``folder`` that contain it."""
    lines = scan_with_source_file(spark, folder)
    return ops.inverted_index(lines.withColumn("file_name", F.substring_index("file_name", "/", -1)), "file_name", "line", "term", "file_names")


def folder_inverted_index(spark: SparkSession, base: str) -> DataFrame:
    """The index of a folder that holds one text file for each document of ``text_lines``."""
    folder = scratch_path(spark, "text-files")
    write_documents(load(spark, base, "text_lines", ["file_name", "line_no", "line"]), folder)
    return index_folder(spark, folder)


def run_folder_inverted_index(spark: SparkSession, folder: str, output_path: str) -> None:
    """Write the index of a folder of text files as ``term<TAB>name,name`` lines."""
    write_delimited(index_folder(spark, folder), output_path)


def inverted_index_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The file index as distinct ``(term, file_name)`` rows."""
    lines = load(spark, base, "text_lines", ["file_name", "line"], spread=True)
    return ops.inverted_index_pairs(lines, "file_name", "line", "term")


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct files per index term, most common first."""
    return ops.document_frequency(inverted_index_pairs(spark, base), "term", "files")


def word_count_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Token counts per file over its distinct lines."""
    lines = _lines(spark, base, distinct_lines=True)
    return ops.word_count(lines, "line", by=["file_name"]).select("file_name", "word", "n")


def file_word_weights(spark: SparkSession, base: str) -> DataFrame:
    """How telling every word of every file is: its count there, times the log of all files over those with the word."""
    counts = cut_lineage(word_count_per_file(spark, base))
    files = counts.agg(F.count_distinct("file_name")).first()[0]
    found = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    return counts.join(found, "word").select("file_name", "word", "n", (F.col("n") * F.log(F.lit(files) / F.col("files"))).alias("weight"))


def documents_word_count_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Ranked word count over the whole-document corpus."""
    docs = load(spark, base, "documents", ["text"], spread=True)
    return ops.word_frequency_rank(ops.word_count(docs, "text"))


def documents_inverted_index(spark: SparkSession, base: str) -> DataFrame:
    """Index of the document corpus posting ``doc_id`` lists."""
    docs = load(spark, base, "documents", ["doc_id", "text"], spread=True)
    return ops.inverted_index(docs, "doc_id", "text", "term", "doc_ids")
