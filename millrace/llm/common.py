"""Helpers shared by the corpus operators: stored intermediate tables and free column names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import scratch_path

# A word is a run of anything but the six ASCII white-space characters.
WHITE_SPACE = r"[ \t-\r]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return it as read back.

    Later steps then start from files that every executor can read, whatever
    executors are lost.  The folder goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(r"[^ \t-\r]++")), F.lit(0)).cast("long")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def each_with_each(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every block of ``left`` beside every block of ``right``, for stored tables with one large block in each row.

    Each pair has a key of its own, so the pairs spread evenly over the tasks.
    """
    n_left, n_right = left.count(), right.count()

    def numbered(blocks: DataFrame, own: str, other: str, n_other: int) -> DataFrame:
        row = F.struct("_metadata.file_path", "_metadata.row_index")
        keyed = blocks.withColumn("_row", row)
        order = keyed.select("_row").withColumn(own, F.row_number().over(Window.orderBy("_row")) - 1)  # one row for each block
        return keyed.join(order, "_row").drop("_row").withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(n_other, 1) - 1))))

    return numbered(left, "_i", "_j", n_right).join(numbered(right, "_j", "_i", n_left).hint("shuffle_hash"), ["_i", "_j"]).drop("_i", "_j")


def mark_keys(df: DataFrame, key: str, keys: DataFrame, output: str) -> DataFrame:
    """Add whether a row's ``key`` may be among those of ``keys``: true for all that are, and for few others.

    A bitmap of 8 MB, whatever the number of keys, goes to every executor.
    Rows that are not marked need no shuffle to find out.  Ten million keys mark one other row in seven.
    """

    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << 26))

    bits = keys.select(place(F.col(key)).alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits"))
    marked = df.withColumn("_at", place(F.col(key))).withColumn("_bucket", F.bitmap_bucket_number("_at"))
    at = F.bitmap_bit_position("_at")
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.expr("shiftright(_byte, _bit) & 1 = 1")
    return marked.join(F.broadcast(bits), "_bucket", "left").withColumns({"_byte": byte, "_bit": (at % 8).cast("int")}).withColumn(
        output, F.coalesce(found, F.lit(False))).drop("_at", "_bucket", "_bits", "_byte", "_bit")
