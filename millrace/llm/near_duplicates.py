"""Near-duplicate documents: dart signatures, banded buckets and exact confirmation.

Texts count as near-duplicates if the weighted Jaccard similarity of their
five-word shingles is 0.8 or more; a class is all that such links connect.

1. Texts are signed where they are read, and equal texts become one node.
2. Nodes that share a band of their signatures meet in a bucket.  Each is
   compared with one member of the bucket only, the one that shares most
   buckets with others; near copies then form one class without comparing
   all pairs.
3. Texts that share long passages also meet, in buckets that then hold many
   classes.  Their members are signed again with longer bands, which part
   them.  Those that still meet are compared with each other if one bit of
   each dart agrees often enough, and if their distances to the bucket's
   centre allow a link: the distance obeys the triangle inequality.
4. Every link is confirmed on the whole texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import dart_minhash as darts
from millrace.llm.common import free_name, mark_keys, stored
from millrace.llm.components import connected_components
from millrace.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD = 0.8
# (bands, rows in each).  Either level finds more than 99.9 % of the pairs at the threshold.
LEVELS = ((18, 5), (100, 12))
# Shingles and darts handled together; it bounds the memory of a task, whatever the batch.
_AT_ONCE = 100_000


def text_key(text: str | Column) -> Column:
    """16 bytes that stand for a whole text; null for a null text."""
    return F.unhex(F.md5(text))


def _lists(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _signer(bands: int, rows: int):
    def bucketed(keys, sets):
        signed = darts.signatures(sets, bands * rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), _lists(darts.band_keys(signed, bands)), _lists(darts.low_bits(signed))],
            ["key", "buckets", "bits"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets, held = [], [], 0
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                found = darts.shingles(text.as_py())
                if len(found[0]):
                    keys.append(key.as_py())
                    sets.append(found)
                    held += len(found[0]) + darts.expected_darts(bands * rows)
                if held >= _AT_ONCE:
                    yield bucketed(keys, sets)
                    keys, sets, held = [], [], 0
            if keys:
                yield bucketed(keys, sets)

    return sign


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = lru_cache(1000)(darts.shingles)  # a text is often in many pairs, close together
    for batch in batches:
        found = [darts.similarity(shingles(a.as_py()), shingles(b.as_py()))
                 for a, b in zip(batch.column(2), batch.column(3), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                                         ["a", "b", "similarity"])


def _only(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """One row for each text whose key is among ``keys``; few others are shuffled to find them."""
    may = mark_keys(texts, "key", keys, "wanted").where("wanted").drop("wanted")
    return stored(may.join(keys, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")), "texts")


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact similarity of each pair of keys ``(a, b)``."""
    pairs = stored(pairs, "pairs")  # read several times below, and costly to find
    texts = _only(texts, pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct())
    with_a = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(with_b.select("a", "b", "text_a", "text_b").mapInArrow(
        _compare, "a binary, b binary, similarity double"), "similarities")


def _signed(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(key, buckets, bits)`` of each text that has words."""
    signed = texts.select("key", "text").mapInArrow(
        _signer(bands, rows), "key binary, buckets array<long>, bits array<long>")
    return stored(signed.groupBy("key").agg(F.first("buckets").alias("buckets"), F.first("bits").alias("bits")),
                  "signatures")


def _may_link(a: Column, b: Column, size: int, threshold: float) -> Column:
    """Whether two texts' bits agree as often as those of a linked pair do, but for one in 700."""
    differ = sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(-(-size // 64))), F.lit(0))
    expected = (1 - threshold) / 2
    return differ <= size * expected + 3 * (size * expected * (1 - expected)) ** 0.5


def _buckets(signed: DataFrame) -> DataFrame:
    """``(bucket, key, centre)`` for all buckets with two or more different texts."""
    entries = signed.select("key", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(entries.join(sizes, "bucket"), "bucket-members")
    # One row for each text holds all its buckets, so that no join repeats it.
    held = members.groupBy("key").agg(F.sum("size").alias("degree"), F.collect_list("bucket").alias("buckets"))
    centres = held.select("key", "degree", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.max_by("key", F.struct("degree", "key")).alias("centre"))
    return members.select("bucket", "key").join(centres, "bucket")


def _merged(classes: DataFrame | None, links: DataFrame) -> DataFrame:
    """``(node, component)`` once new links join the classes there are."""
    if classes is None:
        return connected_components(links)
    for end in ("a", "b"):
        links = links.join(classes.select(F.col("node").alias(end), F.col("component").alias("to")), end, "left").withColumn(
            end, F.coalesce("to", end)).drop("to")
    stars = classes.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(stars.union(links.where("a != b").distinct()))


def linked_texts(texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(node, component)``: the class of every text that has a near-duplicate among the other texts.

    ``texts`` has the columns ``key`` and ``text``; rows may repeat.  Texts and
    classes are named by keys.
    """
    texts = texts.where("text is not null")
    classes = None
    for bands, rows in LEVELS:
        signed = _signed(texts, bands, rows)
        members = stored(_buckets(signed), "bucket-members")
        spokes = _confirm(members.where("key != centre").select(
            F.col("key").alias("a"), F.col("centre").alias("b")).distinct(), texts)
        classes = _merged(classes, spokes.where(F.col("similarity") >= threshold).select("a", "b"))
        # Buckets that still hold several classes are open.
        placed = members.join(classes, F.col("key") == F.col("node"), "left").join(
            spokes.withColumnsRenamed({"a": "key", "b": "centre"}), ["key", "centre"], "left").select(
            "bucket", "key", F.coalesce("component", "key").alias("class"),
            F.when(F.col("key") != F.col("centre"), 1 - F.col("similarity")).alias("far"))
        mixed = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
        placed = stored(placed.join(mixed.select("bucket"), "bucket", "left_semi"), "open-members")
        texts = _only(texts, placed.select("key").distinct())

    placed = placed.where("far > 0")  # the centre was compared with all
    met = placed.groupBy("key").agg(F.collect_set("bucket").alias("buckets"),
                                    F.collect_list(F.struct("bucket", "class", "far")).alias("at"))
    placed = met.join(signed.select("key", "bits"), "key").select("key", "buckets", "bits", F.inline("at"))
    a, b = placed.alias("a"), placed.alias("b")
    left = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.key") < F.col("b.key"))
                  & (F.col("a.class") != F.col("b.class"))
                  & (F.abs(F.col("a.far") - F.col("b.far")) <= 1 - threshold + 1e-9)
                  & _may_link(F.col("a.bits"), F.col("b.bits"), bands * rows, threshold)
                  # A pair that meets in several buckets counts in the first.
                  & (F.array_min(F.array_intersect("a.buckets", "b.buckets")) == F.col("a.bucket")))
    rest = _confirm(left.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")), texts)
    return _merged(classes, rest.where(F.col("similarity") >= threshold).select("a", "b"))


def _classed(df: DataFrame, id_col: str, text_col: str, output: str, component: str, shared: str | None = None) -> DataFrame:
    """Add ``component``, the key of the row's class (null without a text), and ``output``, the smallest id in it.

    ``shared`` tells whether several rows may have this id: it is null, or it occurs more than once.
    """
    key, node = free_name(df, "_key"), free_name(df, "_node")
    keyed = df.withColumn(key, text_key(text_col))
    linked = linked_texts(keyed.select(F.col(key).alias("key"), F.col(text_col).alias("text")))
    texts = keyed.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("node")).agg(F.min(id_col).alias("least"))
    texts = stored(texts.join(linked, "node", "left").select(
        "node", "least", F.coalesce("component", "node").alias("component")), "class-members")
    names = texts.select("node", "component").join(texts.groupBy("component").agg(F.min("least").alias(output)), "component")
    if shared:
        repeated = df.groupBy(F.col(id_col).alias(output)).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        names = names.join(repeated, output, "left").withColumn(shared, F.col("rows").isNotNull() | F.col(output).isNull())
    return keyed.join(names.select(F.col("node").alias(node), F.col("component").alias(component), output, *([shared] if shared else [])),
                      F.col(key) == F.col(node), "left").withColumn(
        output, F.when(F.col(key).isNull(), F.col(id_col)).otherwise(F.col(output))).drop(key, node)


def near_duplicate_classes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           output: str = "class_id") -> DataFrame:
    """Add to every row the smallest id in its class of near-duplicates.

    Equal texts share a class, also empty ones.  A null text is like no other:
    its row gets its own id.  Repeated rows and ids stay as they are; a class
    without any id gets null.  A column named ``output`` is replaced.
    """
    df = df.drop(output)
    component = free_name(df, "_component")
    return _classed(df, id_col, text_col, output, component).drop(component)


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, class_id)`` of every document: which ones say nearly the same."""
    return near_duplicate_classes(read_table(spark, base, "documents", ["doc_id", "text"])).select("doc_id", "class_id")


def keep_one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near-duplicates, with its columns unchanged; rows without a text all stay.

    The row with the class's smallest id stays.  Of rows that share this id, or
    of a class without ids, it is the one with the smallest text, then the
    smallest hash of its columns.  Ids don't tell classes apart: unlike texts
    all stay, also if they have the same id or none.
    """
    least, component, best, shared = (free_name(df, n) for n in ("_least", "_component", "_best", "_shared"))
    columns = [F.col(f"`{c}`") for c in df.columns]
    candidates = _classed(df.where(F.col(text_col).isNotNull()), id_col, text_col, least, component, shared).where(
        F.col(id_col).eqNullSafe(F.col(least)))
    # A row whose id no other row has is its class's only candidate, so it isn't shuffled again to be chosen.
    alone = candidates.where(~F.col(shared)).select(*columns)
    # An aggregate rather than a window: a large class without ids is cut down before it is shuffled.
    chosen = candidates.where(shared).groupBy(component).agg(
        F.min_by(F.struct(*columns), F.struct(F.col(text_col), F.xxhash64(*columns))).alias(best))
    return alone.union(chosen.select(f"{best}.*")).union(df.where(F.col(text_col).isNull()))
