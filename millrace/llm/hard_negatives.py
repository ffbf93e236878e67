"""Hard negatives for contrastive training, scored exactly by table lookups.

A hard negative is a vector of another label that lies almost as close to an
anchor as one of the anchor's positives does.  Components are integers, and
candidates are stored as bit planes: bit b of eight neighbouring components is
one byte.  For each anchor and each group of eight dimensions, a table holds
the sums of all 256 subsets of the anchor's components (the method of the Four
Russians).  A plane byte then looks up what eight products add up to, and the
lookups, shifted by their plane and added, are the whole inner product.

Blocks of anchors meet blocks of candidates twice: first to find each anchor's
positives, then to find negatives within the range that the positives set.
Only the best of each block are sent on.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.common import each_with_each, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows in a block of candidates and in one of anchors.
CANDIDATES, ANCHORS = 8_192, 2_048


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes ``[plane, group, row]`` of whole numbers ``[row, dimension]``; the last plane holds the signs."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    highest = max((int(edge).bit_length() if edge >= 0 else int(~edge).bit_length()
                   for edge in (values.min(initial=0), values.max(initial=0))))
    bits = values.T[None] >> np.arange(highest + 1)[:, None, None] & 1
    return np.packbits(bits.astype(bool).reshape(highest + 1, -1, 8, len(values)), axis=2, bitorder="little")[:, :, 0]


def subset_sums(anchor: np.ndarray) -> np.ndarray:
    """Sums ``[group, byte]`` of the components that the bits of each byte choose."""
    groups = np.pad(anchor, (0, -len(anchor) % 8)).reshape(-1, 8)
    sums = np.zeros((len(groups), 1), np.int64)
    for k in range(8):
        sums = np.concatenate([sums, sums + groups[:, k:k + 1]], axis=1)
    return sums


def scores(anchor: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The anchor's inner product with every row of ``planes``."""
    tables, last = subset_sums(anchor), len(planes) - 1
    total = np.zeros(planes.shape[2], np.int64)
    for plane, groups in enumerate(planes):
        part = np.zeros_like(total)
        # Where one side has more dimensions, the other counts as continued by zeros.
        for table, chosen in zip(tables, groups, strict=False):
            part += table[chosen]
        total += -(part << plane) if plane == last else part << plane
    return total


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest numbers, largest first; of equal ones the first."""
    places = np.arange(len(found))
    if len(found) > k:
        places = np.flatnonzero(found >= np.partition(found, -k)[-k])
    return places[np.argsort(-found[places], kind="stable")][:k]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates (id, label, vector) to blocks of them, sorted by id."""
    for batch in batches:
        for start in range(0, len(batch), CANDIDATES):
            part = pa.Table.from_batches([batch.slice(start, CANDIDATES)]).sort_by("id").combine_chunks().to_batches()[0]
            planes = bit_planes(_matrix(part.column(2)))
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(k)) for k in (0, 1)), pa.array([len(planes)], pa.int32()), pa.array([planes.tobytes()])],
                ["ids", "labels", "n_planes", "planes"])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length, shorter vectors continued by zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _searcher(same_label: bool, choose: Callable) -> Callable:
    """Scores each anchor against the candidates of its own or of all other labels and sends on those chosen.

    ``choose(anchor, found, others)`` gets the scores and which of them are of
    rows with another id, and gives pairs of a number and places.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, n_planes, planes, anchors in zip(*batch.columns, strict=True):
                planes = np.frombuffer(planes.as_py(), np.uint8).reshape(n_planes.as_py(), -1, len(ids))
                labels, rows = np.array(labels.values.to_pylist()), []
                for label, alike in groupby(sorted(anchors.as_py(), key=itemgetter("label")), itemgetter("label")):
                    at = np.flatnonzero((labels == label) == same_label)
                    names, own = ids.values.take(pa.array(at)), planes[:, :, at]
                    for anchor in alike:
                        found = scores(np.array(anchor["vector"], np.int64), own)
                        itself = names.is_null() if anchor["id"] is None else pc.equal(names, anchor["id"]).fill_null(False)
                        others = ~itself.to_numpy(zero_copy_only=False)
                        rows += [(anchor["anchor"], nth, names.take(pa.array(places)), found[places])
                                 for nth, places in choose(anchor, found, others)]
                if rows:
                    sizes = [len(found) for *_, found in rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([r[0] for r in rows], sizes)), pa.array(np.repeat(np.array([r[1] for r in rows], np.int32), sizes)),
                         pa.concat_arrays([r[2] for r in rows]), pa.array(np.concatenate([r[3] for r in rows]))],
                        ["anchor", "nth", "id", "score"])

    return run


def whole_numbers(vector: str | Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or any component is null or not finite."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def mine_hard_negatives(df: DataFrame, is_anchor: Column, id_col: str = "id", label_col: str = "label",
                        vector_col: str = "vector", scale: int = 256, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows where ``is_anchor``.

    Vectors are multiplied by ``scale`` and rounded down; scores are inner
    products of these whole numbers, exact as long as they fit 64 bits.  An
    anchor's positives are the ``positives`` rows of its label that score
    highest, its negatives the ``negatives`` highest rows of other labels that
    score ``low`` to ``high`` percent of the positive.  Equal scores go to the
    smaller id.

    Rows without a label or with a vector that is null or not finite take no
    part.  Rows that have the anchor's own id are neither positives nor
    negatives of it.  Repeated rows count each for itself.  A shorter vector
    counts as continued by zeros.
    """
    spark, id_type = df.sparkSession, df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                     whole_numbers(vector_col, scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where("label is not null and vector is not null")
    blocks = stored(rows.select("id", "label", "vector").mapInArrow(
        _packed, f"ids array<{id_type}>, labels array<string>, n_planes int, planes binary"), "candidate-blocks")
    anchors = stored(rows.where("is_anchor").select(
        F.monotonically_increasing_id().alias("anchor"), "id", "label", "vector"), "anchors")

    def found(anchors: DataFrame, same_label: bool, choose: Callable) -> DataFrame:
        parts = max(1, -(-anchors.count() // ANCHORS))
        grouped = stored(anchors.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(parts))).agg(
            F.collect_list(F.struct(*anchors.columns)).alias("anchors")).select("anchors"), "anchor-blocks")
        return each_with_each(blocks, grouped).mapInArrow(
            _searcher(same_label, choose), f"anchor long, nth int, id {id_type}, score long")

    def best_positives(anchor: dict, score: np.ndarray, others: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        places = np.flatnonzero(others)
        yield 0, places[_best(score[places], positives)]

    def best_negatives(anchor: dict, score: np.ndarray, others: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for positive in anchor["positives"]:
            near = (100 * score >= low * positive["score"]) & (100 * score <= high * positive["score"])
            places = np.flatnonzero(near & others)
            yield positive["nth"], places[_best(score[places], negatives)]

    def ranked(found: DataFrame, output: str, most: int) -> DataFrame:
        order = F.row_number().over(Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id"))
        return found.withColumn(output, order).where(F.col(output) <= most)

    close = stored(ranked(found(anchors, True, best_positives), "rank", positives).select(
        "anchor", F.col("rank").alias("nth"), "id", "score"), "positives")
    ranges = anchors.join(close.groupBy("anchor").agg(F.collect_list(F.struct("nth", "score")).alias("positives")), "anchor")
    hard = ranked(found(ranges, False, best_negatives), "rank", negatives)
    return hard.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(
        close.withColumnsRenamed({"id": "positive_id", "score": "positive_score"}), ["anchor", "nth"]).join(
        anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
