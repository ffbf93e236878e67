"""Passages that earlier documents already have, found by an FM-index for each shard of text.

A document loses every word of a window of 13 words that also occurs in a
document with a smaller id.

1. The least hash among a window's four-word runs is its anchor.  Equal windows
   have equal anchors, and neighbouring windows mostly share theirs.  Only
   windows whose anchor occurs in several documents can repeat, so only their
   text is looked at again.
2. Such text is cut into pieces of windows with one anchor.  Pieces with equal
   anchors go to one shard, equal pieces only once.  An anchor of very many
   documents is split: each of its windows goes to a shard by its own hash.
3. A shard sorts the suffixes of its pieces and keeps their Burrows-Wheeler
   transform in a wavelet matrix, one bit a level.  Every piece is then searched
   backwards, word by word, for as long as a smaller document has what was read.
   These matching statistics give the longest repeated intervals.
4. The intervals go back to the documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import free_name, mark_keys, stored
from millrace.llm.words import BASE, Words, mix, text_slices
from millrace.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW, _GRAM = 13, 4
#: Windows in a piece.
_LONGEST = 64
#: Documents from which on an anchor is split.
_MANY = 10_000
#: Words in a shard, about.
_SHARD = 500_000
_NEXT = np.uint64(0xD1342543DE82EF95)


class Passages(Words):
    """The words of a column of texts, and runs of them."""

    def _runs(self, at: np.ndarray, size: int) -> np.ndarray:
        """A hash of ``size`` words from each place on, of 48 bits."""
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total = total * _NEXT + self.hashes[at + k]
        return (mix(total) >> np.uint64(16)).astype(np.int64)

    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and anchor of all pieces."""
        count = len(self.starts) - WINDOW + 1
        if count <= 0:
            return (np.zeros(0, np.int64),) * 3
        least, wide = self._runs(np.arange(len(self.starts) - _GRAM + 1), _GRAM), 1
        while wide < WINDOW - _GRAM + 1:
            step = min(wide, WINDOW - _GRAM + 1 - wide)
            least, wide = np.minimum(least[:-step], least[step:]), wide + step
        whole = np.flatnonzero(self.text[:count] == self.text[WINDOW - 1:])
        if not len(whole):
            return (np.zeros(0, np.int64),) * 3
        anchors = least[whole]
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(whole) > 1))
        begin = np.flatnonzero(new)
        within = np.arange(len(whole)) - np.repeat(begin, np.diff(np.append(begin, len(whole))))
        cut = np.flatnonzero(within % _LONGEST == 0)
        return whole[cut], np.diff(np.append(cut, len(whole))) + WINDOW - 1, anchors[cut]

    def windows(self, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows of pieces, as pieces of their own with a hash of all their words for an anchor."""
        counts = sizes - WINDOW + 1
        each = np.repeat(at - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return each, np.full(len(each), WINDOW), self._runs(each, WINDOW)

    def cut_out(self, at: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The texts of pieces."""
        begin, end = self.starts[at], self.ends[at + sizes - 1]
        offsets = np.append(0, np.cumsum(end - begin))
        letters = self.data[np.repeat(begin - offsets[:-1], end - begin) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, 1):
        words = Passages(part.column(1))
        at, _, anchors = words.pieces()
        yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(words.text[at])), pa.array(anchors)], ["id", "anchor"])


def _shared_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, version, text, shared anchors, anchors to split) to pieces."""
    for part in text_slices(batches, 2):
        words = Passages(part.column(2))
        at, sizes, anchors = words.pieces()

        def among(column: pa.Array) -> np.ndarray:
            lengths = column.value_lengths().to_numpy()
            known = column.flatten().to_numpy().astype(np.uint64) * BASE + np.repeat(np.arange(len(column), dtype=np.uint64), lengths)
            return np.isin(anchors.astype(np.uint64) * BASE + words.text[at].astype(np.uint64), known)

        shared, split = among(part.column(3)), among(part.column(4))
        pieces = (at[shared & ~split], sizes[shared & ~split], anchors[shared & ~split]), words.windows(at[split], sizes[split])
        at, sizes, anchors = (np.concatenate(both) for both in zip(*pieces, strict=True))
        text = words.text[at]
        yield pa.RecordBatch.from_arrays(
            [part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)), pa.array(at - words.first[text]),
             pa.array(sizes), pa.array(anchors), words.cut_out(at, sizes)], ["id", "version", "first", "size", "anchor", "words"])


class FMIndex:
    """Pieces of numbered words, searched backwards; each piece has an owner, and smaller owners count."""

    def __init__(self, text: np.ndarray, owners: np.ndarray):
        """``text`` has a zero after every piece; ``owners`` has one number for each place."""
        self._text, size = text, len(text)
        # Suffixes in order of their first words: twice as many in each round, until no piece is longer.
        rank, wide = text.astype(np.int64), 1
        while True:
            later = np.zeros(size, np.int64)
            later[:-wide] = rank[wide:]
            key = rank * (rank.max() + 1) + later
            order = np.argsort(key, kind="stable")
            new = np.append(False, key[order[1:]] != key[order[:-1]])
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(new)
            wide *= 2
            if wide > _LONGEST + WINDOW or rank.max() == size - 1:
                break
        before = text[order - 1]
        # The wavelet matrix: the bits of each level, highest first, and how many are set before every 64th.
        self._levels, moved = [], before
        for level in range(int(text.max()).bit_length() - 1, -1, -1):
            bits = (moved >> level & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 - size % 64, bool)), bitorder="little").view(np.uint64)
            counts = np.cumsum(np.append(0, np.bitwise_count(packed)), dtype=np.int32)
            self._levels.append((level, packed, counts, size - int(bits.sum())))
            moved = np.concatenate([moved[~bits], moved[bits]])
        # From a word's place in the last level to its place among the sorted suffixes.
        self._shift = np.zeros(int(text.max()) + 1, np.int64)
        found, first = np.unique(moved, return_index=True)
        self._shift[found] = np.searchsorted(np.sort(text), found) - first
        # The least owner of 1, 2, 4, ... neighbouring suffixes.
        self._least = [owners[order]]
        while 2 ** len(self._least) <= size:
            last, half = self._least[-1], 2 ** (len(self._least) - 1)
            self._least.append(np.append(np.minimum(last[:-half], last[half:]), last[len(last) - half:]))
        self._least = np.stack(self._least)

    def _step(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes are sorted that begin with ``word`` and go on like those before ``at``."""
        for level, packed, counts, zeros in self._levels:
            block, bit = at >> 6, (at & 63).astype(np.uint64)
            ones = counts[block] + np.bitwise_count(packed[block] & (np.uint64(1) << bit) - np.uint64(1))
            at = np.where(word >> level & 1, zeros + ones, at - ones)
        return at + self._shift[word]

    def repeats(self, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece, start and end of the longest intervals of a window or more that a smaller owner has, too."""
        piece, found = np.flatnonzero(ends - starts >= WINDOW), []
        left = right = ends[piece]
        low, high = np.zeros(len(piece), np.int64), np.full(len(piece), len(self._text))
        while len(piece):
            word = self._text[left - 1]
            low, high = self._step(word, low), self._step(word, high)
            width = np.maximum(high - low, 1)
            level = np.frexp(width.astype(np.float64))[1] - 1
            at = np.minimum(low, len(self._text) - 1)
            least = np.minimum(self._least[level, at], self._least[level, np.maximum(high - (1 << level), 0)])
            more = (high > low) & (least < owners[piece])
            left = left - more
            ended = ~more | (left == starts[piece])
            report = ended & (right - left >= WINDOW)
            found.append((piece[report], left[report], right[report]))
            # Go on with the last window that reaches beyond the interval.
            right = np.where(ended, np.minimum(right - 1, left + WINDOW - 1), right)
            low, high, left = np.where(ended, 0, low), np.where(ended, len(self._text), high), np.where(ended, right, left)
            on = ~ended | (right - starts[piece] >= WINDOW)
            piece, left, right, low, high = piece[on], left[on], right[on], low[on], high[on]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def _search_shard(pieces: pa.Table) -> pa.Table:
    """Rows (shard, anchor, key, owner, words) to rows (anchor, key, owner, spans)."""
    pieces = pieces.combine_chunks()
    words = Words(pieces.column("words").chunk(0))
    count = len(words.starts) + len(pieces)
    places = np.arange(len(words.starts)) + words.text
    text = np.zeros(count, np.int64)
    text[places] = np.unique(words.hashes, return_inverse=True)[1] + 1
    owners = np.unique(pieces.column("owner").to_numpy(), return_inverse=True)[1].astype(np.int32)
    sizes = np.bincount(words.text, minlength=len(pieces))
    starts = words.first + np.arange(len(pieces))
    piece, left, right = FMIndex(text, np.repeat(owners, sizes + 1)).repeats(starts, starts + sizes, owners)
    order = np.argsort(piece, kind="stable")
    spans = pa.StructArray.from_arrays([pa.array((edge - starts[piece])[order]) for edge in (left, right)], ["start", "end"])
    offsets = np.append(0, np.cumsum(np.bincount(piece, minlength=len(pieces)))).astype(np.int32)
    return pieces.select(["anchor", "key", "owner"]).append_column("spans", pa.ListArray.from_arrays(pa.array(offsets), spans))


def _without(text: int) -> callable:
    """Takes the words in the last column's spans out of the texts and adds how many words there were and went."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            words, spans = Words(part.column(text)), part.column(part.num_columns - 1)
            base = np.repeat(words.first, spans.value_lengths().fill_null(0).to_numpy())
            edges, change = spans.flatten(), np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, base + edges.field("start").to_numpy(), 1)
            np.add.at(change, base + edges.field("end").to_numpy(), -1)
            gone = np.flatnonzero(np.cumsum(change)[:-1])
            # A word goes with the white space behind it.
            after = np.minimum(np.append(words.starts[1:], len(words.data)), words.offsets[words.text + 1])
            cut = np.zeros(len(words.data) + 1, np.int8)
            cut[words.starts[gone]] += 1
            cut[after[gone]] -= 1
            kept = np.cumsum(cut, dtype=np.int8)[:-1] == 0
            offsets = np.append(0, np.cumsum(kept))[words.offsets].astype(np.int32)
            left = pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(words.data[kept]))
            left = pa.compute.if_else(part.column(text).is_valid(), left, None)
            counts = [pa.array(np.bincount(of, minlength=len(part))) for of in (words.text, words.text[gone])]
            yield pa.RecordBatch.from_arrays([*part.columns[:text], left, *part.columns[text + 1:-1], *counts],
                                             [*part.schema.names[:-1], "n_words", "n_removed"])

    return run


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(id, version, spans)``: the words that smaller documents have, for every row ``(id, version, text)`` with any."""
    id_type = docs.schema["id"].dataType.simpleString()
    anchors = docs.select("id", "text").mapInArrow(_anchors, f"id {id_type}, anchor long")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high")
    hits = stored(anchors.join(shared, "anchor").groupBy("id").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("n") >= _MANY, F.col("anchor"))).alias("split")), "shared-anchors")
    texts = stored(mark_keys(docs, "id", hits, "found").where("found").drop("found").join(hits, "id").select(
        "id", "version", "text", "anchors", "split"), "sharing-texts")
    pieces = texts.mapInArrow(_shared_pieces, f"id {id_type}, version long, first long, size long, anchor long, words string").withColumn(
        "key", F.xxhash64("words"))

    total = hits.agg(F.sum(F.size("anchors"))).first()[0] or 0
    shards = 1 + total * 2 * WINDOW // _SHARD
    distinct = pieces.groupBy("anchor", "key").agg(F.min("id").alias("owner"), F.first("words").alias("words"))
    found = distinct.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard").applyInArrow(
        _search_shard, f"anchor long, key long, owner {id_type}, spans array<struct<start:long,end:long>>")
    found = stored(found, "repeated-pieces")

    # The first document with a piece keeps what no smaller one has, all others lose it.
    whole = F.array(F.struct(F.col("first").alias("start"), (F.col("first") + F.col("size")).alias("end")))
    part = F.transform("spans", lambda s: F.struct((s["start"] + F.col("first")).alias("start"), (s["end"] + F.col("first")).alias("end")))
    spans = F.when(F.col("id") > F.col("owner"), whole).otherwise(part)
    return pieces.drop("words").join(found, ["anchor", "key"]).withColumn("spans", spans).where(F.size("spans") > 0).groupBy(
        "id", "version").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out of every text the words that a window of 13 words shares with a document of a smaller id.

    White space between the words that stay is kept.  Adds ``n_words`` and
    ``n_removed``, replacing columns of these names.  Windows are judged on the
    texts as given, so a passage stays in its first document only.  Rows with
    equal ids take nothing from each other.  Rows without an id stay whole and
    take nothing from others; null texts stay null.
    """
    df = df.drop("n_words", "n_removed")
    version, spans, found = (free_name(df, n) for n in ("_version", "_spans", "_found"))
    keyed = df.withColumn(version, F.xxhash64(text_col))
    repeated = stored(repeated_spans(keyed.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(version).alias("version"), F.col(text_col).alias("text"))), "repeated-spans")
    repeated = repeated.withColumnsRenamed({"id": id_col, "version": version, "spans": spans})
    marked = mark_keys(keyed, id_col, repeated, found)
    columns = [*df.columns, spans]
    changed = marked.where(found).join(repeated, [id_col, version], "left").select(columns)
    same = marked.where(~F.col(found)).withColumn(spans, F.lit(None).cast(repeated.schema[spans].dataType)).select(columns)
    return changed.union(same).mapInArrow(
        _without(df.columns.index(text_col)), df.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema)


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Of every document how many words repeat a smaller one's, and a fingerprint of the words that stay."""
    left = remove_repeated_passages(read_table(spark, base, "documents", ["doc_id", "text"]))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
