"""Token ids in files: frequency-ranked, byte-aligned and quick to decode.

Frequent ids get small numbers.  A number takes one to four bytes without
leading zeros; two bits say how many, four numbers to a control byte.  Control
bytes and data bytes are kept apart, so a block is decoded with numpy: a table
gives the lengths behind each control byte, a running sum the places, and the
numbers are gathered at once.

The files are Parquet, one row for each block of documents, in ascending order
of document id: control bytes, data bytes, and ids and token counts of the
documents.  The table of ranks lies beside them.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import stored, tokenizer_file
from millrace.llm.words import Words, text_slices
from millrace.session import scratch_path
from millrace.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tokens in a block; a longer document has a block of its own.
BLOCK = 250_000
#: Up to this letter, lower case and normal forms leave letters as letters.
_PLAIN = "\u012f"
#: Lengths of the four numbers behind each control byte.
_LENGTHS = np.array([[(control >> 2 * k & 3) + 1 for k in range(4)] for control in range(256)], np.uint8)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.astype(np.uint8).tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack` was given."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    used = np.arange(4, dtype=np.uint8) < lengths[:, None]
    out = np.zeros((count, 4), np.uint8)
    out[used] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


class WordEncoder:
    """Ids by a tokenizer that lower-cases, whose split never joins what white space parts, and whose words end with a mark.

    Each word is encoded once and remembered by its hash, in arrays, for as
    long as there is room.  Words of plain letters need no normal form and no
    split, so they are encoded together, and the marks tell where each ends.
    Texts that hold a special token are encoded whole.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer, self._plain, self._most = Tokenizer.from_file(path), Tokenizer.from_file(path), most
        self._plain.normalizer = None
        self._plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary, mark = self._tokenizer.get_vocab(), self._tokenizer.model.end_of_word_suffix
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self._special = "|".join(re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values())
        self.dtype = np.dtype("<u2" if len(self._last) <= 2**16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        # The word with hash 0 is taken to have no ids; it keeps the table from being empty.
        self._hashes, self._starts, self._ids = np.zeros(1, np.uint64), np.zeros(2, np.int64), np.zeros(0, self.dtype)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all ids."""
        plain = np.array([w.isalpha() and max(w) <= _PLAIN for w in words], bool)
        joined = " ".join(w.lower() for w, p in zip(words, plain, strict=True) if p)
        ids = np.array(self._plain.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.dtype)
        others = [np.array(found.ids, self.dtype) for found in self._tokenizer.encode_batch_fast(
            [w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False)]
        lengths = np.zeros(len(words), np.int64)
        lengths[plain] = np.diff(np.flatnonzero(self._last[ids]), prepend=-1)
        lengths[~plain] = [len(found) for found in others]
        flat, of_plain = np.empty(lengths.sum(), self.dtype), np.repeat(plain, lengths)
        flat[of_plain] = ids
        flat[~of_plain] = np.concatenate([*others, ids[:0]])
        return lengths, flat

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, ``end_id`` after it included, and all ids."""
        words = Words(texts, folded=True)
        found, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._hashes) + len(found) > self._most:
            self._forget()
        at = np.minimum(np.searchsorted(self._hashes, found), len(self._hashes) - 1)
        new = self._hashes[at] != found
        if new.any():
            data = words.data.tobytes()
            lengths, ids = self._encode([data[i:j].decode() for i, j in zip(words.starts[first[new]], words.ends[first[new]], strict=True)])
            hashes = np.append(self._hashes, found[new])
            order = np.argsort(hashes, kind="stable")
            lengths = np.append(np.diff(self._starts), lengths)
            self._ids = np.append(self._ids, ids)[_ranges((np.cumsum(lengths) - lengths)[order], lengths[order])]
            self._hashes, self._starts = hashes[order], np.append(0, np.cumsum(lengths[order]))
        at = np.searchsorted(self._hashes, found)[which]
        lengths = self._starts[at + 1] - self._starts[at]
        sizes = np.bincount(words.text, lengths, len(texts)).astype(np.int64) + 1
        out = np.full(sizes.sum(), end_id, self.dtype)
        out[np.arange(lengths.sum()) + np.repeat(words.text, lengths)] = self._ids[_ranges(self._starts[at], lengths)]
        special = pc.fill_null(pc.match_substring_regex(texts, self._special, ignore_case=True), False) if self._special else None
        if special and pc.any(special).as_py():
            parts = np.split(out, np.cumsum(sizes)[:-1])
            for row in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
                ids = self._tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids
                parts[row] = np.array([*ids, end_id], self.dtype)
            sizes, out = np.array([len(part) for part in parts]), np.concatenate(parts)
        return sizes, out


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _tokenize(file_name: str, end_id: int) -> Callable:
    """Rows (id, text) to rows (id, n_tokens, tokens), the tokens as numbers of two or four bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(SparkFiles.get(file_name))
        for part in text_slices(batches, 1):
            sizes, ids = encoder.encode(part.column(1), end_id)
            offsets = np.append(0, np.cumsum(sizes * encoder.dtype.itemsize)).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), packed], ["doc_id", "n_tokens", "tokens"])

    return run


def _numbers(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // count}")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for size, packed in zip(*batch.columns, strict=True):
            found = np.bincount(_numbers(packed.as_py(), size.as_py()))
            if len(found) > len(counts):
                counts = np.pad(counts, (0, len(found) - len(counts)))
            counts[:len(found)] += found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


def _blocks(rank_of: np.ndarray) -> Callable:
    """Rows (id, n_tokens, tokens) in order to one row for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, sizes, parts, number = [], [], [], 0

        def block() -> pa.RecordBatch:
            control, data = pack(np.concatenate(parts))
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([sum(sizes)], pa.int64()), pa.array([docs], pa.list_(batch.column(0).type)),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([control]), pa.array([data])],
                ["block", "n_tokens", "doc_ids", "doc_tokens", "control", "data"])

        held = 0
        for batch in batches:
            for doc, size, packed in zip(*batch.columns, strict=True):
                docs.append(doc.as_py())
                sizes.append(size.as_py())
                parts.append(rank_of[_numbers(packed.as_py(), sizes[-1])])
                held += sizes[-1]
                if held >= BLOCK:
                    yield block()
                    docs, sizes, parts, number, held = [], [], [], number + 1, 0
        if docs:
            yield block()

    return run


def write_token_files(df: DataFrame, tokenizer_path: str, path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the token files to the new folder ``path``.

    A null or empty text is ``end_id`` alone.  Documents are in ascending order
    of their id, null first; rows of one id are in order of their tokens.  The
    texts are encoded once, where they are read; only ids are sorted.
    """
    spark, id_type = df.sparkSession, df.schema[id_col].dataType.simpleString()
    spark.sparkContext.addFile(tokenizer_path)
    encoded = stored(df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _tokenize(tokenizer_path.rsplit("/", 1)[-1], end_id), f"doc_id {id_type}, n_tokens long, tokens binary"), "tokens")

    # One row for each id of the vocabulary.
    counts = encoded.select("n_tokens", "tokens").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [row.id for row in counts.orderBy(F.desc("n"), "id").select("id").collect()]
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame([(by_rank,)], "ids array<int>").coalesce(1).write.parquet(f"{path}/ranks")

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "tokens")
    blocks = ordered.mapInArrow(_blocks(rank_of), f"block long, n_tokens long, doc_ids array<{id_type}>, doc_tokens array<long>, "
                                                  "control binary, data binary")
    blocks.withColumn("file", F.spark_partition_id()).write.parquet(f"{path}/blocks")


def _decode(id_of: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count, docs, sizes, control, data in zip(*batch.columns, strict=True):
                ids = id_of[unpack(control.as_py(), data.as_py(), count.as_py())]
                ends = np.cumsum(sizes.values.to_numpy(), dtype=np.int64)
                starts = ends - sizes.values.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(starts + start.as_py()),
                     pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1:]).astype(np.int32)), pa.array(ids))],
                    ["doc_id", "start", "token_ids"])

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, token_ids)`` of every document; ``start`` counts the tokens of all documents before it."""
    blocks = spark.read.parquet(f"{path}/blocks")
    id_of = np.array(spark.read.parquet(f"{path}/ranks").first().ids, np.int32)
    files = blocks.groupBy("file").agg(F.sum("n_tokens").alias("words"))
    files = files.select("file", (F.sum("words").over(Window.orderBy("file")) - F.col("words")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("file", "block", "n_tokens", within.alias("within")).join(files, "file").select(
        "file", "block", (F.col("before") + F.col("within")).alias("start"))
    return blocks.join(starts, ["file", "block"]).select(
        "start", "n_tokens", "doc_ids", "doc_tokens", "control", "data").mapInArrow(
        _decode(id_of), f"doc_id {blocks.schema['doc_ids'].dataType.elementType.simpleString()}, start long, token_ids array<int>")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch.column(2)]
        sizes = [len(ids.values) for ids in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(found, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, base: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token files of all documents, read them back and return each document's place, length and checksum.

    The tokenizer is by default the one in the folder ``TOKENIZER_DIR``.
    """
    tokenizer_path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), tokenizer_path, path, end_id)
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
