"""Byte-level BPE over whole texts, encoded in halves that are joined pairwise.

Encodings form a monoid: the encoding of two joined texts is that of each,
except around the seam.  A text is halved until its parts are short, the parts
are encoded, and neighbours are joined by encoding a window around the seam
again.  The window grows until both its ends lie where a word ends and white
space begins.  No match of the split pattern reaches across such a place,
whatever surrounds it, so all tokens outside the window stay as they are.
Decoding joins the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import tokenizer_file
from millrace.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A place that every split keeps: the end of a word, before white space.
_WORD_END = re.compile(r"(?<=\S)(?=[ \t\n\r])")
#: A long run of what the split pattern takes for white space.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
_LEAF = 16_384
_WINDOW = 64
#: Characters of text, or tokens, sent on at once.
_AT_ONCE = 4_000_000


class BytePairs:
    """Encoder and decoder for a vocabulary given as lines of base64 token and rank."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN, leaf: int = _LEAF):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self._one_match = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=table, special_tokens={})
        self._tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self._tokens[rank] = token
        self._leaf = leaf

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._halves(text[at:run.start()]) + self._one_match.encode_ordinary(text[run.start():end])
            at = end
        return ids + self._halves(text[at:])

    def _halves(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._encoding.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self._halves(left), right, self._halves(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        start = self._last_word_end(left)
        end = self._first_word_end(right)
        keep = self._tokens_in(reversed(left_ids), left[start:])
        drop = self._tokens_in(right_ids, right[:end])
        seam = self._encoding.encode_ordinary(left[start:] + right[:end])
        return left_ids[:len(left_ids) - keep] + seam + right_ids[drop:]

    def _last_word_end(self, text: str) -> int:
        """Where the window begins in the left part; 0 if no place is safe."""
        width = _WINDOW
        while True:
            start = max(0, len(text) - width)
            found = [m.start() for m in _WORD_END.finditer(text, start)]
            if found or not start:
                return found[-1] if found else 0
            width *= 2

    def _first_word_end(self, text: str) -> int:
        found = _WORD_END.search(text)
        return found.start() if found else len(text)

    def _tokens_in(self, ids, text: str) -> int:
        """How many tokens, from the window's outer end on, make up ``text``."""
        size, count = len(text.encode("utf-8", "replace")), 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self._tokens[token])
            count += 1
        return count

    def decode(self, ids) -> bytes:
        if len(ids) <= self._leaf:
            return b"".join([self._tokens[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _pairs(file_name: str) -> BytePairs:
    with open(SparkFiles.get(file_name), "rb") as lines:
        return BytePairs(lines.read())


def _share(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to all executors, late ones too, and return its name there."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def _slices(column: pa.Array, weights: Iterator[int]) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold about ``_AT_ONCE`` together."""
    start, held = 0, 0
    for row, weight in enumerate(weights):
        held += weight
        if held >= _AT_ONCE:
            yield start, row + 1
            start, held = row + 1, 0
    if start < len(column):
        yield start, len(column)


def encode_texts(df: DataFrame, ranks_path: str, text_col: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as ``array<int>``; a null text has none.

    Repeated rows and empty texts are kept.  Strings of special tokens are
    ordinary text.  A column named ``output`` is replaced.
    """
    df = df.drop(output)
    name, at = _share(df.sparkSession, ranks_path), df.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(name)
        for batch in batches:
            texts = batch.column(at)
            for start, end in _slices(texts, (len(t.as_py() or "") for t in texts)):
                ids = [np.array(pairs.encode(t.as_py() or ""), np.int32) for t in texts[start:end]]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, output])

    return df.mapInArrow(encode, df.select("*", F.lit(None).cast("array<int>").alias(output)).schema)


def decode_tokens(df: DataFrame, ranks_path: str, ids_col: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give no bytes."""
    df = df.drop(output)
    name, at = _share(df.sparkSession, ranks_path), df.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(name)
        for batch in batches:
            texts = [pairs.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, output])

    return df.mapInArrow(decode, df.select("*", F.lit(None).cast("binary").alias(output)).schema)


def token_digests(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)``: fingerprints to compare two encodings by."""
    encoded = encode_texts(df.select(id_col, text_col), ranks_path, text_col).drop(text_col)
    hashed = encoded.select(id_col, F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(
        F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "token_ids")
    return decode_tokens(hashed, ranks_path).select(
        id_col, "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """The token fingerprints of every document, by default with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return token_digests(read_table(spark, base, "documents"), ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))
