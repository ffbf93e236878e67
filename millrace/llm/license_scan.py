"""Finding license notices in documents.

A text within a few words of a known wording holds some run of its words
unchanged.  Where such runs stand, wherever in a line, is a candidate block.  It
is compressed with every wording as a dictionary, and the wordings are ranked by
the bytes that they save.  Those that save a good part of their own size are
aligned with the block word by word.  The words that name a license or its
version must agree, so "CC BY 4.0" isn't taken for "CC BY-NC 4.0", nor one GNU
license for another.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.license_texts import LICENSE_TEXTS
from millrace.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
#: Words that name a license; so do numbers after "version", and "library" after "GNU".
_NAMING = re.compile(r"mit|isc|apache|bsd|mozilla|mpl|gnu|[al]?gpl(?:v[\d.]+)?|lesser|affero|general|creative|commons|cc0?"
                     r"|attribution|sharealike|noncommercial|noderiv(?:ative)?s|v?\d+\.[\d.]+|v\d+")
_SPDX = re.compile(r"(?i)SPDX-License-Identifier:[ \t]*((?:\(\s*)*[\w.+-]+(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+[\w.+-]+)*)")
_SPDX_NAME = re.compile(r"(?i)(?<![\w.+-])(WITH[ \t(]+)?(?!(?:AND|OR|WITH)[ \t(])([\w.+-]+)")
#: The share of a wording's words that may differ.
MAX_DIFFERENCE = 0.05
#: The share of its own compressed size that a wording must save to be compared word by word.
MIN_SAVED = 0.1


def _words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Words in lower case and their places."""
    found = list(_WORD.finditer(text))
    return [m[0].lower().replace("licence", "license") for m in found], [m.span() for m in found]


def _naming(words: list[str]) -> list[str]:
    return [w for before, w in zip(["", *words], words, strict=False)
            if _NAMING.fullmatch(w) or before == "version" and w.isdecimal() or (before, w) == ("gnu", "library")]


def _align(wording: list[str], words: list[str], limit: int) -> tuple[int, int] | None:
    """Fewest words to insert, delete or replace until ``words`` begin with ``wording``, and where that ends."""
    far = {}  # by shift: how much of the wording is aligned after so many differences
    for differ in range(limit + 1):
        reached = {}
        for shift in sorted(range(-differ, differ + 1), key=abs):
            at = max(far.get(shift, -2) + 1, far.get(shift + 1, -2) + 1, far.get(shift - 1, -1)) if differ else 0
            at = min(at, len(wording), len(words) - shift)
            if at < max(0, -shift):
                continue
            while at < len(wording) and at + shift < len(words) and wording[at] == words[at + shift]:
                at += 1
            if at == len(wording):
                return differ, at + shift
            reached[shift] = at
        far = reached
    return None


class _Compressor:
    """Sizes of texts when compressed, with or without knowing a wording."""

    def __init__(self, wording: str | None = None):
        known = wording and zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=known or None)

    def size(self, text: str) -> int:
        return len(self._compressor.compress(text.lower().encode("utf-8", "replace")))


def telling_words(texts, max_difference: float = MAX_DIFFERENCE) -> str:
    """A pattern that every text with a notice matches.

    It has one word more of each wording than may differ, so one at least is there.
    """
    found = {"license"}
    for _, text in texts:
        words = _words(text)[0]
        found.update(sorted(set(words), key=lambda w: (w not in found, -len(w), w))[:int(max_difference * len(words)) + 1])
    shortest = [w for w in found if not any(other in w for other in found - {w})]
    return "(?i)" + "|".join(sorted(re.escape(w).replace("license", "licen[cs]e") for w in shortest))


class LicenseMatcher:
    """Finds known wordings anywhere in a text."""

    def __init__(self, texts=LICENSE_TEXTS, max_difference: float = MAX_DIFFERENCE):
        self._texts, self._runs = [], defaultdict(list)
        self._names = {name.lower(): name for name, _ in texts}
        for name, text in texts:
            words = _words(text)[0]
            self._texts.append((name, text, words, _naming(words), int(max_difference * len(words))))
        self._alone, self._knowing = _Compressor(), [_Compressor(text) for _, text in texts]
        self._sizes = [self._alone.size(text) for _, text in texts]
        self._ranked = lru_cache(10_000)(self._rank)  # the same notices stand in many texts
        # So many differences leave a run of at least this length whole.
        self._run = max(1, min((4, *((len(words) - limit) // (limit + 1) for _, _, words, _, limit in self._texts))))
        for which, (_, _, words, _, limit) in enumerate(self._texts):
            for at in range(len(words) - self._run + 1 if limit else 1):
                self._runs[tuple(words[at:at + self._run])].append((which, at))

    def _rank(self, block: str) -> dict[int, float]:
        """Wordings that help to compress a block, best first, and the share of their own size that they save."""
        alone = self._alone.size(block)
        saved = [(alone - knowing.size(block)) / size for knowing, size in zip(self._knowing, self._sizes, strict=True)]
        return {which: saved[which] for which in sorted(range(len(saved)), key=saved.__getitem__, reverse=True) if saved[which] >= MIN_SAVED}

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """First and last word of every candidate block, and the wordings and starts that its runs point to."""
        found = {(which, at - offset) for at, run in enumerate(zip(*(words[k:] for k in range(self._run)), strict=False))
                 for which, offset in self._runs.get(run, ())}
        spans = sorted((max(0, at), at + len(self._texts[which][2]), which, at) for which, at in found)
        start, end, inside = 0, 0, []
        for first, last, which, at in spans:
            if inside and first >= end:
                yield start, min(end, len(words)), inside
                inside = []
            start, end = (start, max(end, last)) if inside else (first, last)
            inside.append((which, at))
        if inside:
            yield start, min(end, len(words)), inside

    def _wordings(self, text: str) -> Iterator[tuple[int, int, int, str, float, int]]:
        words, places = _words(text)
        for first, last, starts in self._blocks(words):
            ranked = self._ranked(text[places[first][0]:places[last - 1][1]])
            for which, at in starts:
                if which in ranked:
                    name, _, wording, naming, limit = self._texts[which]
                    for start in range(max(0, at - limit), min(at + limit, len(words) - 1) + 1):
                        fit = _align(wording, words[start:start + len(wording) + limit], limit)
                        if fit and _naming(words[start:start + fit[1]]) == naming:
                            yield len(wording) - fit[0], places[start][0], places[start + fit[1] - 1][1], name, ranked[which], fit[0]

    def _identifiers(self, text: str) -> Iterator[tuple[int, int, int, str, float, int]]:
        for line in _SPDX.finditer(text):
            start = line.start()
            for found in _SPDX_NAME.finditer(text, line.start(1), line.end(1)):
                if found[1] is None:  # what follows WITH is an exception, not a license
                    name = re.sub(r"(?i)(-only|-or-later|\+)$", "", found[2].rstrip("."))
                    yield sys.maxsize, start, found.end(), self._names.get(name.lower(), name), 1.0, 0
                start = found.end()

    def scan(self, text: str) -> Iterator[tuple[int, str, int, float, int]]:
        """Line (from 0), license, number of lines, share of its size that the wording saves and differing words of all notices.

        Notices don't overlap: the one with most words in common with its wording goes first.
        """
        taken, covered = [], bytearray(len(text))
        for notice in sorted((*self._identifiers(text), *self._wordings(text)), key=lambda n: (-n[0], n[5], n[1:5])):
            start, end = notice[1:3]
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                taken.append(notice)
        line, at = 0, 0
        for _, start, end, name, saved, differ in sorted(taken, key=lambda n: n[1]):
            line, at = line + text.count("\n", at, start), start
            yield line, name, text.count("\n", start, end) + 1, saved, differ


def find_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts=LICENSE_TEXTS) -> DataFrame:
    """One row for each license notice: ``(id, line, license, n_lines, saved, n_different)``.

    Whole texts are searched; those without any telling word of ``texts`` are
    passed over before they leave the JVM.  Null and empty texts have no
    notices, repeated rows each have their own.  An id column with the name of
    another result column is called ``id``.
    """
    names = ["line", "license", "n_lines", "saved", "n_different"]
    id_type, name = df.schema[id_col].dataType.simpleString(), "id" if id_col.lower() in names else id_col

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(texts)
        for batch in batches:
            found = [(row, *notice) for row, text in enumerate(batch.column(1)) for notice in matcher.scan(text.as_py())]
            columns = list(zip(*found, strict=True)) or [()] * 6
            types = (pa.int32(), pa.string(), pa.int32(), pa.float64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns[1:], types, strict=True))],
                [name, *names])

    return df.select(id_col, text_col).where(F.col(text_col).rlike(telling_words(texts))).mapInArrow(
        scan, f"`{name}` {id_type}, line int, license string, n_lines int, saved double, n_different int")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The license notices in all documents."""
    return find_licenses(read_table(spark, base, "documents"))
