"""Words of whole batches of texts at once, in numpy.

A word is a run of anything but the six ASCII white-space characters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text handled at once.
_AT_ONCE = 2_000_000
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[97:123] = _STOP[list(b".,;:!?")] = True
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64."""
    for _ in range(2):
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Words:
    """The words of a column of texts: where they start and end, in which text, and a hash of each.

    With ``folded``, A to Z are lower-cased, and a stop between a letter from a
    to z and the end of a word is a word of its own.
    """

    def __init__(self, texts: pa.Array, folded: bool = False):
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.data = _LOWER[self.data] if folded else self.data
        self.offsets = offsets - offsets[0]
        inside = _IN_WORD[self.data]
        after, before = np.append(False, inside), np.append(inside, False)
        after[self.offsets], before[self.offsets] = False, False  # no word reaches into the next text
        starts, ends = inside & ~after[:-1], inside & ~before[1:]
        if folded:
            stops = np.flatnonzero(ends & ~starts & _STOP[self.data])
            stops = stops[_LETTER[self.data[stops - 1]]]
            starts[stops] = ends[stops - 1] = True
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.text = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.first = np.searchsorted(self.text, np.arange(len(texts)))  # of each text
        lengths = self.ends - self.starts
        begin = np.cumsum(lengths) - lengths
        powers = np.cumprod(np.full(lengths.max(initial=1), BASE))
        letters = (self.data[inside] + np.uint64(1)) * powers[np.arange(lengths.sum()) - np.repeat(begin, lengths)]
        self.hashes = mix(np.add.reduceat(letters, begin)) if len(begin) else np.zeros(0, np.uint64)


def text_slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices with a bounded amount of text in column ``text``, or with one text."""
    for batch in batches:
        sizes = np.cumsum(np.array(pc.binary_length(batch.column(text)).fill_null(0), np.int64))
        start = 0
        while start < len(batch):
            end = max(start + 1, np.searchsorted(sizes, (sizes[start - 1] if start else 0) + _AT_ONCE, "right"))
            yield batch.slice(start, end - start)
            start = end
