"""Kernels of PageRank over parts of a graph, for use inside Arrow-batched grouped functions.

A part is one row: its vertices by position, and their links sorted by target.
A message holds what the vertices of one part pass on to those of another.
Each part also keeps its own ranks, in a message to itself without positions.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_SCHEMA = ("part int, rank array<double>, teleport array<double>, source array<int>, weight array<double>, first array<int>, "
               "target array<int>, to_part array<int>, ends array<int>")
MESSAGE_SCHEMA = "part int, target array<int>, value array<double>, moved double"


def _row(**columns) -> pa.Table:
    kinds = {"i": pa.int32(), "f": pa.float64()}
    return pa.table({name: pa.array([x], pa.list_(kinds[x.dtype.kind])) if isinstance(x, np.ndarray) else pa.array([x], pa.int32())
                     for name, x in columns.items()})


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted ``keys`` begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new).astype(np.int32)


def pack(vertices: pa.Table, links: pa.Table) -> pa.Table:
    """The row of one part, from ``(part, at, rank, teleport)`` and ``(part, source, to_part, target, weight)``."""
    if not len(vertices):
        return _row(part=0, rank=np.zeros(0), teleport=np.zeros(0), source=np.zeros(0, np.int32), weight=np.zeros(0), first=np.zeros(0, np.int32),
                    target=np.zeros(0, np.int32), to_part=np.zeros(0, np.int32), ends=np.zeros(0, np.int32)).slice(0, 0)
    order = np.argsort(vertices["at"].to_numpy())
    source, to_part, target, weight = (links[c].to_numpy() for c in ("source", "to_part", "target", "weight"))
    by_target = np.lexsort((target, to_part))
    source, to_part, target, weight = source[by_target], to_part[by_target], target[by_target], weight[by_target]
    first = _starts(to_part, target)
    parts = _starts(to_part[first])
    return _row(part=vertices["part"][0].as_py(), rank=vertices["rank"].to_numpy()[order], teleport=vertices["teleport"].to_numpy()[order],
                source=source, weight=weight, first=first, target=target[first], to_part=to_part[first][parts],
                ends=np.append(parts[1:], len(first)).astype(np.int32)[:len(parts)])


def _sent(part: dict, ranks: np.ndarray, moved: float) -> pa.Table:
    """The part's ranks, and what its vertices pass on."""
    passed = np.add.reduceat(ranks[part["source"]] * part["weight"], part["first"]) if len(part["first"]) else np.zeros(0)
    cuts = [0, *part["ends"]]
    spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({
        "part": pa.array([part["part"], *part["to_part"]], pa.int32()),
        "target": pa.array([None, *(part["target"][s] for s in spans)], pa.list_(pa.int32())),
        "value": pa.array([ranks, *(passed[s] for s in spans)], pa.list_(pa.float64())),
        "moved": pa.array([moved, *(None for _ in spans)], pa.float64()),
    })


def _read(part: pa.Table) -> dict:
    return {c: part[c][0].as_py() if c == "part" else part[c][0].values.to_numpy() for c in part.column_names}


def begin(part: pa.Table) -> pa.Table:
    """The messages that the starting ranks give."""
    part = _read(part)
    return _sent(part, part["rank"], float("inf"))


def next_round(damping: float):
    def step(messages: pa.Table, part: pa.Table) -> pa.Table:
        part = _read(part)
        inflow = np.zeros(len(part["teleport"]))
        before = part["rank"]
        # In a fixed order, so that a repeated task gives the same sums.
        for target, value in sorted(((t, v) for t, v in zip(messages["target"], messages["value"], strict=True)),
                                    key=lambda m: (m[0].is_valid, len(m[1]), m[1][0].as_py())):
            if target.is_valid:
                inflow[target.values.to_numpy()] += value.values.to_numpy()
            else:
                before = value.values.to_numpy()
        ranks = damping * inflow + part["teleport"]
        return _sent(part, ranks, float(np.abs(ranks - before).max()))

    return step
