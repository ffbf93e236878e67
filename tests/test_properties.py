"""Laws that hold for any input, checked on small generated tables (odd rows included)."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millrace.operators import graph, matrix, text

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up text pieces, with the separators that matter and characters that must stay inside tokens.
PIECES = st.sampled_from(["a", "B", "ab,", "é", "ﬁ", "中", " ", "  ", "\t", "\n", "\r", "\f", "\u000b", " ", ""])
LINES = st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=8).map("".join)), min_size=1, max_size=12)


@SETTINGS
@given(LINES)
def test_word_counts_sum_to_token_count(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    counts = {r["word"]: r["n"] for r in text.word_count(df, "line").collect()}
    tokens = [t for x in lines if x is not None for t in re.split(r"[ \t\n\r\f]+", x) if t]
    assert sum(counts.values()) == len(tokens)
    assert counts == {w: tokens.count(w) for w in set(tokens)}


NAMES = st.lists(st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "b", "c"])), max_size=10)


CELLS = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4), st.integers(-5, 5)), max_size=12)


@SETTINGS
@given(CELLS, CELLS)
def test_matrix_product_equals_dense_product(spark, a_cells, b_cells):
    schema = "i long, j long, v long"
    a = spark.createDataFrame(a_cells, schema)
    b = spark.createDataFrame(b_cells, schema)
    dense_a, dense_b = np.zeros((5, 5), dtype=np.int64), np.zeros((5, 5), dtype=np.int64)
    for i, j, v in a_cells:
        dense_a[i, j] += v
    for i, j, v in b_cells:
        dense_b[i, j] += v
    expected = dense_a @ dense_b
    got = {(r["i"], r["k"]): int(r["v"]) for r in matrix.matrix_multiply(a, b).collect()}
    for i in range(5):
        for k in range(5):
            assert got.get((i, k), 0) == expected[i, k]
    present_a = {(i, j) for i, j, _ in a_cells}
    present_b = {(i, j) for i, j, _ in b_cells}
    assert set(got) == {(i, k) for i, j in present_a for j2, k in present_b if j == j2}


@SETTINGS
@given(st.lists(st.lists(st.integers(0, 4), min_size=1, max_size=4), min_size=5, max_size=5))
def test_uniform_pagerank_keeps_total_rank_without_sinks(spark, links):
    lines = [(str(n), 0.2, ",".join(str(x) for x in out)) for n, out in enumerate(links)]
    df = spark.createDataFrame(lines, "node string, rank double, links string")
    v, e = graph.adjacency_from_lines(df)
    ranks = graph.pagerank(v, e, 3, teleport="uniform").collect()
    assert abs(sum(r["rank"] for r in ranks) - 1.0) < 1e-9
