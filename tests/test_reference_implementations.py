"""Jobs without reference SQL checked against plain-Python versions of the same algorithms."""

from __future__ import annotations

import hashlib
import math
import os

import pyarrow.parquet as pq
import pytest

from millrace.plans import graph, kmeans, naive_bayes


def table(data_dir, sf, name):
    return pq.read_table(os.path.join(data_dir, sf, f"{name}.parquet")).to_pylist()


def valid_vectors(rows, dim=16):
    seen = {}
    for r in rows:
        f = r["features"]
        if f is not None and len(f) == dim and all(x is not None for x in f):
            seen[r["vec_id"]] = (f, r["label"])
    return seen


def norm(a):
    total = 0.0
    for x in a:
        total = total + x * x
    return math.sqrt(total)


def dist(a, b):
    na, nb = norm(a), norm(b)
    if na == 0.0 or nb == 0.0:
        return None
    dot = 0.0
    for x, y in zip(a, b):
        dot = dot + x * y
    return 1.0 - dot / (na * nb)


def nearest(p, cents):
    best = None
    for j, c in enumerate(cents):
        d = dist(p, c)
        if d is not None and (best is None or d < best[0]):
            best = (d, j)
    return (-1, None) if best is None else (best[1], best[0])


def seeds(points, k=5, seed=42):
    nonzero = [(hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i) for i, (f, _) in points.items()
               if any(x != 0.0 for x in f)]
    return [list(points[i][0]) for _, i in sorted(nonzero)[:k]]


def update(points, cents):
    sums = {j: [0.0] * len(cents[0]) for j in range(len(cents))}
    counts = {j: 0 for j in range(len(cents))}
    for f, _ in points.values():
        j, _ = nearest(f, cents)
        if j < 0:
            continue
        counts[j] += 1
        sums[j] = [s + x for s, x in zip(sums[j], f)]
    return [[s / counts[j] for s in sums[j]] if counts[j] else list(cents[j]) for j in range(len(cents))]


@pytest.fixture(scope="module")
def vectors(data_dir):
    return valid_vectors(table(data_dir, "sf0.01", "vectors"))


def centroids_of(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["cluster"], {})[r["pos"]] = r["value"]
    return [[out[j][p] for p in sorted(out[j])] for j in sorted(out)]


def close(a, b, tol=1e-9):
    return all(abs(x - y) <= tol for ca, cb in zip(a, b) for x, y in zip(ca, cb))


def test_kmeans_stages(spark, data_dir, vectors):
    base = os.path.join(data_dir, "sf0.01")
    s = seeds(vectors)
    assert centroids_of(kmeans.kmeans_seed(spark, base)) == s
    assigned = {r["vec_id"]: (r["cluster"], r["distance"]) for r in kmeans.kmeans_assign(spark, base).collect()}
    for i, (f, _) in vectors.items():
        j, d = nearest(f, s)
        assert assigned[i][0] == j
        assert (d is None and assigned[i][1] is None) or abs(assigned[i][1] - d) <= 1e-12
    assert close(centroids_of(kmeans.kmeans_update(spark, base)), update(vectors, s))


def test_kmeans_twenty_rounds(spark, data_dir, vectors):
    base = os.path.join(data_dir, "sf0.01")
    cents = seeds(vectors)
    for _ in range(20):
        cents = update(vectors, cents)
    assert close(centroids_of(kmeans.kmeans_centroids(spark, base)), cents, 1e-8)
    labels = {r["vec_id"]: r["cluster"] for r in kmeans.kmeans_clustering(spark, base).collect()}
    expected = {i: nearest(f, cents)[0] for i, (f, _) in vectors.items()}
    assert sum(labels[i] != expected[i] for i in expected) == 0
    profile = kmeans.kmeans_cluster_profile(spark, base).collect()
    assert sum(r["points"] for r in profile) == len(vectors)
    history = kmeans.kmeans_round_history(spark, base)
    assert history.select("round").distinct().count() == 21


def test_kmeans_converged_is_a_fixed_point(spark, data_dir, vectors):
    base = os.path.join(data_dir, "sf0.01")
    rows = kmeans.kmeans_converged(spark, base).collect()
    rounds = {r["rounds"] for r in rows}
    assert len(rounds) == 1
    cents = seeds(vectors)
    for _ in range(rounds.pop()):
        cents = update(vectors, cents)
    labels = {r["vec_id"]: r["cluster"] for r in rows}
    assert all(labels[i] == nearest(f, cents)[0] for i, (f, _) in vectors.items())
    assert close(update(vectors, cents), cents, 1e-9)


def test_pagerank_converged(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    from millrace.operators import graph as ops
    from millrace.plans.common import load

    v, e = ops.adjacency_from_lines(load(spark, base, "link_lines", ["node", "rank", "links"]))
    # 0.85 ** 170 < 1e-11: far enough along for the fixed point within the tolerance checked.
    fixed = {r["node"]: r["rank"] for r in ops.pagerank(v, e, 170).collect()}
    got = graph.pagerank_converged(spark, base).collect()
    assert len({r["rounds"] for r in got}) == 1
    assert all(abs(r["rank"] - fixed[r["node"]]) <= 1e-8 for r in got)


def test_naive_bayes_probability(spark, data_dir):
    seen = {}
    for r in table(data_dir, "sf0.01", "examples"):
        seen[r["example_id"]] = r
    train = [r for r in seen.values() if r["label"] is not None]
    classes, counts, values = {}, {}, {}
    for r in train:
        classes[r["label"]] = classes.get(r["label"], 0) + 1
        for p, x in enumerate(r["features"] or []):
            if x is not None:
                counts[(r["label"], p, x)] = counts.get((r["label"], p, x), 0) + 1
                values.setdefault(p, set()).add(x)
    total = len(train)
    expected = {}
    for r in seen.values():
        if r["label"] is not None:
            continue
        scores = {}
        for c, nc in classes.items():
            s = nc / total
            for p, x in enumerate(r["features"] or []):
                if x is not None:
                    s *= (counts.get((c, p, x), 0) + 1.0) / (nc + 1.0 * len(values.get(p, ())))
            scores[c] = s
        best = min(scores, key=lambda c: (-scores[c], c))
        expected[r["example_id"]] = (best, scores[best])
    got = {r["example_id"]: (r["prediction"], r["score"])
           for r in naive_bayes.naive_bayes_predict_probability(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert set(got) == set(expected)
    for i, (c, s) in expected.items():
        assert got[i][0] == c and math.isclose(got[i][1], s, rel_tol=1e-9)
