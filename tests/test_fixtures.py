"""Small exact cases: hand-worked inputs and results for every operator."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.operators import graph, kmeans, matrix, naive_bayes, text
from millrace.operators.vectors import valid_points
from millrace.sources.adjacency import scan_adjacency_list
from millrace.sources.count_model import scan_count_model
from millrace.sources.delimited import scan_delimited, write_delimited
from millrace.sources.features import scan_feature_rows
from millrace.sources.files import scan_with_source_file


def rows(df):
    return [tuple(r) for r in df.collect()]


def documents(spark):
    return spark.createDataFrame(
        [(1, "red fish\nred  Fish"), (2, "fish\tred fish"), (3, ""), (4, None)], "doc_id long, text string")


def test_ranked_word_count(spark):
    ranked = text.word_frequency_rank(text.word_count(documents(spark), "text"))
    assert rows(ranked) == [(3, "fish"), (3, "red"), (1, "Fish")]


def test_word_count_keeps_vertical_tab_and_no_break_space(spark):
    # made-up text: a vertical tab and a no-break space must stay inside tokens
    df = spark.createDataFrame([("a\u000bb c d\fe",)], "text string")
    assert sorted(rows(text.word_count(df, "text"))) == [("a\u000bb", 1), ("c d", 1), ("e", 1)]


def test_inverted_index(spark):
    index = dict(rows(text.inverted_index(documents(spark), "doc_id", "text")))
    assert index == {"Fish": [1], "fish": [1, 2], "fish\tred": [2], "red": [1]}


def triples(spark, data):
    return spark.createDataFrame(data, "i long, j long, v long")


def test_matrix_sum_keeps_zero_cells(spark):
    a = triples(spark, [(1, 1, 2), (1, 2, 3)])
    c = triples(spark, [(1, 2, -3), (2, 1, 4)])
    assert sorted(rows(matrix.matrix_add(a, c))) == [(1, 1, 2), (1, 2, 0), (2, 1, 4)]


@pytest.mark.parametrize("hot_rows", [2_000_000, 1])
def test_matrix_product(spark, hot_rows):
    dense_a = [[1, 2, 3], [4, 5, 0], [7, 8, 9], [10, 11, 12]]
    dense_b = [[10, 15], [0, 2], [11, 9]]
    a = triples(spark, [(i + 1, j + 1, v) for i, r in enumerate(dense_a) for j, v in enumerate(r) if v])
    b = triples(spark, [(i + 1, j + 1, v) for i, r in enumerate(dense_b) for j, v in enumerate(r) if v])
    got = {(r[0], r[1]): int(r[2]) for r in matrix.matrix_multiply(a, b, hot_rows=hot_rows).collect()}
    assert got == {(1, 1): 43, (1, 2): 46, (2, 1): 40, (2, 2): 70, (3, 1): 169, (3, 2): 202,
                   (4, 1): 232, (4, 2): 280}
    square = triples(spark, [(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 4)])
    got = {(r[0], r[1]): int(r[2]) for r in matrix.matrix_multiply(square, square).collect()}
    assert got == {(1, 1): 7, (1, 2): 10, (2, 1): 15, (2, 2): 22}


def square_graph(spark):
    lines = spark.createDataFrame(
        [("A", 0.25, "B,C,D"), ("B", 0.25, "A,D"), ("C", 0.25, "A"), ("D", 0.25, "B,C")],
        "node string, rank double, links string")
    return graph.adjacency_from_lines(lines)


def ranks(df):
    return {r["node"]: round(r["rank"], 6) for r in df.collect()}


def test_pagerank_rounds(spark, scratch):
    v, e = square_graph(spark)
    assert ranks(graph.pagerank_step(v, e)) == {"A": 0.36875, "B": 0.252083, "C": 0.327083, "D": 0.252083}
    assert ranks(graph.pagerank(v, e, 15, state_dir=os.path.join(scratch, "s1"))) == {
        "A": 0.714538, "B": 0.475774, "C": 0.550774, "D": 0.475774}
    assert ranks(graph.pagerank(v, e, 15, teleport="uniform")) == {
        "A": 0.324562, "B": 0.225146, "C": 0.225146, "D": 0.225146}


def test_pagerank_resumes_from_finished_rounds(spark, scratch):
    v, e = square_graph(spark)
    state = os.path.join(scratch, "resume")
    graph.pagerank(v, e, 7, state_dir=state)
    resumed = graph.pagerank(v, e, 15, state_dir=state)
    assert ranks(resumed) == {"A": 0.714538, "B": 0.475774, "C": 0.550774, "D": 0.475774}


def test_pagerank_repeated_links_and_unlisted_sink(spark):
    lines = spark.createDataFrame([("A", 0.6, "B, B,C,"), ("B", 0.4, "A")], "node string, rank double, links string")
    v, e = graph.adjacency_from_lines(lines)
    assert ranks(graph.pagerank_step(v, e)) == {"A": 0.39, "B": 0.49, "C": 0.32}


def test_rank_order_is_numeric(spark):
    df = spark.createDataFrame([(10.0, "a"), (2.0, "b"), (0.0001, "c"), (0.5, "d")], "rank double, node string")
    assert [r[0] for r in graph.pagerank_ranking(df).collect()] == [0.0001, 0.5, 2.0, 10.0]


def points(spark, data):
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(data)], "vec_id long, features array<double>")
    return valid_points(df, 2)


FIVE = [(1, 0), (0, 1), (9, 2), (2, 5), (3, 3)]


def test_kmeans_seed_assign_update(spark):
    pts = points(spark, FIVE)
    seeds = kmeans.kmeans_seed(pts, 2, 42)
    assert seeds == [[2.0, 5.0], [0.0, 1.0]]
    init = [[1.0, 0.0], [0.0, 1.0]]
    assigned = {r["id"]: r["cluster"] for r in kmeans.kmeans_assign(pts, init, 2).collect()}
    assert assigned == {0: 0, 1: 1, 2: 0, 3: 1, 4: 0}
    for rounds in (1, 20):
        fitted, _ = kmeans.kmeans_fit(pts, 2, rounds, init=init, dim=2)
        assert [[round(x, 6) for x in c] for c in fitted] == [[4.333333, 1.666667], [1.0, 3.0]]


def test_kmeans_zero_point_and_empty_cluster(spark):
    pts = points(spark, FIVE + [(0, 0)])
    labelled = {r["id"]: r["cluster"] for r in kmeans.kmeans_assign(pts, [[1.0, 0.0], [0.0, 1.0]], 2).collect()}
    assert labelled[5] == -1
    fitted, _ = kmeans.kmeans_fit(pts, 3, 5, init=[[1.0, 0.0], [0.0, 1.0], [-1.0, -1.0]], dim=2)
    assert [round(x, 6) for x in fitted[0]] == [4.333333, 1.666667]
    assert fitted[2] == [-1.0, -1.0]


def labelled_points(spark):
    data = [(1, 0), (4, 1), (2, 1), (1, 1), (1, 2), (1, 4), (0, 1)]
    labels = [0, 0, 0, 1, 1, 2, 2]
    df = spark.createDataFrame([(i, [float(x) for x in p], labels[i]) for i, p in enumerate(data)],
                               "vec_id long, features array<double>, label int")
    return valid_points(df, 2, keep=["label"])


def nb_examples(spark):
    data = [("no", ["sunny", "hot"])] * 2 + [
        ("yes", ["sunny", "hot"]), ("yes", ["sunny", "mild"]), ("yes", ["rain", "hot"]),
        ("yes", ["rain", "mild"]), ("yes", ["rain", "mild"]), ("yes", ["rain", "cool"])]
    return spark.createDataFrame([(i, f, lab) for i, (lab, f) in enumerate(data)],
                                 "id long, features array<string>, label string")


def test_naive_bayes(spark):
    model = naive_bayes.naive_bayes_train(nb_examples(spark))
    got = sorted(rows(model), key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or ""))
    assert got == [("no", None, None, 2), ("no", 0, "sunny", 2), ("no", 1, "hot", 2),
                   ("yes", None, None, 6), ("yes", 0, "rain", 4), ("yes", 0, "sunny", 2),
                   ("yes", 1, "cool", 1), ("yes", 1, "hot", 2), ("yes", 1, "mild", 3)]
    queries = spark.createDataFrame([(1, ["sunny", "hot"]), (2, ["rain", "mild"]), (3, ["snow", "hot"])],
                                    "id long, features array<string>")
    counts = {r["id"]: r["prediction"] for r in naive_bayes.naive_bayes_predict(queries, model).collect()}
    assert counts == {1: "yes", 2: "yes", 3: None}
    prob = {r["id"]: (r["prediction"], round(r["score"], 6))
            for r in naive_bayes.naive_bayes_predict(queries, model, "probability").collect()}
    assert prob == {1: ("no", 0.1125), 2: ("yes", 0.208333), 3: ("no", 0.0375)}


def write_text(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_delimited_strict(spark, scratch):
    good = os.path.join(scratch, "good")
    write_text(good, "part.txt", "1\t2\t3\n")
    assert rows(scan_delimited(spark, good, "i long, j long, v long")) == [(1, 2, 3)]
    for name, body in (("short", "1\t2\n"), ("bad", "1\tx\t3\n")):
        path = os.path.join(scratch, name)
        write_text(path, "part.txt", body)
        with pytest.raises(Exception):
            scan_delimited(spark, path, "i long, j long, v long").collect()


def test_scan_with_source_file_decodes_names(spark, scratch):
    folder = os.path.join(scratch, "docs")
    write_text(folder, "a b.txt", "x\n")
    write_text(folder, "c+d.txt", "y\n")
    assert sorted(rows(scan_with_source_file(spark, folder))) == [("a b.txt", "x"), ("c+d.txt", "y")]


def test_scan_adjacency_list(spark, scratch):
    folder = os.path.join(scratch, "adj")
    write_text(folder, "part.txt", "A\t0.5\tB,C\nB\t0.5\t\n")
    v, e = scan_adjacency_list(spark, folder)
    assert sorted(rows(e)) == [("A", "B"), ("A", "C")]
    assert dict(rows(v)) == {"A": 0.5, "B": 0.5, "C": 0.0}


def test_scan_feature_rows(spark, scratch):
    folder = os.path.join(scratch, "features")
    write_text(folder, "part.txt", "1.5,2,1\n")
    df = scan_feature_rows(spark, folder, labelled=True, has_id=False, label_type="double")
    r = df.collect()[0]
    assert list(r["features"]) == [1.5, 2.0] and r["label"] == 1.0


def test_scan_count_model(spark, scratch):
    folder = os.path.join(scratch, "model")
    write_text(folder, "part.txt", "yes\t6\nyes,0,rain\t4\n")
    assert sorted(rows(scan_count_model(spark, folder)), key=lambda r: r[1] is not None) == [
        ("yes", None, None, 6), ("yes", 0, "rain", 4)]


def test_write_delimited_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([("w", None, [1, 2])], "a string, b string, c array<int>")
    path = os.path.join(scratch, "out")
    write_delimited(df, path)
    assert [r[0] for r in spark.read.text(path).collect()] == ["w\t\t1,2"]
    with pytest.raises(Exception):
        write_delimited(df, path)


def test_hot_key_join_matches_plain_join(spark):
    big = spark.range(2000).select((F.col("id") % 3).alias("k"), F.col("id").alias("x"))
    small = spark.createDataFrame([(0, "zero"), (1, "one"), (1, "uno")], "k long, name string")
    from millrace.operators.joins import skew_join

    plain = sorted(rows(big.join(small, "k")))
    assert sorted(rows(skew_join(big, small, ["k"], hot_rows=100))) == plain
    left = sorted(rows(skew_join(big, small, ["k"], "left", hot_rows=100)), key=str)
    assert left == sorted(rows(big.join(small, "k", "left")), key=str)


def test_pagerank_until_stable_reaches_the_fixed_point(spark):
    v, e = square_graph(spark)
    # A lower damping converges in a few dozen rounds; the stopping rule is the same.
    stable, rounds = graph.pagerank_until_stable(v, e, tolerance=1e-10, max_rounds=200, damping=0.5)
    fixed = {r["node"]: r["rank"] for r in graph.pagerank(v, e, rounds + 30, damping=0.5).collect()}
    assert rounds < 200
    assert all(abs(r["rank"] - fixed[r["node"]]) < 1e-10 for r in stable.collect())


def test_ranks_of_a_graph_in_many_parts_are_those_of_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_PART", 25)
    edges = [(f"n{i % 40}", f"n{i * 7 % 53}") for i in range(200)] + [("n1", "n1"), ("n1", "n2"), ("n1", "n2")]
    e = spark.createDataFrame(edges, "src string, dst string")
    v = graph.vertices_of(spark.createDataFrame([("alone", 1.0), ("n3", 0.5)], "node string, rank double"), e)
    stable, rounds = graph.pagerank_until_stable(v, e, tolerance=0.0, max_rounds=7, check_every=5)
    plain = {r.node: r["rank"] for r in graph.pagerank(v, e, 7).collect()}
    found = {r.node: r["rank"] for r in stable.collect()}
    assert rounds == 7 and found.keys() == plain.keys()
    assert all(abs(found[n] - plain[n]) < 1e-12 for n in plain)
