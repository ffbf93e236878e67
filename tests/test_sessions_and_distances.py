"""Sessions, link distances, document folders and saved models on small made-up inputs."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from millrace.operators import graph, kmeans, logs
from millrace.plans import text
from millrace.sources.centroids import load_centroids, scan_centroids, write_centroids
from millrace.sources.files import scan_documents, scan_with_source_file, write_documents


def test_sessions_of_one_hot_name_match_a_walk_over_its_events(spark):
    rng, start = random.Random(1), datetime.datetime(2026, 1, 1)
    seconds = [0, 1800, 3600, 5401, 5401]  # a gap of exactly 30 minutes goes on, one second more does not
    for _ in range(3000):
        seconds.append(seconds[-1] + rng.choice([1, 60, 900, 1799, 1800, 1801, 7200]))
    want, last = [], None
    for s in seconds:
        if last is None or s - last > 1800:
            want.append([s, s, 0])
        want[-1][1:], last = [s, want[-1][2] + 1], s
    rows = [("hot", start + datetime.timedelta(seconds=s)) for s in seconds] + [("cold", start), (None, start), ("cold", None)]
    rng.shuffle(rows)
    found = logs.sessions(spark.createDataFrame(rows, "name string, ts timestamp_ntz").repartition(7)).collect()
    assert sorted((r.session_no, (r.start_ts - start).total_seconds(), (r.end_ts - start).total_seconds(), r.events)
                  for r in found if r.name == "hot") == [(i, *session) for i, session in enumerate(want, 1)]
    assert [tuple(r) for r in found if r.name != "hot"] == [("cold", 1, start, start, 1)]


def test_distance_follows_a_long_chain(spark):
    chain = [(str(i), str(i + 1)) for i in range(25)] + [("25", "home"), ("3", "3"), ("3", "20"), ("home", "0"), ("away", "off")] * 2
    edges = spark.createDataFrame(chain, "src string, dst string")
    vertices = spark.createDataFrame([(str(i),) for i in range(26)] + [("home",), ("away",), ("off",)], "node string")
    found = {r.node: r.clicks for r in graph.distance_to(vertices, edges, "home").collect()}
    assert found == {**{str(i): 26 - i for i in range(26)}, "3": 7, "2": 8, "1": 9, "0": 10, "home": 0, "away": None, "off": None}
    assert {r.clicks for r in graph.distance_to(vertices, edges, "nowhere").collect()} == {None}


def test_each_document_is_one_file_and_gives_its_name(spark, scratch):
    names = ["notes/q1 plan+x.txt", "a%2Fb.txt", "c d", "deep/er/é=1.txt"]
    rows = [(n, i, f"{n} {i}" if i else None) for n in names for i in range(50)]
    write_documents(spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(9), f"{scratch}/docs")
    read = spark.read.text(f"{scratch}/docs", recursiveFileLookup=True)
    assert len(read.inputFiles()) == len(names)
    found = scan_with_source_file(spark, f"{scratch}/docs").collect()
    assert sorted(map(tuple, found)) == sorted((n, line or "") for n, _, line in rows)
    index = {r.term: r.file_names for r in text.index_folder(spark, f"{scratch}/docs").collect()}
    assert index["1"] == sorted(n.rsplit("/", 1)[-1] for n in names)


def test_saved_centroids_are_the_model(spark, scratch):
    model = [[0.1 + 0.2, 1e-300, -0.0], [1 / 3, 2.5e17, 1.0]]
    write_centroids(spark, model, f"{scratch}/model")
    assert load_centroids(spark, f"{scratch}/model") == model
    assert scan_centroids(spark, f"{scratch}/model").count() == 6


def test_state_of_other_data_is_refused(spark, scratch):
    points = spark.createDataFrame([(i, [float(i % 5), 1.0], False) for i in range(40)], "id long, features array<double>, zero boolean")
    first = kmeans.kmeans_fit(points, 2, 3, state_dir=f"{scratch}/k")
    assert kmeans.kmeans_fit(points.repartition(5), 2, 3, state_dir=f"{scratch}/k") == first
    for other, k in ((points.where("id > 0"), 2), (points, 3)):
        with pytest.raises(ValueError, match="other data"):
            kmeans.kmeans_fit(other, k, 3, state_dir=f"{scratch}/k")
    vertices, edges = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "node string, rank double"), spark.createDataFrame([("a", "b")], "src string, dst string")
    graph.pagerank(vertices, edges, 2, state_dir=f"{scratch}/p")
    with pytest.raises(ValueError, match="other data"):
        graph.pagerank(vertices, edges.union(edges), 2, state_dir=f"{scratch}/p")


def test_a_document_takes_one_folder_with_one_file(spark, scratch):
    names = ["a b", "c+d/e", "50%", "x=[1]^{2}", "é", None, ""]
    rows = [(name, n, f"line {n}\r" if n else None) for name in names for n in range(3)]
    docs = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    write_documents(docs.repartition(5), f"{scratch}/docs")
    folders = [f for f in os.listdir(f"{scratch}/docs") if f.startswith("__doc=")]
    assert len(folders) == 6 and all(len(os.listdir(f"{scratch}/docs/{f}")) == 1 for f in folders)
    found = sorted((r["file_name"] or "", r["line"]) for r in scan_documents(spark, f"{scratch}/docs").collect())
    assert found == sorted((name or "", f"line {n}" if n else "") for name, n, _ in rows)
    with pytest.raises(Exception, match="exists"):
        write_documents(docs, f"{scratch}/docs")
