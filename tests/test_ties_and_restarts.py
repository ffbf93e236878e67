"""Exact ties, restarts, deliveries in several files and sessions away from UTC."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from millrace.operators.kmeans import kmeans_fit
from millrace.operators.logs import delay_seconds
from millrace.operators.naive_bayes import naive_bayes_predict
from millrace.operators.vectors import quarantine, valid_points
from millrace.plans import relational
from millrace.sources.adjacency import scan_adjacency_list


@pytest.mark.parametrize("size", [1, 10**8])
def test_equal_naive_bayes_scores_go_to_the_smallest_label(spark, size):
    # 3 * 8 * 10 and 5 * 6 * 8, also times a factor that takes the scores beyond 38 digits.
    counts = {"b": (3, [8, 10]), "a": (5, [6, 8])}
    model = [(label, None, None, n * size) for label, (n, _) in counts.items()]
    model += [(label, pos, "x", n * size) for label, (_, ns) in counts.items() for pos, n in enumerate([*ns, 1, 1, 1])]
    rows = spark.createDataFrame([(1, ["x"] * 5)], "id long, features array<string>")
    found = naive_bayes_predict(rows, spark.createDataFrame(model, "label string, pos int, value string, n long"))
    assert found.first().prediction == "a"


@pytest.mark.parametrize("size", [10**6, 3 * 10**18])
def test_close_naive_bayes_scores_are_compared_exactly(spark, size):
    # 1,000,001 * 999,999 is less than 1,000,000 * 1,000,000 by one part in 10**12.
    counts = {"a": [1_000_001, 999_999], "b": [1_000_000, 1_000_000]}
    model = [(label, None, None, size) for label in counts]
    model += [(label, pos, "x", n) for label, ns in counts.items() for pos, n in enumerate([*ns, size, size, size])]
    rows = spark.createDataFrame([(1, ["x"] * 5), (2, ["x", None, "x", "x", "x"])], "id long, features array<string>")
    found = naive_bayes_predict(rows, spark.createDataFrame(model, "label string, pos int, value string, n long"))
    assert {r.id: r.prediction for r in found.collect()} == {1: "b", 2: "a"}


@pytest.mark.parametrize("scoring", ["counts", "probability"])
def test_naive_bayes_takes_any_number_of_classes(spark, scoring):
    model = [(f"c{i:05}", pos, value, 1 + (i == 7)) for i in range(10_050) for pos, value in ((None, None), (0, f"v{i}"))]
    rows = spark.createDataFrame([(1, ["v10049"]), (2, [None]), (3, ["other"])], "id long, features array<string>")
    found = naive_bayes_predict(rows, spark.createDataFrame(model, "label string, pos int, value string, n long"), scoring)
    assert {r.id: r.prediction for r in found.collect()} == {
        1: "c10049", 2: "c00007", 3: "c00007" if scoring == "probability" else None}


def test_an_empty_rank_is_null(spark, scratch):
    with open(os.path.join(scratch, "links.txt"), "w") as f:
        f.write("a\t\tb\nb\t0.5\ta\n")
    vertices, edges = scan_adjacency_list(spark, scratch)
    assert edges.count() == 2 and {r[0]: r["rank"] for r in vertices.collect()} == {"a": 0.0, "b": 0.5}


def test_delays_ignore_the_clock_change_of_the_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2026-03-08 01:30:00' ts, timestamp_ntz'2026-03-08 03:30:00' received_at")
        assert df.select(delay_seconds()).first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_the_later_delivery_file_wins(spark, scratch):
    schema, folder = "name string, age int, state string", f"{scratch}/members.parquet"
    for part, age in (("z", 30), ("a", 40)):  # the later file comes first by name
        spark.createDataFrame([("ann", age, "NY")], schema).coalesce(1).write.parquet(f"{scratch}/{part}")
        (file,) = (f for f in os.listdir(f"{scratch}/{part}") if f.endswith(".parquet"))
        os.makedirs(folder, exist_ok=True)
        os.link(f"{scratch}/{part}/{file}", f"{folder}/{part}.parquet")
        time.sleep(1.1)
    assert [r.age for r in relational.member_upsert(spark, scratch).collect()] == [40]


def test_delay_of_a_null_time_is_null(spark):
    df = spark.createDataFrame([(None, dt.datetime(2026, 1, 1))], "ts timestamp_ntz, received_at timestamp_ntz")
    assert df.select(delay_seconds()).first()[0] is None


def test_a_finished_stable_clustering_resumes_with_the_same_rounds(spark, scratch):
    rows = [(i, [float(i % 7), float(i % 5 + 1), float(i % 3)]) for i in range(60)]
    points = valid_points(spark.createDataFrame(rows, "vec_id long, features array<double>"), 3)
    first, second, third = (kmeans_fit(points, 3, 50, dim=3, state_dir=f"{scratch}/rounds", until_stable=True) for _ in range(3))
    assert first == second == third == kmeans_fit(points, 3, 50, dim=3, until_stable=True)


def test_zero_vectors_can_stay_out_of_the_rejects(spark):
    rows = [(1, [0.0, 0.0]), (2, [1.0, None]), (3, None), (4, [1.0]), (5, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, features array<double>")
    assert {r.vec_id for r in quarantine(df, 2).collect()} == {1, 2, 3, 4}
    assert {r.vec_id for r in quarantine(df, 2, reject_zero=False).collect()} == {2, 3, 4}
