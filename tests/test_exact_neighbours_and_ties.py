"""Pivot groups give the same neighbours as all pairs, and near ties of scores are settled exactly."""

from __future__ import annotations

import numpy as np
from millrace.operators.naive_bayes import naive_bayes_predict


def test_equal_smoothed_scores_go_to_the_smallest_label(spark):
    # With "x" both classes score exactly 12/55: 3/11 * 4/5 and 8/11 * 3/10. In floating point, "b" is ahead.
    model = [("a", None, None, 3), ("b", None, None, 8), ("a", 0, "x", 3), ("b", 0, "x", 2), ("b", 0, "y", 6)]
    tables = spark.createDataFrame(model, "label string, pos int, value string, n long")
    rows = spark.createDataFrame([(1, ["x"]), (2, ["y"]), (3, ["new"]), (4, [None]), (5, None)], "id long, features array<string>")
    found = {r.id: r.prediction for r in naive_bayes_predict(rows, tables, "probability").collect()}
    assert found == {1: "a", 2: "b", 3: "b", 4: "b", 5: "b"}


def test_equal_scores_without_common_values(spark):
    tables = spark.createDataFrame([("b", None, None, 4), ("a", None, None, 4), ("b", 0, "x", 4), ("a", 0, "y", 4)],
                                   "label string, pos int, value string, n long")
    rows = spark.createDataFrame([(1, ["new"]), (2, ["x"]), (3, [])], "id long, features array<string>")
    assert {r.id: r.prediction for r in naive_bayes_predict(rows, tables, "probability").collect()} == {1: "a", 2: "b", 3: "a"}
