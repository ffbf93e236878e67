"""Categorical Naive Bayes as count tables.

The model is a table ``(label, pos, value, n)``: one class row per label
(``pos`` and ``value`` null, ``n`` its training rows) and one feature row
per label, 0-based position and value.  Its size grows with the number of
distinct values, not with the training rows.

Two scoring rules are offered:

* ``counts`` - ``score(c) = n(c) * prod_p n(c, p, x_p)`` over the query's
  non-null positions; a value unseen for ``c`` makes the score 0.  Scores are
  compared exactly, however large they are; the largest positive score wins, ties to the smallest label,
  and a query with no positive score gets null.
* ``probability`` - the textbook smoothed rule
  ``n(c)/N * prod_p (n(c, p, x_p) + alpha) / (n(c) + alpha * V_p)``, where
  ``V_p`` is the number of distinct training values at position ``p``.  A class
  that shares no value with a query scores by the query's non-null positions
  alone, so the best of these is found once for each set of positions.

Queries are matched to feature counts with an equi-join on
``(pos, value)``; the model side is broadcast only after its size is
checked, otherwise hot values are split across tasks.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, skew_join

EXACT = "decimal(38,0)"
# Products whose natural logarithm stays below this fit comfortably in 38 digits.
EXACT_LOG_LIMIT = 35 * math.log(10)
# Longer ones are kept as digits to this base; a digit times a count fits in 38 decimal digits.
BASE = 10**18


def naive_bayes_train(examples: DataFrame, features_col: str = "features", label_col: str = "label") -> DataFrame:
    """Count model of labelled examples (rows with a null label are ignored)."""
    labelled = examples.where(F.col(label_col).isNotNull())
    classes = labelled.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    values = (
        labelled.select(F.col(label_col).alias("label"), F.posexplode(features_col).alias("pos", "value"))
        .where(F.col("value").isNotNull())
        .groupBy("label", "pos", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return classes.select("label", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("value"),
                          "n").unionByName(values.select("label", F.col("pos").cast("int"), "value", "n"))


def _query_values(rows: DataFrame, id_col: str, features_col: str) -> DataFrame:
    return (
        rows.select(F.col(id_col).alias("id"), F.posexplode(features_col).alias("pos", "value"))
        .where(F.col("value").isNotNull())
        .select("id", F.col("pos").cast("int").alias("pos"), "value")
    )


def _match(rows: DataFrame, model: DataFrame, id_col: str, features_col: str,
           max_broadcast_rows: int) -> DataFrame:
    """``(id, label, pos, n)`` for every non-null query position whose value the class has seen."""
    counts = model.where(F.col("pos").isNotNull()).select("pos", "value", "label", "n")
    values = _query_values(rows, id_col, features_col)
    if counts.count() <= max_broadcast_rows:
        return values.join(F.broadcast(counts), ["pos", "value"])
    return skew_join(values, counts, ["pos", "value"], "inner")


def _classes(model: DataFrame) -> DataFrame:
    return broadcast_if_small(model.where(F.col("pos").isNull()).select("label", F.col("n").cast("long").alias("nc")))


def _split(value: Column) -> tuple[Column, Column]:
    """What is above the last digit to ``BASE``, and that digit."""
    base = F.lit(BASE).cast(EXACT)
    return F.call_function("div", value, base), (value % base).cast("long")


def _long_product(first: Column, factors: Column) -> Column:
    """The product's digits to ``BASE``, highest first."""
    def times(digits: Column, factor: Column) -> Column:
        def step(done: Column, digit: Column) -> Column:
            above, last = _split((digit.cast(EXACT) * factor.cast(EXACT)).cast(EXACT) + done["carry"].cast(EXACT))
            return F.struct(above.alias("carry"), F.concat(done["digits"], F.array(last)).alias("digits"))

        start = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<long>").alias("digits"))
        return F.aggregate(digits, start, step, lambda done: F.when(
            done["carry"] > 0, F.concat(done["digits"], _digits(done["carry"]))).otherwise(done["digits"]))

    return F.reverse(F.aggregate(factors, _digits(first), times))


def _digits(value: Column) -> Column:
    """The digits to ``BASE`` of a positive long, lowest first."""
    above, last = _split(value.cast(EXACT))
    return F.when(above > 0, F.array(last, above)).otherwise(F.array(last))


def naive_bayes_predict(rows: DataFrame, model: DataFrame, scoring: str = "counts", alpha: float = 1.0,
                        id_col: str = "id", features_col: str = "features",
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(id, prediction, score)`` for every row of ``rows`` under ``model``."""
    if scoring == "counts":
        return _predict_counts(rows, model, id_col, features_col, max_broadcast_rows)
    if scoring == "probability":
        return _predict_probability(rows, model, alpha, id_col, features_col, max_broadcast_rows)
    raise ValueError(f"unknown scoring rule: {scoring}")


def _non_null_positions(features_col: str):
    return F.coalesce(F.size(F.filter(F.col(features_col), lambda x: x.isNotNull())), F.lit(0))


def _predict_counts(rows: DataFrame, model: DataFrame, id_col: str, features_col: str,
                    max_broadcast_rows: int) -> DataFrame:
    classes = _classes(model)
    queries = rows.select(F.col(id_col).alias("id"), _non_null_positions(features_col).alias("needed"))
    matched = _match(rows, model, id_col, features_col, max_broadcast_rows)
    per_class = matched.groupBy("id", "label").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum(F.log(F.col("n").cast("double"))).alias("logp"),
        F.collect_list("n").alias("factors"),
    ).join(classes, "label")
    log_score = F.col("logp") + F.log(F.col("nc").cast("double"))
    exact = F.aggregate("factors", F.col("nc").cast(EXACT), lambda acc, x: (acc * x.cast(EXACT)).cast(EXACT))
    # Short products have two digits as well, so that all compare by number of digits, then digit by digit.
    digits = F.when(log_score < EXACT_LOG_LIMIT, F.array(*_split(exact))).otherwise(_long_product(F.col("nc"), F.col("factors")))
    scored = per_class.join(queries, "id").where(F.col("m") == F.col("needed")).select(
        "id", "label", digits.alias("digits"), log_score.alias("log_score"))
    neg = F.struct(
        (-F.size("digits")).alias("a"), F.transform("digits", lambda d: -d).alias("b"),
        F.col("label").alias("label"), F.col("log_score").alias("log_score"),
    )
    best = scored.groupBy("id").agg(F.min(neg).alias("best")).select(
        "id", F.col("best.label").alias("prediction"),
        F.exp(F.col("best.log_score")).alias("score"))
    # A query without non-null values scores n(c) for every class: the largest class wins.
    prior = classes.orderBy(F.desc("nc"), "label").first() or (None, None)
    empty = queries.where(F.col("needed") == 0).select(
        "id", F.lit(prior[0]).cast("string").alias("prediction"), F.lit(prior[1]).cast("double").alias("score"))
    found = queries.where(F.col("needed") > 0).select("id").join(best, "id", "left")
    return found.unionByName(empty)


def _predict_probability(rows: DataFrame, model: DataFrame, alpha: float, id_col: str, features_col: str,
                         max_broadcast_rows: int) -> DataFrame:
    classes = _classes(model)
    total = float(classes.agg(F.sum("nc")).first()[0] or 0)
    width = model.where(F.col("pos").isNotNull()).groupBy("pos").agg(F.count_distinct("value").alias("v")).collect()
    distinct_values = {int(r["pos"]): int(r["v"]) for r in width}
    max_pos = max(distinct_values) if distinct_values else -1
    v_by_pos = F.array(*[F.lit(float(distinct_values.get(p, 0))) for p in range(max_pos + 1)]) if max_pos >= 0 \
        else F.array().cast("array<double>")

    # V_p of the non-null positions: all that the score of a class without a common value depends on.
    widths = F.filter(F.transform(F.coalesce(F.col(features_col), F.array().cast("array<string>")), lambda x, i: F.when(
        x.isNotNull(), F.coalesce(F.get(v_by_pos, i), F.lit(0.0)))), lambda v: v.isNotNull())
    queries = rows.select(F.col(id_col).alias("id"), widths.alias("widths"))
    nc = F.col("nc").cast("double")
    base = F.aggregate("widths", nc / F.lit(total), lambda acc, v: acc * (F.lit(alpha) / (nc + F.lit(alpha) * v)))

    def best(score: Column) -> Column:
        return F.min(F.struct((-score).alias("neg"), F.col("label").alias("label")))

    # Scores within rounding of the best are near ties; exact fractions settle them.
    near = 1 - 1e-9
    patterns = queries.select("widths").distinct().crossJoin(classes).withColumn("score", base)
    highest = patterns.groupBy("widths").agg(best(F.col("score")).alias("unseen"))
    tied = patterns.join(highest, "widths").where(F.col("score") >= -F.col("unseen.neg") * near).groupBy("widths").agg(
        F.first("unseen").alias("unseen"), F.collect_list(F.struct("label", "nc", F.array().cast("array<long>").alias("ns"))).alias("unseen_near"))
    boosts = _match(rows, model, id_col, features_col, max_broadcast_rows).groupBy("id", "label").agg(
        F.sort_array(F.collect_list(F.col("n").cast("long"))).alias("ns"))
    boost = F.aggregate("ns", F.lit(1.0), lambda acc, n: acc * ((n + F.lit(alpha)) / F.lit(alpha)))
    scored = boosts.join(classes, "label").join(queries, "id").withColumn("score", base * boost)
    highest = scored.groupBy("id").agg(best(F.col("score")).alias("seen"))
    seen = scored.join(highest, "id").where(F.col("score") >= -F.col("seen.neg") * near).groupBy("id").agg(
        F.first("seen").alias("seen"), F.collect_list(F.struct("label", "nc", "ns")).alias("seen_near"))
    # A common value only raises a score, so a class that is in both counts by its score in ``seen``.
    found = queries.join(broadcast_if_small(tied), "widths", "left").join(seen, "id", "left").withColumn("best", F.least("unseen", "seen"))

    def close(side: str) -> Column:
        return F.when(F.col(f"{side}.neg") <= F.col("best.neg") * near, F.col(f"{side}_near")).otherwise(F.array().cast(tied.schema["unseen_near"].dataType))

    labels = F.transform(close("seen"), lambda c: c["label"])
    others = F.filter(F.coalesce(close("unseen"), F.array().cast(tied.schema["unseen_near"].dataType)), lambda c: ~F.array_contains(labels, c["label"]))
    found = found.withColumn("ties", F.concat(close("seen"), others))
    settled = _exact_winner(alpha)(F.when(F.size("ties") > 1, F.col("ties")), F.col("widths"))
    return found.select("id", F.coalesce(settled, F.col("best.label")).alias("prediction"), (-F.col("best.neg")).alias("score"))


def _exact_winner(alpha: float):
    """Of classes ``(label, nc, ns)`` the one with the largest smoothed score, ties to the smallest label; null for null."""

    @F.pandas_udf("string")
    def winner(ties: pd.Series, widths: pd.Series) -> pd.Series:
        from fractions import Fraction

        smooth = Fraction(alpha)

        def score(nc: int, ns: list[int], widths: list[float]) -> Fraction:
            value = Fraction(int(nc))
            for n in ns:
                value *= (int(n) + smooth) / smooth
            for width in widths:
                value /= int(nc) + smooth * int(width)
            return value

        return pd.Series([None if classes is None else min((-score(c["nc"], c["ns"], w), c["label"]) for c in classes)[1]
                          for classes, w in zip(ties, widths, strict=True)], dtype=object)

    return winner
