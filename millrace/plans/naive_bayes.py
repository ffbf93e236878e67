"""Categorical Naive Bayes jobs over shipment ``examples`` and over ``orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import naive_bayes as ops
from millrace.plans.common import load
from millrace.session import scratch_path
from millrace.sources.count_model import scan_count_model, write_count_model
from millrace.sources.delimited import write_delimited


def _examples(spark: SparkSession, base: str) -> DataFrame:
    df = load(spark, base, "examples", ["example_id", "features", "label"])
    return df.dropDuplicates(["example_id"])


def naive_bayes_train(spark: SparkSession, base: str) -> DataFrame:
    """The count model: rows per class, and per class, position and value."""
    return ops.naive_bayes_train(_examples(spark, base))


def naive_bayes_model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The count model written as text lines and loaded back as typed rows."""
    path = scratch_path(spark, "nb-model")
    write_count_model(ops.naive_bayes_train(_examples(spark, base)), path)
    return scan_count_model(spark, path)


def naive_bayes_classification(spark: SparkSession, base: str) -> DataFrame:
    """Train on labelled examples, save and reload the model, predict the unlabelled ones."""
    examples = _examples(spark, base)
    path = scratch_path(spark, "nb-model")
    write_count_model(ops.naive_bayes_train(examples), path)
    model = scan_count_model(spark, path)
    queries = examples.where(F.col("label").isNull())
    out = ops.naive_bayes_predict(queries, model, "counts", id_col="example_id")
    return out.select(F.col("id").alias("example_id"), "prediction")


def run_naive_bayes_classification(spark: SparkSession, examples_path: str, model_path: str,
                                   output_path: str) -> None:
    """Train on ``examples_path``, save the model to ``model_path``, reload it and write predictions.

    The model is written as ``label<TAB>n`` and ``label,pos,value<TAB>n``
    lines and predictions as ``example_id<TAB>prediction`` lines.
    """
    examples = spark.read.parquet(examples_path).select("example_id", "features", "label")
    examples = examples.dropDuplicates(["example_id"])
    write_count_model(ops.naive_bayes_train(examples), model_path)
    model = scan_count_model(spark, model_path)
    out = ops.naive_bayes_predict(examples.where(F.col("label").isNull()), model, "counts", id_col="example_id")
    write_delimited(out.select(F.col("id").alias("example_id"), "prediction"), output_path)


def naive_bayes_predict_probability(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed textbook Naive Bayes (alpha = 1) for the unlabelled examples, with the winning score."""
    examples = _examples(spark, base)
    model = ops.naive_bayes_train(examples)
    queries = examples.where(F.col("label").isNull())
    out = ops.naive_bayes_predict(queries, model, "probability", alpha=1.0, id_col="example_id")
    return out.select(F.col("id").alias("example_id"), "prediction", "score")


def _holdout(spark: SparkSession, base: str) -> DataFrame:
    labelled = _examples(spark, base).where(F.col("label").isNotNull())
    held = F.col("example_id") % 10 == 0
    model = ops.naive_bayes_train(labelled.where(~held))
    test = labelled.where(held)
    out = ops.naive_bayes_predict(test, model, "counts", id_col="example_id")
    return test.select(F.col("example_id").alias("id"), "label").join(out, "id")


def naive_bayes_holdout_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the count-product rule on labelled examples with ids divisible by ten."""
    scored = _holdout(spark, base)
    correct = F.sum(F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)).cast("long")
    return scored.agg(F.count(F.lit(1)).alias("tested"), correct.alias("correct")).select(
        "tested", "correct", (F.col("correct") / F.col("tested")).alias("accuracy"))


def naive_bayes_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Held-out test rows counted by (true label, predicted label)."""
    return _holdout(spark, base).groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def example_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per position and value: examples holding it, and how many of those are labelled."""
    values = _examples(spark, base).select("label", F.posexplode("features").alias("pos", "value"))
    return values.groupBy(F.col("pos").cast("int").alias("pos"), "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count("label").alias("labelled"))


def order_status_naive_bayes(spark: SparkSession, base: str) -> DataFrame:
    """Order status predicted from priority, order year and order month (ids divisible by ten)."""
    orders = load(spark, base, "orders", ["o_orderkey", "o_orderstatus", "o_orderdate", "o_orderpriority"])
    rows = orders.select(
        "o_orderkey",
        F.col("o_orderstatus").alias("label"),
        F.array(
            F.col("o_orderpriority"),
            F.year("o_orderdate").cast("string"),
            F.month("o_orderdate").cast("string"),
        ).alias("features"),
    )
    held = F.col("o_orderkey") % 10 == 0
    model = ops.naive_bayes_train(rows.where(~held & F.col("label").isNotNull()))
    out = ops.naive_bayes_predict(rows.where(held), model, "counts", id_col="o_orderkey")
    return out.select(F.col("id").alias("o_orderkey"), "prediction")
