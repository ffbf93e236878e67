"""Cosine k-means jobs over the 16-dimensional ``vectors`` table and the shared embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import kmeans as ops
from millrace.operators.vectors import quarantine, valid_points
from millrace.plans.common import load
from millrace.rounds import ModelStore
from millrace.session import cut_lineage, scratch_path
from millrace.sources.centroids import scan_centroids, write_centroids
from millrace.sources.delimited import write_delimited

K = 5
SEED = 42
ROUNDS = 20
DIM = 16
EMBEDDING_DIM = 64


def _points(spark: SparkSession, base: str, keep: list[str] | None = None) -> DataFrame:
    """Valid, de-duplicated points, materialised once for seeding, every round and the labelling."""
    vectors = load(spark, base, "vectors", ["vec_id", "features", "label"], spread=True)
    return cut_lineage(valid_points(vectors, DIM, keep=keep))


def _long_form(df: DataFrame) -> DataFrame:
    return df.select("cluster", "pos", "value")


def vector_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Distinct vectors unusable for distances, with the first failing reason."""
    return quarantine(load(spark, base, "vectors", ["vec_id", "features"]), DIM)


def kmeans_seed(spark: SparkSession, base: str) -> DataFrame:
    """The 5 seed centroids as ``(cluster, pos, value)`` rows."""
    return ops.centroid_rows(spark, ops.kmeans_seed(_points(spark, base), K, SEED))


def kmeans_assign(spark: SparkSession, base: str) -> DataFrame:
    """Every valid point's nearest seed centroid and its distance."""
    points = _points(spark, base)
    seeds = ops.kmeans_seed(points, K, SEED)
    return ops.kmeans_assign(points, seeds, DIM).select(
        F.col("id").alias("vec_id"), "cluster", "distance")


def kmeans_update(spark: SparkSession, base: str) -> DataFrame:
    """The centroids after one update from the seeds."""
    points = _points(spark, base)
    return ops.centroid_rows(spark, ops.kmeans_update(points, ops.kmeans_seed(points, K, SEED), DIM))


def _fit(spark: SparkSession, points: DataFrame, dim: int, state_dir: str | None = None) -> ops.Centroids:
    state_dir = state_dir or scratch_path(spark, "kmeans")
    return ops.kmeans_fit(points, K, ROUNDS, SEED, dim, state_dir=state_dir)[0]


def kmeans_centroids(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """The centroids after 20 rounds, as ``(cluster, pos, value)`` rows; a rerun with ``state_dir`` resumes there."""
    return ops.centroid_rows(spark, _fit(spark, _points(spark, base), DIM, state_dir))


def kmeans_model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The centroids after 20 rounds, written as text lines and loaded back as the model."""
    path = scratch_path(spark, "centroids")
    write_centroids(spark, _fit(spark, _points(spark, base), DIM), path)
    return scan_centroids(spark, path)


def kmeans_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Every valid point labelled with its cluster after 20 rounds (-1 for all-zero points)."""
    points = _points(spark, base)
    centroids = _fit(spark, points, DIM)
    return ops.kmeans_assign(points, centroids, DIM).select(F.col("id").alias("vec_id"), "cluster")


def run_kmeans_clustering(spark: SparkSession, vectors_path: str, output_path: str, centroids_path: str,
                          quarantine_path: str, state_dir: str) -> None:
    """Cluster the vectors at ``vectors_path`` and write labels, centroids and rejects.

    Labels are written as ``vec_id<TAB>cluster`` lines, the centroids as
    ``cluster<TAB>v1,...,v16`` lines and invalid vectors, with their reason,
    to ``quarantine_path``.  Finished rounds are kept in ``state_dir``.
    """
    vectors = spark.read.parquet(vectors_path).select("vec_id", "features")
    write_delimited(quarantine(vectors, DIM, reject_zero=False), quarantine_path)
    points = valid_points(vectors, DIM)
    centroids = _fit(spark, points, DIM, state_dir)
    labels = ops.kmeans_assign(points, centroids, DIM).select(F.col("id").alias("vec_id"), "cluster")
    write_delimited(labels, output_path)
    write_centroids(spark, centroids, centroids_path)


def kmeans_cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Points per final cluster and known label (null label for unlabelled points)."""
    points = _points(spark, base, keep=["label"])
    centroids = _fit(spark, points, DIM)
    labelled = ops.kmeans_assign(points, centroids, DIM)
    return labelled.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("points"))


def kmeans_round_history(spark: SparkSession, base: str) -> DataFrame:
    """The centroids after every round 0 (the seeds) to 20."""
    state_dir = scratch_path(spark, "kmeans-history")
    _fit(spark, _points(spark, base), DIM, state_dir)
    store = ModelStore(spark, state_dir)
    rows = [(r, j, p, float(v)) for r in range(0, ROUNDS + 1)
            for j, c in enumerate(store.read(r)) for p, v in enumerate(c)]
    return spark.createDataFrame(rows, "round int, cluster int, pos int, value double")


def kmeans_converged(spark: SparkSession, base: str, state_dir: str | None = None, centroids_path: str | None = None) -> DataFrame:
    """Rounds until no point changes cluster (at most 100), then a final assignment.

    A rerun with the same ``state_dir`` resumes there, with the same result.
    The final centroids are written to the new folder ``centroids_path``.
    """
    points = _points(spark, base)
    centroids, rounds = ops.kmeans_fit(points, K, 100, SEED, DIM, state_dir=state_dir or scratch_path(spark, "kmeans-stable"),
                                       until_stable=True)
    write_centroids(spark, centroids, centroids_path or scratch_path(spark, "centroids"))
    labelled = ops.kmeans_assign(points, centroids, DIM)
    return labelled.select(F.col("id").alias("vec_id"), "cluster", F.lit(rounds).cast("int").alias("rounds"))


def embeddings_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """k-means (k = 5, 20 rounds) on the 64-dimensional embeddings."""
    emb = load(spark, base, "embeddings", ["vec_id", "embedding"], spread=True)
    points = cut_lineage(valid_points(emb, EMBEDDING_DIM, features_col="embedding"))
    centroids = _fit(spark, points, EMBEDDING_DIM)
    return ops.kmeans_assign(points, centroids, EMBEDDING_DIM).select(F.col("id").alias("vec_id"), "cluster")
