"""Cosine k-means with plain-mean centroids.

Points are ``(id, features array<double>, zero boolean)`` rows from
:func:`millrace.operators.vectors.valid_points`.  Assignment uses cosine
distance ``1 - a.b / (|a| |c|)``; the update sets each centroid to the
arithmetic mean of the raw (not normalised) vectors assigned to it.  An
all-zero point has no direction: it gets cluster -1 and never moves a
centroid.  A cluster that attracts nothing keeps its centroid, so cluster
ids are stable.

The model is ``k`` centroids of ``dim`` values, a size fixed by the caller,
so it travels inside the distance function itself: each round is a single
pass over the cached points with one partial aggregate per cluster, and only
the ``k`` new centroids come back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import seed_digest
from millrace.functions import cosine
from millrace.rounds import ModelStore, checksum, claim

Centroids = list[list[float]]
CENTROID_SCHEMA = "cluster int, pos int, value double"


def _norm(c: Sequence[float]) -> float:
    total = 0.0
    for x in c:
        total = total + x * x
    return math.sqrt(total)


def kmeans_seed(points: DataFrame, k: int = 5, seed: int = 42) -> Centroids:
    """The ``k`` non-zero points with the smallest seeded MD5 digest of their id, ties by id.

    The sample depends only on the seed and the ids, not on partitioning.
    Raises if fewer than ``k`` points qualify.
    """
    chosen = (
        points.where(~F.col("zero"))
        .select("id", "features", seed_digest(seed, "id").alias("digest"))
        .orderBy("digest", "id")
        .limit(k)
        .collect()
    )
    if len(chosen) < k:
        raise ValueError(f"k-means needs {k} non-zero points, found {len(chosen)}")
    return [list(r["features"]) for r in chosen]


def assignment(features: str, centroids: Centroids, dim: int) -> tuple[Column, Column]:
    """``(cluster, distance)`` of the nearest centroid; ``(-1, null)`` when no distance exists.

    ``features`` names an ``array<double>`` column.  Exact ties go to the
    lowest cluster id; a zero centroid is never chosen.  The distances are
    computed batch by batch in an Arrow-backed pandas UDF with the ``k``
    centroids shipped inside the function, so no join and no per-round code
    generation is needed.
    """
    model = np.asarray(centroids, dtype=np.float64).reshape(len(centroids), dim)

    @F.pandas_udf("cluster int, distance double")
    def nearest_centroid(values: pd.Series) -> pd.DataFrame:
        idx, dist = cosine.nearest(cosine.stack(values, dim), model)
        return pd.DataFrame({"cluster": idx, "distance": dist})

    best = nearest_centroid(F.col(features))
    distance = F.when(~F.isnan(best["distance"]), best["distance"])
    return best["cluster"], distance


def kmeans_assign(points: DataFrame, centroids: Centroids, dim: int) -> DataFrame:
    """Points with their nearest ``cluster`` and ``distance``."""
    cluster, distance = assignment("features", centroids, dim)
    staged = points.withColumn("__best", F.struct(cluster.alias("c"), distance.alias("d")))
    return staged.withColumn("cluster", F.col("__best.c")).withColumn("distance", F.col("__best.d")).drop("__best")


def _update(points: DataFrame, centroids: Centroids, dim: int,
            previous: Centroids | None = None) -> tuple[Centroids, int | None]:
    cluster, _ = assignment("features", centroids, dim)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.expr(f"sum(features[{p}]) AS s{p}") for p in range(dim)]
    staged = points.select("features", cluster.alias("cluster"))
    changed = None
    if previous is not None:
        before, _ = assignment("features", previous, dim)
        staged = staged.withColumn("moved", (before != F.col("cluster")).cast("long"))
        aggs.append(F.sum("moved").alias("moved"))
    rows = staged.groupBy("cluster").agg(*aggs).collect()
    new = [list(c) for c in centroids]
    if previous is not None:
        changed = sum(r["moved"] for r in rows)
    for r in rows:
        j = r["cluster"]
        if j is None or j < 0:
            continue
        new[j] = [r[f"s{p}"] / r["n"] for p in range(dim)]
    return new, changed


def kmeans_update(points: DataFrame, centroids: Centroids, dim: int) -> Centroids:
    """One update: each centroid becomes the mean of the points nearest to it."""
    return _update(points, centroids, dim)[0]


def centroid_rows(spark: SparkSession, centroids: Centroids) -> DataFrame:
    rows = [(j, p, float(v)) for j, c in enumerate(centroids) for p, v in enumerate(c)]
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


def kmeans_fit(points: DataFrame, k: int = 5, iterations: int = 20, seed: int = 42, dim: int | None = None,
               init: Centroids | None = None, state_dir: str | None = None,
               until_stable: bool = False) -> tuple[Centroids, int]:
    """Seed (or take ``init``), then run rounds of assignment and update.

    Runs exactly ``iterations`` rounds, or with ``until_stable`` stops after
    the first round in which no point changes cluster (``iterations`` is then
    the upper bound).  With ``state_dir`` the centroids of every finished
    round (round 0 being the seeds) are kept there and a rerun resumes from
    the last finished round with the same result; a folder of other points or
    parameters raises ``ValueError``.  Returns the centroids and
    the number of rounds run.
    """
    spark = points.sparkSession
    store = ModelStore(spark, state_dir) if state_dir else None
    cached = points.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if dim is None:
            dim = len(cached.where(F.size("features") > 0).first()["features"])
        if store:
            claim(spark, state_dir, {"points": checksum(cached), "k": k, "seed": seed, "init": init and [list(map(float, c)) for c in init]})
        last = store.last_finished(iterations) if store else None
        if last and until_stable:
            last -= 1  # the last finished round runs again, which tells whether it was stable
        if last is not None:
            start, centroids = last, store.read(last)
        else:
            start = 0
            centroids = [list(c) for c in init] if init is not None else kmeans_seed(points, k, seed)
            if store:
                store.write(0, centroids)
        previous: Centroids | None = None
        if until_stable and start > 0:
            previous = store.read(start - 1)
        rounds = start
        for r in range(start + 1, iterations + 1):
            new, moved = _update(cached, centroids, dim, previous if until_stable else None)
            previous, centroids = centroids, new
            rounds = r
            if store and not store.finished(r):
                store.write(r, centroids)
            if until_stable and moved == 0:
                break
        return centroids, rounds
    finally:
        cached.unpersist()


def kmeans_cluster(points: DataFrame, k: int = 5, iterations: int = 20, seed: int = 42, dim: int | None = None,
                   state_dir: str | None = None) -> tuple[DataFrame, Centroids]:
    """Fit, then label every point with its cluster under the fitted centroids."""
    centroids, _ = kmeans_fit(points, k, iterations, seed, dim, state_dir=state_dir)
    dim = dim or len(centroids[0])
    return kmeans_assign(points, centroids, dim), centroids
