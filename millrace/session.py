"""Session helpers: building a session and locating shared scratch storage.

Every job that cuts lineage or keeps per-round state writes below the folder
the cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, object store, NFS) so that work written by one executor stays
readable after that executor is lost.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "millrace", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    The folder is read from ``spark.checkpoint.dir`` (or the context's current
    checkpoint directory).  Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running "
                "iterative or round-trip jobs"
            )
        root = tempfile.mkdtemp(prefix="millrace-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/millrace-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_parallelism(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Spread a scan that arrives in too few partitions over the cluster's cores.

    Large inputs already arrive in many splits and pass through untouched; a
    small file written as a single row group is redistributed round-robin so
    that per-row work (tokenising, distance kernels) runs on every core.
    """
    spark = df.sparkSession
    want = minimum or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
