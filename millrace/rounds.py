"""Per-round state of iterative jobs, kept on shared storage so a stopped run can resume.

Round ``r`` of a job lives below ``<root>/round=<r>/``.  Each write goes to a
fresh ``attempt=<id>`` folder, and a round counts as finished only when one
of its attempts carries the ``_SUCCESS`` marker that Spark's file committer
writes after every task has committed.  Nothing is ever deleted: an
interrupted attempt is simply ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


class RoundStore:
    """Finished rounds of one iterative run, addressed by round number."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fmt = fmt

    def _round_dir(self, r: int) -> str:
        return f"{self.root}/round={r:04d}"

    def finished_path(self, r: int) -> str | None:
        """Path of a finished attempt of round ``r``, or ``None``."""
        fs, base = hadoop_path(self.spark, self._round_dir(r))
        if not fs.exists(base):
            return None
        for status in fs.listStatus(base):
            attempt = status.getPath()
            if status.isDirectory() and fs.exists(attempt.suffix("/_SUCCESS")):
                return attempt.toString()
        return None

    def finished(self) -> dict[int, str]:
        """A finished attempt of every round that has one, in order of rounds."""
        fs, base = hadoop_path(self.spark, self.root)
        folders = fs.listStatus(base) if fs.exists(base) else []
        rounds = sorted(int(f.getPath().getName()[6:]) for f in folders if f.getPath().getName().startswith("round="))
        return {r: path for r in rounds if (path := self.finished_path(r))}

    def last_finished(self, upto: int) -> int:
        """Highest round ``r <= upto`` such that rounds ``1..r`` are all finished (0 if none)."""
        done = 0
        for r in range(1, upto + 1):
            if self.finished_path(r) is None:
                break
            done = r
        return done

    def write(self, r: int, df: DataFrame) -> str:
        path = f"{self._round_dir(r)}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").format(self.fmt).save(path)
        return path

    def read(self, r: int) -> DataFrame:
        path = self.finished_path(r)
        if path is None:
            raise FileNotFoundError(f"round {r} of {self.root} is not finished")
        return self.load(path)

    def load(self, path: str) -> DataFrame:
        """Read one attempt folder returned by :meth:`write` or :meth:`finished_path`."""
        reader = self.spark.read.format(self.fmt)
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.load(path)


class ModelStore:
    """Finished rounds of a small driver-side model (for example k centroids), as JSON files.

    Round ``r`` is finished once ``<root>/round=<r>.json`` exists.  Each write
    goes to a uniquely named file that is then renamed into place, which is
    atomic on HDFS and similar file systems, so a reader never sees half a
    model.  Floats are written in their shortest exact decimal form.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, r: int | str) -> str:
        return f"{self.root}/{r if isinstance(r, str) else f'round={r:04d}'}.json"

    def finished(self, r: int | str) -> bool:
        fs, path = hadoop_path(self.spark, self._path(r))
        return bool(fs.exists(path))

    def last_finished(self, upto: int, first: int = 0) -> int | None:
        """Highest ``r <= upto`` with rounds ``first..r`` all finished, or ``None``."""
        done = None
        for r in range(first, upto + 1):
            if not self.finished(r):
                break
            done = r
        return done

    def write(self, r: int | str, model) -> None:
        import json

        jvm = self.spark.sparkContext._jvm
        fs, final = hadoop_path(self.spark, self._path(r))
        staging = jvm.org.apache.hadoop.fs.Path(f"{self.root}/.{r}-{uuid.uuid4().hex}.json")
        out = fs.create(staging, False)
        try:
            out.write(bytearray(json.dumps(model).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(staging, final) and not fs.exists(final):
            raise OSError(f"could not publish round {r} to {final}")

    def read(self, r: int | str):
        import json

        fs, path = hadoop_path(self.spark, self._path(r))
        stream = fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "\n".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)


def checksum(df: DataFrame) -> list:
    """Number of rows and the sum of their hashes, which no order or partitioning changes."""
    total = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string")
    return list(df.agg(F.count(F.lit(1)), total).first())


def claim(spark: SparkSession, root: str, facts: dict) -> None:
    """Tie a state folder to what its rounds are computed from.

    ``facts`` describe input and parameters.  They are kept with the first
    round; a later run with other facts raises ``ValueError`` instead of going
    on from rounds of other data.
    """
    store = ModelStore(spark, root)
    if not store.finished("input"):
        store.write("input", facts)
    elif store.read("input") != facts:
        raise ValueError(f"{root} holds the rounds of other data or parameters; use a new folder")
