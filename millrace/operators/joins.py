"""Join strategies that stay safe when data grows or a few keys dominate.

* :func:`broadcast_if_small` broadcasts a side only after counting it against
  a row bound, and otherwise leaves the choice to the shuffle join.
* :func:`skew_join` finds the heaviest keys of the large side with one
  partially aggregated pass and spreads each hot key over several salt
  buckets, replicating the matching rows of the other side once per bucket.
  Cold keys join exactly as before.  When no key is hot the plain join is
  returned unchanged, so small inputs pay only for the key count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a single join task handles comfortably; a key above it is split.
DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int = DEFAULT_HOT_ROWS) -> tuple[list[tuple], int]:
    """All non-null keys with more rows than a task should take, and that number of rows.

    It is ``hot_rows``, or an even share of all rows where that is more.  So
    there are never more hot keys than shuffle partitions.

    The count is a partially aggregated group-by, so the pass itself is not
    hurt by the skew it is looking for.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    counts = df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    over = counts.where(F.col("__rows") > hot_rows)
    if over.isEmpty():
        return [], hot_rows
    share = max(hot_rows, math.ceil(df.count() / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return [tuple(r) for r in counts.where(F.col("__rows") > share).collect()], share


def skew_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
              hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Equi-join ``big`` to ``small`` on the columns ``on``, splitting hot keys of ``big``.

    ``how`` is ``inner`` or ``left`` (every row of ``big`` kept).  The result
    has the join columns once, then the other columns of ``big`` and of
    ``small``, and is exactly the plain join's result.
    """
    on = list(on)
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type for skew_join: {how}")
    heavy, share = hot_keys(big, on, hot_rows)
    if not heavy:
        return big.join(small, on, how)
    spark = big.sparkSession
    key_types = {f.name: f.dataType for f in big.schema.fields if f.name in on}
    fields = ", ".join(f"`{k}` {key_types[k].simpleString()}" for k in on)
    salts = [tuple(row[:-1]) + (math.ceil(row[-1] / share),) for row in heavy]
    hot = spark.createDataFrame(salts, f"{fields}, __salts int")
    hot = F.broadcast(hot)  # fewer rows than shuffle partitions

    big_cols = [c for c in big.columns]
    big_salted = big.join(hot, on, "left").withColumn(
        "__salt",
        F.when(F.col("__salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in big_cols]), F.col("__salts")).cast("int")
        ),
    ).drop("__salts")
    small_salted = small.join(hot, on, "left").withColumn(
        "__salt",
        F.explode(
            F.when(F.col("__salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("__salts") - 1)
            )
        ),
    ).drop("__salts")
    return big_salted.join(small_salted, on + ["__salt"], how).drop("__salt")
