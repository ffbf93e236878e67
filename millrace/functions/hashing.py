"""Seeded, repeatable hash ordering used to sample rows without randomness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seed_digest(seed: int, key: Column | str) -> Column:
    """Lowercase hex MD5 of the text ``'<seed>:<key>'``.

    Ordering rows by this digest gives a sample that depends only on the seed
    and the row keys, never on how the input is partitioned.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
