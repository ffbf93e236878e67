"""Dealing documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of hashes, and a key belongs to the
next point clockwise.  A shard takes keys only up to its limit; the rest go on
clockwise to the next shard with room.  Shards are therefore equally full,
and most keys keep their shard when the number of shards changes.

The ring has 16,384 cells.  All keys of a cell travel the same way round, so
it is enough to count them: the counts decide what part of each cell goes to
which shard, and a running number within the cell then places each row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import free_name, stored
from millrace.sources.tables import read_table

SHARDS = 16
POINTS = 64
_CELL_BITS = 14


def ring_points(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """``(cell, shard)`` of all points, clockwise; a shard's points don't depend on the other shards."""
    def cell(shard: int, point: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{point}".encode()).digest()[:4], "big") >> (32 - _CELL_BITS)

    return sorted((cell(shard, point), shard) for shard in range(shards) for point in range(points))


def deal(counts: dict[int, int], ring: list[tuple[int, int]], limits: list[int]) -> list[tuple[int, int, int, int, int]]:
    """``(cell, start, end, shard, slot)``: rows ``start`` to ``end`` of a cell fill a shard from ``slot`` on.

    Each cell first fills the shard of the next point clockwise.  What finds no
    room goes on, one point at a time, to the next shard that has some.
    """
    used, parts, over, point = [0] * len(limits), [], [], 0

    def put(cell: int, start: int, shard: int) -> int:
        end = min(counts[cell], start + limits[shard] - used[shard])
        if end > start:
            parts.append((cell, start, end, shard, used[shard]))
            used[shard] += end - start
        return end

    for cell in sorted(counts):
        while point < len(ring) and ring[point][0] < cell:
            point += 1
        start = put(cell, 0, ring[point % len(ring)][1])
        if start < counts[cell]:
            over.append((cell, start, point))
    for cell, start, at in over:
        while start < counts[cell]:
            at += 1
            start = put(cell, start, ring[at % len(ring)][1])
    return parts


def assign_shards(df: DataFrame, key_col: str = "doc_id", shards: int = SHARDS, slack: float = 0.0,
                  points: int = POINTS) -> DataFrame:
    """``df`` with ``shard`` and ``slot``, the row's gapless number in its shard from 0.

    No shard holds more than ``1 + slack`` times its share of the rows, rounded
    up.  Without slack, row counts differ by one at most; with some, fewer keys
    move when shards are added.  Every row gets a shard, also one with a null
    key; repeated rows get a slot each.  ``df`` is read twice.  Columns named
    ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    cell, rank = free_name(df, "_cell"), free_name(df, "_rank")
    place = F.xxhash64(F.col(key_col))
    placed = df.withColumn(cell, F.shiftrightunsigned(place, 64 - _CELL_BITS).cast("int"))
    counts = {row[0]: row[1] for row in placed.groupBy(cell).count().collect()}  # one for each cell of the ring
    total = sum(counts.values())
    limits = [total // shards + (shard < total % shards) for shard in range(shards)]
    limits = [limit + int(slack * total / shards) for limit in limits]
    parts = df.sparkSession.createDataFrame(
        deal(counts, ring_points(shards, points), limits), "_at int, _from long, _to long, shard int, _slot long")
    order = Window.partitionBy(cell).orderBy(place, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    ranked = placed.withColumn(rank, F.row_number().over(order).cast("long") - 1).alias("rows")
    parts = F.broadcast(parts).alias("parts")  # at most a row for each cell and shard
    return ranked.join(parts, (F.col(f"rows.{cell}") == F.col("parts._at")) & (F.col(f"rows.{rank}") >= F.col("parts._from"))
                       & (F.col(f"rows.{rank}") < F.col("parts._to"))).select(
        *[F.col(f"rows.`{c}`") for c in df.columns], "parts.shard",
        (F.col("parts._slot") + F.col(f"rows.{rank}") - F.col("parts._from")).alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document, for writing shards of equally many rows."""
    docs = read_table(spark, base, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(
        text.cast("binary")).alias("text_crc32")), "shard-sizes")
    return assign_shards(sized).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))
