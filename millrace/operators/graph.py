"""Link graphs and PageRank.

A graph is a vertex table ``(node, rank)`` with starting ranks and an edge
table ``(src, dst)``.  Repeated edges and self-links each count.

The round formula is

    new(v) = d * sum over edges u->v of rank(u) / out(u)  +  t(v)

where ``t(v) = (1 - d) / max(out(v), 1)`` with the default out-degree
teleport, or ``(1 - d) / N`` with ``teleport="uniform"``.  A sink passes
nothing on and its rank is not redistributed, so ranks need not sum to one.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import ranks
from millrace.rounds import RoundStore, checksum, claim
from millrace.session import cut_lineage


EDGES_PER_PARTITION = 10_000
#: Links that one task handles at a time where a graph is kept in parts.
LINKS_PER_PART = 500_000


def adjacency_from_lines(lines: DataFrame, node_col: str = "node", rank_col: str = "rank",
                         links_col: str = "links") -> tuple[DataFrame, DataFrame]:
    """Parse adjacency rows ``(node, rank, links)`` into ``(vertices, edges)``.

    Rows sharing a node are copies and count once.  ``links`` is split on
    commas, pieces are trimmed of blanks and empty pieces dropped.  Vertices
    are the listed nodes (a null rank starts at 0) plus every link target
    without a line of its own (starting at 0).
    """
    # Copies of a node's line are identical, so a plain distinct (a hash
    # aggregate) removes them.
    listed = lines.select(
        F.col(node_col).alias("node"),
        F.coalesce(F.col(rank_col).cast("double"), F.lit(0.0)).alias("rank"),
        F.col(links_col).alias("links"),
    ).distinct()
    edges = (
        listed.select(F.col("node").alias("src"), F.explode(F.split(F.col("links"), ",")).alias("piece"))
        .select("src", F.trim(F.col("piece")).alias("dst"))
        .where(F.col("dst") != "")
    )
    vertices = vertices_of(listed.select("node", "rank"), edges)
    return vertices, edges


def vertices_of(listed: DataFrame, edges: DataFrame, default_rank: float = 0.0) -> DataFrame:
    """Listed ``(node, rank)`` rows plus the edge endpoints that are not listed."""
    endpoints = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    unlisted = endpoints.distinct().join(listed.select("node"), "node", "left_anti")
    return listed.unionByName(unlisted.select("node", F.lit(default_rank).alias("rank")))


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, out_degree, in_degree)`` for every vertex, counting repeats and self-links."""
    out_deg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (
        vertices.select("node")
        .join(out_deg, "node", "left")
        .join(in_deg, "node", "left")
        .select("node", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                F.coalesce("in_degree", F.lit(0)).alias("in_degree"))
    )


def _teleport_weight(damping: float) -> float:
    w = 1.0 - damping
    return round(w, 12) if abs(w - round(w, 12)) < 1e-15 else w


class PageRankModel:
    """The fixed parts of a PageRank run: weighted links and per-vertex teleport terms.

    ``links`` holds one row per distinct ``(src, dst)`` with its multiplicity
    and the source's out-degree; it is persisted, hash-partitioned by source,
    so every round joins the ranks to it without moving the edges again.
    """

    def __init__(self, vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
                 teleport: str = "out_degree"):
        if teleport not in ("out_degree", "uniform"):
            raise ValueError(f"unknown teleport mode: {teleport}")
        self.damping = damping
        spark = vertices.sparkSession
        edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
        # Enough partitions for about EDGES_PER_PARTITION edges each, at most
        # the session's shuffle partitions: small graphs run few tasks per round.
        limit = int(spark.conf.get("spark.sql.shuffle.partitions"))
        parts = max(1, min(limit, math.ceil(edges.count() / EDGES_PER_PARTITION)))
        out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
        self.links = (
            edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
            .join(out_deg, "src")
            .repartition(parts, "src")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        tw = _teleport_weight(damping)
        if teleport == "uniform":
            n = vertices.count()
            term = F.lit(tw / n if n else 0.0)
        else:
            term = F.lit(tw) / F.greatest(F.coalesce(F.col("out"), F.lit(0)), F.lit(1)).cast("double")
        self.base = (
            vertices.select("node")
            .join(out_deg.withColumnRenamed("src", "node"), "node", "left")
            .select("node", term.alias("teleport"))
            .repartition(parts, "node")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.links.count()
        self.base.count()
        edges.unpersist()

    def step(self, ranks: DataFrame) -> DataFrame:
        """One round from ``(node, rank)`` to the next ``(node, rank)``."""
        share = F.col("rank") / F.col("out").cast("double") * F.col("m").cast("double")
        ranks = ranks.withColumnRenamed("node", "src")
        inflow = (
            self.links.join(ranks, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(share).alias("inflow"))
        )
        new_rank = F.lit(self.damping) * F.coalesce(F.col("inflow"), F.lit(0.0)) + F.col("teleport")
        return self.base.join(inflow, "node", "left").select("node", new_rank.alias("rank"))

    def release(self) -> None:
        self.links.unpersist()
        self.base.unpersist()


def pagerank_step(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
                  teleport: str = "out_degree") -> DataFrame:
    """One PageRank round from the vertices' starting ranks."""
    model = PageRankModel(vertices, edges, damping, teleport)
    try:
        return cut_lineage(model.step(vertices.select("node", "rank")))
    finally:
        model.release()


def pagerank(vertices: DataFrame, edges: DataFrame, iterations: int = 15, damping: float = 0.85,
             teleport: str = "out_degree", state_dir: str | None = None) -> DataFrame:
    """Run exactly ``iterations`` rounds from the supplied ranks; no convergence test.

    With ``state_dir`` every finished round is written there and a rerun
    with the same folder resumes after the last finished round, giving the
    same result; a folder of another graph or rule raises ``ValueError``.  Without it lineage is cut by checkpointing every few
    rounds.
    """
    model = PageRankModel(vertices, edges, damping, teleport)
    node_type = vertices.schema["node"].dataType.simpleString()
    store = RoundStore(vertices.sparkSession, state_dir, f"node {node_type}, rank double") if state_dir else None
    if store:
        claim(vertices.sparkSession, state_dir, {"vertices": checksum(vertices.select("node", "rank")), "edges": checksum(edges.select("src", "dst")),
                                                 "damping": damping, "teleport": teleport})
    start = store.last_finished(iterations) if store else 0
    ranks = store.read(start).select("node", "rank") if start else vertices.select("node", "rank")
    try:
        for r in range(start + 1, iterations + 1):
            ranks = model.step(ranks)
            if store:
                ranks = store.load(store.write(r, ranks))
            elif r % 5 == 0 and r != iterations:
                ranks = cut_lineage(ranks)
        if not store:
            ranks = cut_lineage(ranks)
        return ranks
    finally:
        model.release()


def pagerank_until_stable(vertices: DataFrame, edges: DataFrame, tolerance: float = 1e-10,
                          max_rounds: int = 200, check_every: int = 5, damping: float = 0.85,
                          teleport: str = "out_degree") -> tuple[DataFrame, int]:
    """Repeat rounds until no rank moves by more than ``tolerance`` (at most ``max_rounds``).

    Convergence is tested every ``check_every`` rounds by comparing the last
    two rounds; the returned count is the number of rounds run.  The graph is
    kept in parts, between which rounds exchange sums.
    """
    model = PageRankModel(vertices, edges, damping, teleport)
    try:
        nodes, parts = _in_parts(model, vertices)
    finally:
        model.release()
    try:
        state, rounds, step = parts.groupBy("part").applyInArrow(ranks.begin, ranks.MESSAGE_SCHEMA), 0, ranks.next_round(damping)
        while rounds < max_rounds:
            for _ in range(min(check_every, max_rounds - rounds)):
                state = state.groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(step, ranks.MESSAGE_SCHEMA)
                rounds += 1
            state = cut_lineage(state)
            change = state.agg(F.max("moved")).first()[0]
            if change is None or change <= tolerance:
                break
        final = state.where("target is null").select("part", F.posexplode("value").alias("at", "rank"))
        return cut_lineage(nodes.join(final, ["part", "at"]).select("node", "rank")), rounds
    finally:
        parts.unpersist()


def _in_parts(model: PageRankModel, vertices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(node, part, at)`` for every vertex, and one row for each part of the graph, with its links as arrays.

    Rounds then move numbers between parts, not names, and leave the links where they are.
    """
    count = max(1, math.ceil(model.links.count() / LINKS_PER_PART))
    part = F.pmod(F.xxhash64("node"), F.lit(count)).cast("int")
    at = F.row_number().over(Window.partitionBy("part").orderBy("node")) - 1
    nodes = cut_lineage(vertices.select("node", "rank").join(model.base.distinct(), "node").withColumn("part", part).withColumn("at", at))
    source = nodes.select(F.col("node").alias("src"), "part", F.col("at").alias("source"))
    target = nodes.select(F.col("node").alias("dst"), F.col("part").alias("to_part"), F.col("at").alias("target"))
    links = model.links.join(source, "src").join(target, "dst").select(
        F.col("part").alias("part"), "source", "to_part", "target", (F.col("m").cast("double") / F.col("out")).alias("weight"))
    # Fresh column identities: both sides descend from the same table.
    own = nodes.select(*[F.col(c).alias(c) for c in ("part", "at", "rank", "teleport")])
    packed = own.groupBy("part").cogroup(links.groupBy("part")).applyInArrow(ranks.pack, ranks.PART_SCHEMA)
    packed = packed.repartition(count, "part").persist(StorageLevel.MEMORY_AND_DISK)
    packed.count()
    return nodes.select("node", "part", "at"), packed


def pagerank_ranking(ranks: DataFrame, ascending: bool = True) -> DataFrame:
    """All vertices as ``(rank, node)`` in numeric rank order, ties by node."""
    key = F.col("rank").asc() if ascending else F.col("rank").desc()
    return ranks.select("rank", "node").orderBy(key, F.col("node").asc())


def distance_to(vertices: DataFrame, edges: DataFrame, home: str) -> DataFrame:
    """``(node, clicks)``: the least number of edges from every vertex to ``home``; null where no path leads there.

    Each round follows the edges into the nodes found last, until a round finds
    no new node.  Every edge is followed once.
    """
    back = edges.distinct().repartition("dst").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = last = cut_lineage(vertices.where(F.col("node") == home).select("node", F.lit(0).alias("clicks")))
        while not last.isEmpty():
            last = cut_lineage(back.join(last, F.col("dst") == F.col("node")).select(
                F.col("src").alias("node"), (F.col("clicks") + 1).alias("clicks")).distinct().join(found.select("node"), "node", "left_anti"))
            found = cut_lineage(found.union(last).coalesce(found.rdd.getNumPartitions() or 1))
        return vertices.select("node").join(found, "node", "left")
    finally:
        back.unpersist()
