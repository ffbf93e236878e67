"""Link-graph jobs over the adjacency table ``link_lines`` and the order/part graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators import graph as ops
from millrace.plans.common import load
from millrace.rounds import RoundStore
from millrace.session import cut_lineage, scratch_path
from millrace.sources.delimited import write_delimited

ROUNDS = 15


def _graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return ops.adjacency_from_lines(load(spark, base, "link_lines", ["node", "rank", "links"]))


def _parsed_graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The graph parsed once and materialised, for jobs that read it many times."""
    vertices, edges = _graph(spark, base)
    return cut_lineage(vertices), cut_lineage(edges)


def adjacency_edges(spark: SparkSession, base: str) -> DataFrame:
    """The directed edge list ``(src, dst)`` of the adjacency lines."""
    return _graph(spark, base)[1]


def adjacency_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex with its starting rank (0.0 for unlisted targets and null ranks)."""
    return _graph(spark, base)[0]


def graph_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Out- and in-degree of every vertex and whether it has a line of its own."""
    lines = load(spark, base, "link_lines", ["node", "rank", "links"])
    vertices, edges = ops.adjacency_from_lines(lines)
    listed = lines.select("node").distinct().withColumn("listed", F.lit(True))
    return (
        ops.degrees(vertices, edges)
        .join(listed, "node", "left")
        .select("node", "out_degree", "in_degree", F.coalesce("listed", F.lit(False)).alias("listed"))
    )


def pagerank_step(spark: SparkSession, base: str) -> DataFrame:
    """One round from the starting ranks."""
    vertices, edges = _graph(spark, base)
    return ops.pagerank_step(vertices, edges)


def _ranks(spark: SparkSession, base: str, teleport: str = "out_degree", state_dir: str | None = None) -> DataFrame:
    vertices, edges = _parsed_graph(spark, base)
    state_dir = state_dir or scratch_path(spark, "pagerank")
    return ops.pagerank(vertices, edges, ROUNDS, teleport=teleport, state_dir=state_dir)


def pagerank_ranking(spark: SparkSession, base: str) -> DataFrame:
    """All vertices after 15 rounds as ``(rank, node)``, lowest rank first."""
    return ops.pagerank_ranking(_ranks(spark, base))


def run_pagerank_ranking(spark: SparkSession, lines_path: str, output_path: str, state_dir: str) -> None:
    """Rank the graph at ``lines_path``; write ``rank<TAB>node`` lines.

    Finished rounds are kept in ``state_dir``, so rerunning after a stop
    resumes from the last finished round.
    """
    vertices, edges = ops.adjacency_from_lines(spark.read.parquet(lines_path))
    ranks = ops.pagerank(vertices, edges, ROUNDS, state_dir=state_dir)
    write_delimited(ops.pagerank_ranking(ranks), output_path)


def pagerank_uniform(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """15 rounds with the uniform teleport term ``0.15 / N``; a rerun with the same ``state_dir`` resumes there."""
    return _ranks(spark, base, teleport="uniform", state_dir=state_dir)


def pagerank_top_nodes(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The ``top`` highest-ranked vertices after 15 rounds, with their position."""
    best = _ranks(spark, base).orderBy(F.col("rank").desc(), F.col("node").asc()).limit(top)
    position = F.row_number().over(Window.orderBy(F.col("rank").desc(), F.col("node").asc()))
    return best.select(position.cast("int").alias("position"), "node", "rank")


def pagerank_converged(spark: SparkSession, base: str) -> DataFrame:
    """Ranks iterated until no vertex moves by more than 1e-10 (at most 200 rounds)."""
    vertices, edges = _parsed_graph(spark, base)
    ranks, rounds = ops.pagerank_until_stable(vertices, edges, tolerance=1e-10, max_rounds=200)
    return ranks.select("node", "rank", F.lit(rounds).cast("int").alias("rounds"))


def pagerank_round_history(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """The ranks after every one of the 15 rounds, one row per (round, vertex).

    Each round is also kept as its own folder of ``node<TAB>rank<TAB>links``
    lines, the adjacency format the graph was read from, so any round can be
    read back as a graph.
    """
    lines = load(spark, base, "link_lines", ["node", "rank", "links"])
    vertices, edges = ops.adjacency_from_lines(lines)
    state_dir = state_dir or scratch_path(spark, "pagerank-history")
    ops.pagerank(vertices, edges, ROUNDS, state_dir=state_dir)
    store = RoundStore(spark, state_dir, "node string, rank double")
    links = lines.dropDuplicates(["node"]).select("node", F.coalesce("links", F.lit("")).alias("links"))
    history = None
    text_store = RoundStore(spark, f"{state_dir}/text", fmt="text")
    for r in range(1, ROUNDS + 1):
        ranks = store.read(r)
        if text_store.finished_path(r) is None:
            lines_out = ranks.join(links, "node", "left").select(
                F.concat_ws("\t", "node", F.col("rank").cast("string"), F.coalesce("links", F.lit("")))
            )
            text_store.write(r, lines_out)
        part = ranks.select(F.lit(r).alias("round"), "node", "rank")
        history = part if history is None else history.unionByName(part)
    return history


def order_part_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """15 rounds on the customer-to-part graph of first order lines, as ``(id, rank)``."""
    orders = load(spark, base, "orders", ["o_orderkey", "o_custkey"])
    items = load(spark, base, "lineitem", ["l_orderkey", "l_partkey", "l_linenumber"])
    edges = (
        items.where(F.col("l_linenumber") == 1)
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .select(F.col("o_custkey").alias("src"), F.col("l_partkey").alias("dst"))
        .dropna()
    )
    empty = edges.sparkSession.createDataFrame([], "node bigint, rank double")
    vertices = ops.vertices_of(empty, edges, default_rank=1.0)
    ranks = ops.pagerank(vertices, edges, ROUNDS, state_dir=scratch_path(spark, "order-part-pagerank"))
    return ranks.select(F.col("node").alias("id"), "rank").orderBy("rank", "id")


def link_distance_to_home(spark: SparkSession, base: str, home: str = "hub_home") -> DataFrame:
    """How many links lead from every node to the home page at least; null if none do."""
    vertices, edges = _parsed_graph(spark, base)
    return ops.distance_to(vertices, edges, home)
