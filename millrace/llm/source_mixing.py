"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document leaves when its
source's words so far, divided by the source's target, say so: its virtual
finish time.  Sorted by that time and cut at the budget, the queues share the
mix as their targets ask; a source that is too small for its target is sent
again, up to a number of rounds.

Only Spark expressions are used.  Documents are shuffled by a hash, so whether
one is taken depends on its hash and a limit for its source alone: texts are
never moved, and only (source, hash, words) rows are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import free_name, stored, word_count
from millrace.sources.tables import read_table

ROUNDS = 3
WEIGHTS = (5, 2, 1)
# Running sums are taken in this many parts of each source, and the cut is
# looked for in this many parts of the virtual time until all targets are met.
_PARTS = 1024
_TICKS = 8192


def source_targets(sizes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: shares of the total by weight.

    A target stops at ``rounds`` times its source's size.  What is left over is
    shared among the other sources by weight, until no target is above its stop.
    """
    total = Window.partitionBy()
    ordered = total.orderBy(F.col("stop") / F.col("weight"), "source")
    left = F.sum("source_size").over(total) - F.sum("stop").over(ordered) + F.col("stop")
    weight_left = F.sum("weight").over(total) - F.sum("weight").over(ordered) + F.col("weight")
    # Words per unit of weight, if all sources before this one reach their stop.
    level = sizes.withColumn("stop", F.col("source_size") * F.lit(float(rounds))).withColumn("level", left / weight_left)
    level = level.withColumn("level", F.max(F.when(F.col("level") <= F.col("stop") / F.col("weight"), F.col("level"))).over(total))
    return level.withColumn("target", F.least("stop", F.col("level") * F.col("weight"))).drop("stop", "level")


def weights_by_name(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights in turn, for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))


def mixing_limits(documents: DataFrame, weigh=weights_by_name, rounds: int = ROUNDS) -> DataFrame:
    """``(source, source_size, target, limits)`` from a stored table ``(source, size, place)``.

    A document is taken in round ``r`` if its ``place`` is at most ``limits[r]``;
    a null limit takes none.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(weigh(sizes), rounds), "mixing-targets")

    # Running sums: within parts of a source, plus the sum of the parts before.
    queue = documents.where("size > 0").withColumn("part", F.shiftright("place", 64 - _PARTS.bit_length() + 1))
    parts = queue.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    parts = parts.withColumn("before", before).join(sources.select(
        F.col("source").alias("s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("s"))).select(
        "s", F.col("part").alias("p"), "before", "source_size", "target")
    within = F.sum("size").over(Window.partitionBy("source", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    queue = queue.withColumn("within", within).join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    finish = F.transform(F.sequence(F.lit(0), F.lit(rounds - 1)),
                         lambda r: (r * F.col("source_size") + F.col("before") + F.col("within")) / F.col("target"))
    queue = stored(queue.where("target > 0").select("source", "size", "place", finish.alias("finish")), "mixing-queue")

    # The tick of the virtual time in which the budget runs out, then the last document taken.
    sent = queue.select("size", "place", F.explode("finish").alias("finish")).withColumn(
        "tick", F.least(F.floor(F.col("finish") * _TICKS), F.lit(2 * _TICKS)))
    ticks = sent.groupBy("tick").agg(F.sum("size").alias("words")).withColumn(
        "until", F.sum("words").over(Window.orderBy("tick")))
    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    last = ticks.where(F.col("until") > budget + 0.5).orderBy("tick").first()
    end = None
    if last is not None:
        ordered = sent.where(F.col("tick") == last.tick).withColumn(
            "until", F.sum("size").over(Window.orderBy("finish", "place")) + (last.until - last.words))
        end = ordered.where(F.col("until") <= budget + 0.5).agg(F.max(F.struct("finish", "place"))).first()[0]
        end = (last.tick / _TICKS, -(2**63)) if end is None else end

    def taken(r: int) -> Column:
        if end is None:
            return F.lit(True)
        return F.struct(F.get("finish", F.lit(r)).alias("finish"), F.col("place")) <= F.struct(
            F.lit(end[0]).alias("finish"), F.lit(end[1]).alias("place"))

    limits = queue.groupBy(F.col("source").alias("t")).agg(
        F.array(*[F.max(F.when(taken(r), F.col("place"))) for r in range(rounds)]).alias("limits"))
    # Stored, so that Spark knows the size and need not shuffle documents to join them.
    return stored(sources.join(limits, F.col("source").eqNullSafe(F.col("t")), "left").select(
        "source", "source_size", "target", "limits"), "mixing-limits")


def mix_sources(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                output: str = "mix", weigh=weights_by_name, rounds: int = ROUNDS, seed: int = 0) -> DataFrame:
    """Add the struct ``output``: ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are words.  ``copies`` says how often the mix holds the document, 0
    for not at all.  Null is a source of its own; documents without words are
    never taken.  Rows of equal id, source and text share their fate.  The result
    depends on the rows alone, not on their order or partitions.  A column
    named ``output`` is replaced.
    """
    df = df.drop(output)
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    narrow = stored(df.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"), place.alias("place")),
                    "mixing-sizes")
    return _with_copies(df, mixing_limits(narrow, weigh, rounds), word_count(text_col), place, source_col, output, rounds)


def _with_copies(df: DataFrame, limits: DataFrame, size: Column, place: Column, source_col: str, output: str,
                 rounds: int) -> DataFrame:
    names = {c: free_name(df, f"_{c}") for c in limits.columns}
    limits = limits.withColumnsRenamed(names)
    copies = sum((F.coalesce((place <= F.get(names["limits"], F.lit(r))).cast("int"), F.lit(0)) for r in range(rounds)), F.lit(0))
    mixed = F.struct(size.alias("size"), F.col(names["source_size"]).alias("source_size"), F.col(names["target"]).alias("target"),
                     F.when(size > 0, copies).otherwise(F.lit(0)).alias("copies"))
    return df.join(limits, F.col(source_col).eqNullSafe(F.col(names["source"])), "left").withColumn(output, mixed).drop(
        *names.values())


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = read_table(spark, base, "documents")
    place = F.xxhash64(F.lit(0), "doc_id", "text")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size"), place.alias("place")), "mixing-sizes")
    limits = mixing_limits(sized.select("source", "size", "place"))
    mixed = _with_copies(sized, limits, F.col("size"), F.col("place"), "source", "mix", ROUNDS)
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target",
                        (F.col("size") * F.col("mix.copies")).alias("taken"))


def mixed_documents(df: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns unchanged."""
    mix = free_name(df, "mix")
    copy = free_name(df, "copy")
    return mix_sources(df, output=mix).where(F.col(mix)["copies"] > 0).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.col(mix)["copies"]))).drop(mix, copy)
