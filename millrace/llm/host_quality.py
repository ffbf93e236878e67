"""Quality rules judged by host.

Every document is measured and held against a few rules.  The share of each
host's documents that fail is shrunk towards the rate of the whole corpus with
a beta prior fitted to the hosts themselves, so a host with two documents is
not condemned by one of them.  Where the shrunk rate is too high, documents
must pass all rules; elsewhere only those that fail the base rules go.  A
document that passes every rule stays, whatever its host.

Only Spark expressions are used.  The documents are measured once, the counts
per host are partial aggregates, and one narrow join brings the verdicts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import WHITE_SPACE, free_name, stored
from millrace.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
MAX_HOST_RATE = 0.5


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(hashes: Column, width: int = WINDOW) -> Column:
    """Positions that lie in a window of ``width`` words found at least twice."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - width),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(
            F.lit(width), F.coalesce(F.get(starts, k + 1) - s, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, k: F.coalesce(F.get(ordered, k - 1)["hash"] == w["hash"], F.lit(False))
                         | F.coalesce(F.get(ordered, k + 1)["hash"] == w["hash"], F.lit(False)))
        return F.sort_array(F.transform(again, lambda w: w["start"]))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            _let(_let(ordered, repeated_starts), covered))

    return F.when(F.size(hashes) >= width, _let(windows, count)).otherwise(F.lit(0))


def measure(df: DataFrame, text_col: str = "text", output: str = "measures") -> DataFrame:
    """Add the struct ``output`` with the counts the rules need.

    Its fields, all long: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words
    in five-word windows that occur at least twice).  A null text counts as
    empty.  A column named ``output`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, hashes, lines = (free_name(df, n) for n in ("_words", "_hashes", "_lines"))
    split = df.withColumns({
        words: F.filter(F.split(text, WHITE_SPACE), lambda w: w != ""),
        lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
    }).withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    fields = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(F.col(hashes)),
    }
    return split.withColumn(output, F.struct(*[c.cast("long").alias(n) for n, c in fields.items()])).drop(
        words, hashes, lines)


def fails_base(m: Column) -> Column:
    """Too short, or too many words in repeated passages."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def fails_any(m: Column) -> Column:
    """Fails the base rules, or is full of symbols or of repeated lines."""
    return (fails_base(m) | (m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"])
            | (m["n_dup_lines"] > MAX_DUPLICATE_LINES * m["n_lines"]))


def host_rates(measured: DataFrame, host_col: str, measures: str = "measures") -> DataFrame:
    """``(host, n_docs, n_failed, rate)``: each host's failure rate after shrinking.

    The prior is the beta distribution whose mean is the corpus rate and whose
    variance is what the hosts' rates vary beyond chance.  If they don't vary
    beyond chance, every host gets about the corpus rate.  Null is a host of
    its own.
    """
    hosts = measured.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(fails_any(F.col(measures))).alias("n_failed"))
    n, failed = F.col("n_docs"), F.col("n_failed")
    # One row of sums over all hosts; failed^2 / n adds up to the sum of n * rate^2.
    total = hosts.agg(F.sum(n).alias("docs"), F.sum(failed).alias("bad"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(failed.cast("double") * failed / n).alias("squares")).first()
    docs = total.docs or 1
    mean = (total.bad or 0) / docs
    chance = mean * (1 - mean)
    spread = (total.squares or 0) / docs - mean**2 - chance * (total.hosts - 1) / docs
    strength = max(chance / spread - 1, 1.0) if spread > chance / docs else float(docs)
    return hosts.withColumn("rate", (failed + F.lit(strength * mean)) / (n + F.lit(strength)))


def judge_measured(measured: DataFrame, host_col: str = "source", measures: str = "measures",
                   output: str = "quality", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Replace the struct ``measures`` of a stored table by the verdict struct ``output``."""
    host, rate = free_name(measured, "_host"), free_name(measured, "_rate")
    # Stored, so that Spark knows the size and need not shuffle documents to join them.
    rates = stored(host_rates(measured, host_col, measures), "host-rates").select(
        F.col("host").alias(host), F.col("rate").alias(rate))
    m = F.col(measures)
    verdict = F.struct(m.alias("measures"), fails_base(m).alias("base_failed"), F.col(rate).alias("host_rate"),
                       F.when(F.col(rate) > max_rate, ~fails_any(m)).otherwise(~fails_base(m)).alias("kept"))
    joined = measured.join(rates, F.col(host_col).eqNullSafe(F.col(host)), "left")
    return joined.withColumn(measures, verdict).drop(host, rate).withColumnRenamed(measures, output)


def judge(df: DataFrame, text_col: str = "text", host_col: str = "source", output: str = "quality",
          max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add the struct ``output``: the measures, ``base_failed``, ``host_rate`` and ``kept``.

    ``kept`` is false for documents that fail the base rules and, on hosts whose
    shrunk failure rate is above ``max_rate``, for those that fail any rule.
    Every input row comes back once, repeated rows too; an empty table stays empty.
    A column named ``output`` is replaced.
    """
    df = df.drop(output)
    measures = free_name(df, "_measures")
    return judge_measured(stored(measure(df, text_col, measures), "measured-documents"), host_col, measures,
                          output, max_rate)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document: who stays in the corpus, and why not."""
    measured = measure(read_table(spark, base, "documents")).select("doc_id", "source", "measures")
    judged = judge_measured(stored(measured, "measured-documents"))
    m = F.col("quality.measures")
    return judged.select("doc_id", *[m[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "quality.base_failed", "quality.kept", "quality.host_rate")


def keep_good_documents(df: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    verdict = free_name(df, "quality")
    return judge(df, output=verdict).where(F.col(verdict)["kept"]).drop(verdict)
