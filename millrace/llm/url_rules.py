"""URL filters: many pattern rules, of which each URL runs only a few.

Every rule is a regular expression with literal tokens that a matching URL
must hold.  The rule is filed under the token that is rarest among the URLs at
hand.  A URL's own tokens then fetch the rules worth running.
"""

from __future__ import annotations

import re
import string
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import free_name
from millrace.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = "[0-9a-z]+"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose host and path match ``pattern``.

    ``tokens`` are runs of letters and digits that every match holds in full.
    Rules with a ``name`` are decisions on sites: the longest name wins, and
    they go before all others.
    """

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host, all its subdomains and the paths that start as given, such as ``example.org/en/``."""
    # The last run may go on in the URL, so it is no token.
    whole = re.findall(_TOKEN + "(?=[^0-9a-z])", site.lower())
    return UrlRule(r"(?:[^/]*\.)?" + re.escape(site), tuple(whole), verdict, site)


def word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A rule for URLs that hold a word by itself anywhere, in capitals or not."""
    return UrlRule(rf"(?s:.*)(?ai:(?<![0-9a-z]){re.escape(word)}(?![0-9a-z]))", (word.lower(),), verdict)


SITE_RULES = (
    site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"), site_rule("com/de/", "block"),
)
#: Words of sites that no text corpus wants.
WORD_RULES = tuple(word_rule(w) for w in (
    "adult", "bets", "betting", "casino", "escort", "gambling", "poker", "porn", "slots", "torrent", "viagra", "xxx"))


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path; both empty for null and for URLs without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


class RuleIndex:
    """Rules by their rarest token; ``counts`` says how many URLs hold each token."""

    def __init__(self, rules: Iterable[UrlRule], counts: dict[str, int]):
        self._by_token, self._always = defaultdict(list), []
        for rule in rules:
            entry = (re.compile(rule.pattern), rule)
            if rule.tokens:
                self._by_token[min(rule.tokens, key=lambda t: (counts.get(t, 0), t))].append(entry)
            else:
                self._always.append(entry)

    def judge(self, address: str) -> tuple[str | None, str]:
        """Name of the deciding site rule, if any, and the verdict; URLs that no rule fits are allowed."""
        best, verdict = None, "allow"
        candidates = [self._always, *(self._by_token.get(t, ()) for t in set(re.findall(_TOKEN, address.lower())))]
        for pattern, rule in (entry for entries in candidates for entry in entries):
            if rule.name is None and (best is not None or verdict == "block"):
                continue
            if rule.name is not None and best is not None and (len(rule.name), rule.name) <= (len(best), best):
                continue
            if pattern.match(address):
                best, verdict = rule.name, rule.verdict
        return best, verdict


def judge_urls(df: DataFrame, url_col: str = "url", rules: Iterable[UrlRule] = SITE_RULES + WORD_RULES,
               output: str = "judged") -> DataFrame:
    """Add the struct ``output``: ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    Every row is judged, also those with a null or odd URL.  A column named
    ``output`` is replaced.  ``rules`` go to every executor; of the URLs, only
    counts of the rules' own tokens reach the driver.
    """
    df, rules = df.drop(output), tuple(rules)
    host, path = host_and_path(url_col)
    tokens = sorted({t for rule in rules for t in rule.tokens})
    held = F.array_distinct(F.regexp_extract_all(F.lower(F.concat(host, path)), F.lit(_TOKEN), 0))
    wanted = F.array_intersect(held, F.lit(tokens).cast("array<string>"))
    counts = df.select(F.explode(wanted).alias("token")).groupBy("token").count().collect()
    index = RuleIndex(rules, {row[0]: row[1] for row in counts})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            found = [index.judge(h + p) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
            judged = pa.StructArray.from_arrays(
                [hosts, paths, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
                ["host", "path", "rule", "verdict"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], judged], [*batch.schema.names[:-2], output])

    kind = "struct<host:string,path:string,rule:string,verdict:string>"
    schema = df.select("*", F.lit(None).cast(kind).alias(output)).schema
    split = df.select("*", host.alias(free_name(df, "_host")), path.alias(free_name(df, "_path")))
    return split.mapInArrow(judge, schema)


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to keep each crawled page by its URL, and the site rule that decided."""
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url")).select(
        "page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict")
