"""The named jobs of this package, by name, for tools and tests that run them all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import approximate, graph, kmeans, knn, logs, matrix, naive_bayes, pairs, relational, roundtrip, text

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (approximate, text, relational, logs, pairs, matrix, graph, kmeans, knn, naive_bayes, roundtrip)


def jobs() -> dict[str, Job]:
    """Every public ``(spark, base)`` job function of the plan modules, by name."""
    found: dict[str, Job] = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or vars(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith(("_", "run_"))
                    and getattr(fn, "__module__", "") == module.__name__
                    and getattr(fn, "__code__", None) is not None
                    and fn.__code__.co_varnames[:2] == ("spark", "base")):
                found[name] = fn
    return found
