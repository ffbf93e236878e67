"""Vector validation expressions (the arithmetic lives in :mod:`millrace.functions.cosine`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_problem(features: Column | str, dim: int) -> Column:
    """Why a vector cannot take part in distance computations, or null when it can.

    The first failing rule wins: ``null_features``, ``wrong_length``,
    ``null_element``, ``zero_vector``.
    """
    f = F.col(features) if isinstance(features, str) else features
    return (
        F.when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != dim, F.lit("wrong_length"))
        .when(F.exists(f, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.forall(f, lambda x: x == 0.0), F.lit("zero_vector"))
    )


def is_valid_vector(features: Column | str, dim: int) -> Column:
    """Non-null, exactly ``dim`` elements and no null element (zero vectors allowed)."""
    f = F.col(features) if isinstance(features, str) else features
    return f.isNotNull() & (F.size(f) == dim) & ~F.exists(f, lambda x: x.isNull())


def is_zero_vector(features: Column | str) -> Column:
    f = F.col(features) if isinstance(features, str) else features
    return F.forall(f, lambda x: x == 0.0)
