"""Null- and zero-aware arithmetic used by scoring and standardisation.

Spark runs with ANSI mode, where dividing by zero raises, and it orders NaN above every number.
The telemetry semantics are different: a flat sensor (zero deviation) turns an unchanged value
into a missing term and any change into an infinite one, and NaN readings count as missing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def signed_ratio(num: Column, den: Column) -> Column:
    """num / den, where a zero divisor gives NULL for a zero numerator and signed infinity
    otherwise; a NULL operand gives NULL."""
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(num == 0, F.lit(None).cast("double"))
              .when(num > 0, F.lit(POS_INF)).otherwise(F.lit(NEG_INF)))
        .otherwise(num / den)
    )


def abs_zscore(x: Column, mean: Column, std: Column, zero_std_possible: bool = True) -> Column:
    """|x - mean| / std with the flat-sensor rule: NULL when nothing moved, +infinity otherwise.

    When the caller knows no deviation in play is zero (fitted values are literals), the plain
    quotient is exact and keeps the expression small."""
    if not zero_std_possible:
        return F.abs(x - mean) / std
    return signed_ratio(F.abs(x - mean), std)


def row_max(terms: Iterable[Column]) -> Column:
    """Largest non-NULL term of a row; NULL when every term is NULL."""
    terms = list(terms)
    if not terms:
        return F.lit(None).cast("double")
    if len(terms) == 1:
        return terms[0]
    return F.greatest(*terms)


def table_lookup(key: Column, values: Mapping[object, float | None]) -> Column:
    """A per-key literal, e.g. a fleet's fitted mean for one sensor. Keys not in the mapping, or
    mapped to None, give NULL. Fitted parameters are few (one per fleet), so they travel inside
    the plan as a literal map instead of being joined, and scoring needs no shuffle."""
    kvs = []
    for k, v in values.items():
        if v is not None:
            kvs += [F.lit(k), F.lit(float(v))]
    if not kvs:
        return F.lit(None).cast("double")
    return F.create_map(*kvs)[key]
