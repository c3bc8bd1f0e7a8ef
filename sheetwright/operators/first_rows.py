"""The first row of every group in a given order, without sorting the whole input.

``min(struct(order...))`` gives the first row exactly, but Spark cannot keep a
struct in a hash aggregation buffer, so it plans a sort of every input row.
When the leading order column has a fixed-width type, this instead takes its
minimum per group with a hash aggregation (map-side partial aggregation, so a
hot group is reduced across many tasks), keeps only the rows holding that
minimum (nulls first), and takes the struct minimum over those few candidates.
The result is the same row; only ties on the leading column reach the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def _hashable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.DecimalType):
        return dtype.precision <= 18
    return isinstance(dtype, _FIXED_WIDTH)


def lead_bounds(df: DataFrame, order: list[str], largest: bool = False) -> list[Column] | None:
    """Aggregates giving each group's leading order value, or None when the lead type cannot be hashed.

    They can ride along in another aggregation over the same key, which saves
    a pass; ``first_from_bounds`` then takes them as column ``_lead``.
    """
    lead = order[0]
    if not _hashable(df.schema[lead].dataType):
        return None
    if largest:
        # Nulls sort first, so a group's largest lead value is null only when all are.
        return [F.max(lead).alias("_lead")]
    return [F.when(F.max(F.col(lead).isNull().cast("int")) == 1, F.lit(None)).otherwise(F.min(lead)).alias("_lead")]


def first_from_bounds(df: DataFrame, bounds: DataFrame, key: list[str], order: list[str],
                      names: list[str] | None = None, out: str = "first", largest: bool = False) -> DataFrame:
    """The first (or last) row per key among the rows whose lead value equals ``bounds._lead``."""
    names = names or order
    pick = F.max if largest else F.min
    first = pick(F.struct(*[F.col(c).alias(n) for c, n in zip(order, names)])).alias(out)
    lows = bounds.select(*[F.col(k).alias(f"_fk_{k}") for k in key], "_lead")
    cond = [df[k].eqNullSafe(lows[f"_fk_{k}"]) for k in key] + [df[order[0]].eqNullSafe(lows["_lead"])]
    candidates = df.join(lows, cond, "inner").select(*key, *order)
    return candidates.groupBy(*key).agg(first)


def first_in_order(df: DataFrame, key: list[str], order: list[str], names: list[str] | None = None,
                   out: str = "first", largest: bool = False, bounds: DataFrame | None = None) -> DataFrame:
    """Per distinct ``key``: struct ``out`` of the ``order`` columns of its first row.

    The order is ``order`` ascending with nulls first, column by column; with
    ``largest`` it is the last row of that order instead (``max`` in place of
    ``min``). The struct's fields are named ``names`` (default: the column
    names). Key columns may be null; a null key is a group of its own.
    ``bounds`` may carry the ``lead_bounds`` of every key, which saves the pass that finds them.
    """
    lead = lead_bounds(df, order, largest)
    if lead is None:
        names = names or order
        pick = F.max if largest else F.min
        return df.groupBy(*key).agg(pick(F.struct(*[F.col(c).alias(n) for c, n in zip(order, names)])).alias(out))
    bounds = df.groupBy(*key).agg(*lead) if bounds is None else bounds
    return first_from_bounds(df, bounds, key, order, names, out, largest)
