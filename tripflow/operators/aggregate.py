"""Aggregations and per-group ranking.

Totals are hash aggregates with a map-side partial step, so a bike or day that
holds a large share of the rows is combined before the shuffle. Per-group winners
use a ranking window filtered to the top rank: Spark turns that filter into a
partial group limit ahead of the shuffle, so at most the tied top rows of each
group leave a map task, however skewed the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import day_of

_RANK = "__rank"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# Columns that hold an unfinished exact sum. Sums of each column over any groups, in any
# order, are the parts of the sum over all of them.
SUM_PARTS = ("units", "finer", "beside")


def _sum_parts_sql(measure: str) -> tuple[str, str, str]:
    """SQL for the parts of the sum of ``measure``: whole numbers of 2^-52, added in four parts
    of 26 bits whose sums can't overflow; what a DOUBLE has beyond 2^-52 (a FLOAT has only
    under 2^-28); and infinities, NaN and values from 2^52 on, as DOUBLE."""
    value = f"CAST({measure} AS DOUBLE)"
    fits = f"abs({value}) < 4503599627370496D"
    whole = f"TRY_CAST(CASE WHEN {fits} THEN {value} END AS BIGINT)"
    units = f"(({value} - {whole}) * 4503599627370496D)"
    part = f"TRY_CAST({units} AS BIGINT)"

    def total(digits: str) -> str:
        return f"(CAST(sum(shiftright({digits}, 26)) AS DECIMAL(38, 0)) * 67108864 + sum({digits} & 67108863))"

    return (
        f"({total(whole)} * 4503599627370496 + {total(part)})",
        f"sum({units} - {part})",
        f"sum(CASE WHEN NOT {fits} THEN {value} END)",
    )


def _rounded_sql(units: str, finer: str, beside: str) -> str:
    exact = (
        f"(CAST({units} + CAST(floor({finer}) AS DECIMAL(38, 0)) AS DOUBLE)"
        f" + ({finer} - floor({finer}))) / 4503599627370496D"
    )
    return f"CASE WHEN {beside} IS NULL THEN {exact} ELSE {beside} + coalesce({exact}, 0D) END"


def exact_sum_sql(measure: str) -> str:
    """SQL for the sum of the non-NULL values of the column ``measure``, as a DOUBLE that
    doesn't depend on the order of the rows: its parts are rounded once, at the end."""
    return _rounded_sql(*_sum_parts_sql(measure))


def sum_parts(measure: str) -> list[Column]:
    """Aggregates for the :data:`SUM_PARTS` of ``measure``, to be added up further."""
    units, finer, beside = _sum_parts_sql(f"`{measure}`")
    return [F.expr(f"CAST({units} AS DECIMAL(38, 0))").alias("units"), F.expr(finer).alias("finer"), F.expr(beside).alias("beside")]


def rounded_sum() -> Column:
    """The sum that the :data:`SUM_PARTS` columns of a row stand for; NULL if nothing was added."""
    return F.expr(_rounded_sql(*SUM_PARTS))


def exact_sum(measure: str) -> Column:
    """:func:`exact_sum_sql` as a column."""
    return F.expr(exact_sum_sql(f"`{measure}`"))


def daily_totals(
    df: DataFrame,
    time: str = "start_date",
    entity: str = "bike_id",
    measure: str = "duration",
    day: str = "ride_day",
    total: str = "total_duration",
) -> DataFrame:
    """Sum ``measure`` per (UTC start day, entity).

    A row counts wholly for the day it starts on. NULL days and NULL entities are
    groups of their own; a group with no non-NULL measure has a NULL total. Totals do
    not depend on the order of the rows.
    """
    return df.groupBy(day_of(time).alias(day), F.col(entity)).agg(
        exact_sum(measure).alias(total)
    )


def group_max(df: DataFrame, keys: str | Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """The largest non-NULL ``value`` per group (NULL when the group has none)."""
    return df.groupBy(*_names(keys)).agg(F.max(value).alias(alias or value))


def rows_at_group_max(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals its group's largest value; ties are all kept.

    Equivalent to joining the rows to their per-group maxima on (keys, value): a
    NULL key or a NULL value never matches, so such rows are removed first, which
    also lets the guard move below any aggregate that produced ``df``.
    """
    ks = _names(keys)
    guard = F.col(value).isNotNull()
    for k in ks:
        guard = guard & F.col(k).isNotNull()
    w = Window.partitionBy(*ks).orderBy(F.col(value).desc())
    return df.where(guard).withColumn(_RANK, F.rank().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def group_argmax(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    tiebreak: str | Sequence[str | Column],
) -> DataFrame:
    """Exactly one row per group: the largest ``value``, ties going to the lowest
    ``tiebreak`` in that column's own order, NULLs last."""
    order: list[Column] = [F.col(value).desc_nulls_last()]
    for t in [tiebreak] if isinstance(tiebreak, (str, Column)) else tiebreak:
        order.append(F.col(t).asc_nulls_last() if isinstance(t, str) else t)
    w = Window.partitionBy(*_names(keys)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_by_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The last write per key: the first row of each key under ``order``
    (give descending columns for "latest"). Exact repeats collapse to one row."""
    w = Window.partitionBy(*_names(keys)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
