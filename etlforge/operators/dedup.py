"""Deduplication: keep one preferred row per key.

``keep_first`` is a ``row_number() == 1`` window. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so every map task first
reduces each key to its single best row; a key that holds a third of all
rows therefore ships one row per map task, not its whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_keep_rank"


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per distinct ``keys`` value (nulls forming one group): the first
    in ``order``. Give a total order (all columns) for a repeatable survivor."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def ascending_rest(df: DataFrame, used: list[str]) -> list[Column]:
    """Tie-breakers: every column not in ``used``, ascending, nulls first."""
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in used]


def keep_highest(df: DataFrame, keys: list[str], priority: list[str], columns: list[str] | None = None) -> DataFrame:
    """Per key, the row with the highest ``priority`` values (null lowest);
    remaining ties go to the smallest other columns, null first.

    With ``columns`` only these are returned. Ties are then broken only as far as
    they show in these columns, so that the others needn't be shuffled."""
    if columns is not None:
        rest = [c for c in df.columns if c not in keys + priority]
        shown = max((n for n, c in enumerate(rest, 1) if c in columns), default=0)
        return keep_highest(df.select(*keys, *priority, *rest[:shown]), keys, priority).select(*columns)
    order = [F.col(c).desc_nulls_last() for c in priority]
    return keep_first(df, keys, order + ascending_rest(df, keys + priority))


def keep_smallest_rest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the smallest remaining columns, null first."""
    return keep_first(df, keys, ascending_rest(df, keys) or [F.lit(1)])
