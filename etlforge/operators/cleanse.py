"""Null handling and value recoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_nulls(df: DataFrame, subset: list[str], how: str = "any") -> DataFrame:
    """Drop rows where any (or all) of ``subset`` is null."""
    return df.na.drop(how=how, subset=subset)


def fill_nulls(df: DataFrame, value: str, subset: list[str]) -> DataFrame:
    """Fill nulls of the listed string columns with ``value``."""
    return df.na.fill(value, subset=subset)


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; others (and null) unchanged.
    Values are matched exactly: case and spaces matter, and replacements are
    not chained."""
    out = None
    for old, new in mapping.items():
        out = (F.when(c == old, F.lit(new)) if out is None
               else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def replace_values(df: DataFrame, mapping: dict[str, str], subset: list[str]) -> DataFrame:
    """Recode whole values of the listed columns."""
    return df.withColumns({c: recode(F.col(c), mapping) for c in subset})


def cleanse(df: DataFrame, *, drop_subset: list[str], fill_value: str,
            fill_subset: list[str], mapping: dict[str, str], map_subset: list[str],
            how: str = "any") -> DataFrame:
    """Drop rows with null keys, fill missing text, then recode values.

    Filling runs before recoding, so a filled placeholder can itself be
    recoded (a null profession becomes 'na', then its mapped label).
    """
    out = drop_nulls(df, drop_subset, how) if drop_subset else df
    out = fill_nulls(out, fill_value, fill_subset) if fill_subset else out
    return replace_values(out, mapping, map_subset) if mapping else out


def filter_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Keep rows with ``lo <= column <= hi``; null values are removed."""
    return df.where(F.col(column).between(lo, hi))
