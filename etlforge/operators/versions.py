"""Versions of keyed records that arrive again and again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlforge.operators.dedup import keep_first


def version_history(df: DataFrame, key: str, state: list[str], delivered: str, latest_first: list[Column]) -> DataFrame:
    """Every version of each record with its period: ``key``, ``state``, ``version``
    (from 1), ``valid_from`` and ``valid_to`` (null for the latest).

    ``delivered`` is the day of a delivery. Of a record's rows in one delivery the
    first in the order ``latest_first`` counts. A delivery that changes no column of
    ``state`` (null equals null) makes no version; a return to an earlier state does.

    Each delivery is first reduced to one row for each record, so a record's window
    holds no more rows than there are deliveries.
    """
    states = keep_first(df, [key, delivered], latest_first)
    by_delivery = Window.partitionBy(key).orderBy(delivered)
    now = F.struct(*state)
    changed = (states.withColumn("_before", F.lag(now).over(by_delivery)).where(~now.eqNullSafe(F.col("_before"))))
    return changed.select(key, *[c for c in state if c != key], F.row_number().over(by_delivery).alias("version"),
                          F.col(delivered).alias("valid_from"), F.lead(delivered).over(by_delivery).alias("valid_to"))
