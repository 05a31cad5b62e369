"""Running totals over keys of any size.

A window per key would put the whole key into one task. Here the rows are sorted
over all tasks, each task adds up its own segment of a key, and the totals of the
key's earlier segments are added at the end. A key that fills many tasks costs no
more than many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlforge.session import ensure_checkpoint_dir

_TIE, _POS, _PART, _N = "_run_tie", "_run_pos", "_run_part", "_run_n"


def running_by_key(df: DataFrame, keys: list[str], order: list[Column], number: str,
                   totals: dict[str, str] | None = None, previous: dict[str, str] | None = None) -> DataFrame:
    """Add the position ``number`` (from 1) of each row among its key's rows in
    ``order``, running sums and values of the row before.

    ``totals`` maps new columns to the columns they sum (nulls count as 0),
    ``previous`` new columns to those whose value they take from the row before
    (null on the first). Without ``keys`` all rows form one sequence. Null keys
    form a group of their own; rows equal in ``order`` stand in any order.

    Only the totals of keys that continue from one task to the next are
    broadcast: at most one row for each task.
    """
    totals, previous = totals or {}, previous or {}
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (df.withColumn(_TIE, F.monotonically_increasing_id())
                     .orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order, _TIE)
                     .withColumn(_POS, F.monotonically_increasing_id())
                     .withColumn(_PART, F.shiftright(_POS, 33)).checkpoint())

    segments = sorted_rows.groupBy(*keys, _PART).agg(
        F.count(F.lit(1)).alias(_N), *[F.sum(c).alias(f"_sum_{out}") for out, c in totals.items()],
        *[F.max_by(c, _POS).alias(f"_last_{out}") for out, c in previous.items()])
    by_key = Window.partitionBy(*keys).orderBy(_PART)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col(_PART).alias("_seg"), F.sum(_N).over(earlier).alias("_before"),
        *[F.sum(f"_sum_{out}").over(earlier).alias(f"_sum_{out}") for out in totals],
        *[F.lag(f"_last_{out}").over(by_key).alias(f"_last_{out}") for out in previous]).where(F.col("_before").isNotNull())

    same = F.col(_PART) == F.col("_seg")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    here = Window.partitionBy(_PART, *keys).orderBy(_POS)
    upto = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sorted_rows.select(
        "*", F.row_number().over(here).alias(_N), *[F.sum(c).over(upto).alias(f"_here_{out}") for out, c in totals.items()],
        *[F.lag(c).over(here).alias(f"_lag_{out}") for out, c in previous.items()])

    def added(a: str, b: str) -> Column:
        return F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))

    return local.join(F.broadcast(offsets), same, "left").select(
        *df.columns, added(_N, "_before").cast("bigint").alias(number),
        *[added(f"_here_{out}", f"_sum_{out}").alias(out) for out in totals],
        *[F.when(F.col(_N) == 1, F.col(f"_last_{out}")).otherwise(F.col(f"_lag_{out}")).alias(out) for out in previous])


def count_before(df: DataFrame, value: str, order: Column, name: str) -> DataFrame:
    """Add the number of rows whose ``value`` comes strictly before the row's in
    ``order``; equal values (nulls too) get equal numbers."""
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = running_by_key(counts.withColumnRenamed("_value", value), [], [order], "_nth", {"_upto": "_rows"}).select(
        F.col(value).alias("_value"), (F.col("_upto") - F.col("_rows")).alias(name))
    return df.join(ranked, F.col(value).eqNullSafe(F.col("_value")), "left").drop("_value")
