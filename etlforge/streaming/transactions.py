"""Transaction drops as a stream: first arrivals with running sales.

The stream reads line tables (``path``, ``line_no``, ``line``) as they land. Of each
txnid the line that arrived first counts: the smallest (drop date, path, line number).
The data decide, not the order of processing, so files that land late or in another
order give the same tables.

Every micro-batch tells which rows became the first and which ones they replaced. Its
share of each report is written in a folder of its own, under the batch's number, so a
batch that runs again after a stop counts once. Readers add up the shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlforge.functions.dates import date_from_path, mdy_date
from etlforge.operators.upsert import SIGN, BestRows, read_batches, write_batch
from etlforge.plans.transactions import TXN_COLUMNS, parse_transactions
from etlforge.schemas import LINES_SCHEMA, TRANSACTION_SCHEMA

MAX_LATE_DAYS = 7

_ARRIVAL = T.StructType().add("drop_date", "date").add("path", "string").add("line_no", "long")
_SUMS = T.StructType().add("txn_count", "long").add("amt_sum", "double").add("amt_count", "long")
_STATE = T.StructType().add("state", "string")
_SALES = T.StructType().add("sale_date", "date").add("category", "string")


def first_arrivals(spark: SparkSession, root: str) -> BestRows:
    """The deduplicated transactions, with their file and its drop date."""
    order = [F.asc_nulls_last(c) for c in _ARRIVAL.fieldNames()] + [F.asc_nulls_first(c) for c in TXN_COLUMNS if c != "txnid"]
    return BestRows(spark, root + "/first_arrivals", T.StructType(TRANSACTION_SCHEMA.fields + _ARRIVAL.fields), "txnid", order)


def in_time(max_late_days: int) -> Column:
    """True for dated rows whose file came at most so many days after the date."""
    late = F.datediff("drop_date", mdy_date(F.col("dt")))
    return F.coalesce(late <= max_late_days, F.lit(False))


def _shares(changes: DataFrame, keys: list[str]) -> DataFrame:
    """A batch's share of the sums: what it added less what it took away."""
    return changes.groupBy(*keys).agg(
        F.sum(SIGN).alias("txn_count"), F.coalesce(F.sum(F.col("amt") * F.col(SIGN)), F.lit(0.0)).alias("amt_sum"),
        F.coalesce(F.sum(F.when(F.col("amt").isNotNull(), F.col(SIGN))), F.lit(0)).cast("bigint").alias("amt_count"))


def _totals(spark: SparkSession, path: str, keys: T.StructType) -> DataFrame:
    shares = read_batches(spark, path, T.StructType(keys.fields + _SUMS.fields))
    sums = shares.groupBy(*keys.fieldNames()).agg(*[F.sum(c).alias(c) for c in _SUMS.fieldNames()]).where("txn_count > 0")
    return sums.select(*keys.fieldNames(), "txn_count", F.when(F.col("amt_count") > 0, F.col("amt_sum")).alias("total_amt"))


def run_transaction_stream(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True, max_late_days: int = MAX_LATE_DAYS):
    """Start (or resume) the stream from ``landing_dir``; tables under ``root``. Give
    the same ``max_late_days`` on every run."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = parse_transactions(batch, keep=("path", "line_no")).withColumn("drop_date", date_from_path(F.col("path")))
        changes = first_arrivals(spark, root).add(rows, batch_id)
        write_batch(_shares(changes, _STATE.fieldNames()), root + "/spend_by_state", batch_id)
        counted = changes.where(in_time(max_late_days)).withColumn("sale_date", mdy_date(F.col("dt")))
        write_batch(_shares(counted, _SALES.fieldNames()), root + "/daily_sales", batch_id)

    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(landing_dir).writeStream.foreachBatch(apply)
              .option("checkpointLocation", root + "/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The first arriving line of every transaction so far."""
    return first_arrivals(spark, root).read().select(*TXN_COLUMNS)


def spend_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and spend per state so far (spend null when no amount is known)."""
    return _totals(spark, root + "/spend_by_state", _STATE)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and sales per day and category so far, without those set aside."""
    return _totals(spark, root + "/daily_sales", _SALES)


def set_aside(spark: SparkSession, root: str, max_late_days: int = MAX_LATE_DAYS) -> DataFrame:
    """Transactions that :func:`daily_sales` doesn't count: undated or too late."""
    return first_arrivals(spark, root).read().where(~in_time(max_late_days)).select(*TXN_COLUMNS)
