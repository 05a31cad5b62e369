"""Refund control: returns meet their sales as both feeds arrive.

Each feed is a stream of its own that keeps the version that counts of every sale or
return. The report joins the two tables when it is read, so it doesn't matter which
feed comes first, and later versions replace earlier ones on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlforge.operators.upsert import BestRows
from etlforge.plans.merges import transaction_table
from etlforge.plans.returns import parse_returns, refunds_by_txn
from etlforge.plans.transactions import parse_transactions
from etlforge.schemas import LINES_SCHEMA

_RETURNS = (T.StructType().add("return_id", "long").add("txnid", "integer").add("refund", "double")
            .add("path", "string").add("line_no", "long"))


def return_table(spark: SparkSession, root: str) -> BestRows:
    """The last row of every return, by file path and line."""
    return BestRows(spark, root, _RETURNS, "return_id", [F.desc("path"), F.desc("line_no")])


def _run(spark: SparkSession, landing: str, table: BestRows, parse, available_now: bool):
    stream = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    writer = (stream.writeStream.foreachBatch(lambda batch, number: table.add(parse(batch), number) and None)
              .option("checkpointLocation", table.root + "/_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_refund_streams(spark: SparkSession, txn_landing: str, return_landing: str, root: str, available_now: bool = True) -> list:
    """Start (or resume) both streams. A returns file has to land whole, with its header line."""
    queries = [_run(spark, txn_landing, transaction_table(spark, root + "/sales"), parse_transactions, available_now),
               _run(spark, return_landing, return_table(spark, root + "/returns"),
                    lambda lines: parse_returns(lines, keep=("path", "line_no")), available_now)]
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries


def refund_control(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction with returns: what was paid and refunded so far, and the
    excess. ``sale_known`` is false while its sale hasn't arrived."""
    refunds = refunds_by_txn(return_table(spark, root + "/returns").read())
    sales = transaction_table(spark, root + "/sales").read().select(F.col("txnid").alias("_txnid"), F.col("amt").alias("sold_amt"))
    refund = F.round("refund_amt", 2)
    excess = F.greatest(F.round(refund - F.col("sold_amt"), 2), F.lit(0.0))
    return refunds.join(sales, F.col("txnid") == F.col("_txnid"), "left").select(
        "txnid", F.col("_txnid").isNotNull().alias("sale_known"), "sold_amt", "returns", refund.alias("refund_amt"),
        F.when(F.col("refund_amt").isNotNull() & F.col("sold_amt").isNotNull(), excess).alias("excess_amt"))
