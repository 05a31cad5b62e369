"""Stream jobs over landing tables.

Landing files arrive as rows of a table (path and content). Each run appends
the files not landed yet to the folder that the stream reads, then processes
what is new, so results follow the table from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from etlforge.operators.relational import broadcast_if_small
from etlforge.plans.inputs import landing_table
from etlforge.plans.merges import source_tag
from etlforge.session import output_root
from etlforge.streaming import refunds, transactions, visits


def land_new_files(files: DataFrame, landing: str) -> None:
    """Append the rows whose ``path`` is not in the landing folder yet. Rows of a path land
    together, so that after a stop a path is there whole or not at all."""
    try:
        landed = files.sparkSession.read.option("recursiveFileLookup", "true").parquet(landing).select("path").distinct()
        new = files.select("path").distinct().join(landed, "path", "left_anti")
        if new.isEmpty():
            return
        files = files.join(broadcast_if_small(new), "path", "left_semi")
    except AnalysisException:
        pass  # the first run: nothing has landed
    if files.isEmpty():
        return
    files.repartition("path").write.mode("append").parquet(landing)


def _transactions(spark: SparkSession, data_dir: str) -> str:
    root = output_root(spark) + "/streams/transactions/" + source_tag(data_dir)
    land_new_files(landing_table(spark, data_dir, "txn_lines"), root + "/landing")
    # All that is new is one batch: each further batch would be compared with those before it.
    transactions.run_transaction_stream(spark, root + "/landing", root + "/state")
    return root + "/state"


def txn_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first arriving line of every transaction."""
    return transactions.deduplicated(spark, _transactions(spark, data_dir))


def txn_stream_spend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running number and total of transactions for each state."""
    return transactions.spend_by_state(spark, _transactions(spark, data_dir))


def txn_stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sales per day and category; lines that come too late are set aside."""
    return transactions.daily_sales(spark, _transactions(spark, data_dir))


def refund_control_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns matched to their sales, and where more was refunded than paid."""
    root = output_root(spark) + "/streams/refunds/" + source_tag(data_dir)
    land_new_files(landing_table(spark, data_dir, "txn_lines"), root + "/landing_sales")
    land_new_files(landing_table(spark, data_dir, "return_lines"), root + "/landing_returns")
    refunds.run_refund_streams(spark, root + "/landing_sales", root + "/landing_returns", root + "/state")
    return refunds.refund_control(spark, root + "/state")


def visit_stream_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running number of visits of each page."""
    root = output_root(spark) + "/streams/visits/" + source_tag(data_dir)
    land_new_files(landing_table(spark, data_dir, "visit_docs"), root + "/landing")
    visits.run_visit_stream(spark, root + "/landing", root + "/state")
    return visits.visit_page_counts(spark, root + "/state")
