"""Keyed tables maintained by merging landing files.

Both jobs can be rerun at any time: files merged before are skipped, and a run that
was cut off is made good by the next one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.operators.upsert import BestRows, merge_files
from etlforge.plans import customers as C
from etlforge.plans import transactions as T
from etlforge.plans.inputs import landing_table
from etlforge.schemas import CUSTOMER_SCHEMA, TRANSACTION_SCHEMA
from etlforge.session import output_root


def source_tag(data_dir: str) -> str:
    """A folder name for tables built from one landing folder, so tables of
    different landing folders never share files."""
    return re.sub(r"[^A-Za-z0-9]+", "_", data_dir).strip("_") or "default"


def _highest(schema, key: str, first: list[str]) -> list:
    """Highest values of ``first``, ties by the other columns, null first."""
    rest = [c for c in schema.fieldNames() if c not in (key, *first)]
    return [F.desc_nulls_last(c) for c in first] + [F.asc_nulls_first(c) for c in rest]


def transaction_table(spark: SparkSession, root: str) -> BestRows:
    return BestRows(spark, root, TRANSACTION_SCHEMA, "txnid", _highest(TRANSACTION_SCHEMA, "txnid", ["dt", "amt"]))


def customer_table(spark: SparkSession, root: str) -> BestRows:
    return BestRows(spark, root, CUSTOMER_SCHEMA, "id", _highest(CUSTOMER_SCHEMA, "id", ["custage"]))


def merge_transaction_drops(spark: SparkSession, lines: DataFrame, root: str) -> BestRows:
    """Merge all new files into the table at ``root``, late files of old drops too.
    Lines with a null txnid are rejected."""
    table = transaction_table(spark, root)
    merge_files(table, lines, T.parse_transactions)
    return table


def merge_customer_files(spark: SparkSession, lines: DataFrame, root: str) -> BestRows:
    """Merge all new customer extracts into the table at ``root``, keeping the highest
    age per id. Null ids are rejected."""
    table = customer_table(spark, root)
    merge_files(table, lines, C.parse_customers)
    return table


def txn_upsert_by_id(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all transaction drops into the txnid-keyed table; returns it."""
    root = root or output_root(spark) + "/tables/transactions_by_id/" + source_tag(data_dir)
    return merge_transaction_drops(spark, landing_table(spark, data_dir, "txn_lines"), root).read()


def customer_upsert_by_id(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all customer extract files into the id-keyed table; returns it."""
    root = root or output_root(spark) + "/tables/customers_by_id/" + source_tag(data_dir)
    return merge_customer_files(spark, landing_table(spark, data_dir, "cust_lines"), root).read()
