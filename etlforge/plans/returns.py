"""Product returns: weekly files whose fields changed over time.

The first line of every file names its fields. Values are taken by these names,
so files with added, missing or moved fields make one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlforge.functions.text import is_decimal_text, is_integer_text
from etlforge.operators.dedup import keep_first
from etlforge.plans.inputs import landing_table
from etlforge.plans.transactions import DEDUP_TXNS_SQL, dedup_txns


def parse_returns(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return rows of all files; header lines and malformed lines give none.
    ``keep`` names columns of ``lines`` (such as ``path``) to put in front."""
    # The headers, one for each file, are dealt out on their own so that the join can split a very large file.
    headers = (lines.where("line_no = 1").select(F.col("path").alias("file"), F.split("line", ",", -1).alias("names"))
               .distinct().hint("rebalance"))
    rows = (lines.where("line_no > 1").join(headers, F.col("path") == F.col("file"))
            .select(*keep, "names", F.split("line", ",", -1).alias("fields")).where(F.size("fields") == F.size("names")))

    def field(name: str) -> Column:
        at = F.array_position("names", name).cast("int")
        value = F.when(at > 0, F.get("fields", at - 1))
        return F.when(value != "", value).alias(name)

    named = rows.select(*keep, *(field(n) for n in ("return_id", "txnid", "returned_on", "reason", "refund", "store", "channel")))
    valid = (is_integer_text("return_id", T.LongType()) & (F.col("txnid").isNull() | is_integer_text("txnid", T.IntegerType()))
             & (F.col("refund").isNull() | is_decimal_text("refund")))
    day = F.when(F.col("returned_on").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp("returned_on", F.lit("yyyy-MM-dd")))
    return named.where(valid).select(
        *keep, F.col("return_id").try_cast("bigint").alias("return_id"), F.col("txnid").try_cast("int").alias("txnid"),
        day.cast("date").alias("returned_on"), "reason", F.col("refund").try_cast("double").alias("refund"), "store", "channel")


def returns_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """All product returns under the names of today's fields."""
    return parse_returns(landing_table(spark, data_dir, "return_lines"))


def latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last row of every return_id, by file path and line."""
    rows = parse_returns(landing_table(spark, data_dir, "return_lines"), keep=("path", "line_no"))
    return keep_first(rows, ["return_id"], [F.desc("path"), F.desc("line_no")]).drop("path", "line_no")


def refunds_by_txn(returns: DataFrame) -> DataFrame:
    """For each transaction that came back, its returns and what was refunded (null
    when no return has an amount)."""
    return returns.where("txnid IS NOT NULL").groupBy("txnid").agg(
        F.count(F.lit(1)).alias("returns"), F.sum("refund").alias("refund_amt"))


def returned_sales(txns: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per transaction with ``returns`` and ``refund_amt``, null if it never
    came back. Returns are added up first, so several of them repeat nothing."""
    refunds = refunds_by_txn(returns).withColumnRenamed("txnid", "_txnid")
    return txns.join(refunds, F.col("txnid") == F.col("_txnid"), "left").drop("_txnid")


def product_returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and product: sales, how many came back and what was refunded."""
    sales = returned_sales(dedup_txns(spark, data_dir), latest_returns(spark, data_dir))
    report = sales.groupBy("category", "product").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("sold_amt"), F.count("returns").alias("returned_txns"),
        F.sum("refund_amt").alias("refund_amt"))
    return report.select("category", "product", "txn_count", "sold_amt", "returned_txns",
                         (F.col("returned_txns") / F.col("txn_count")).alias("return_rate"), "refund_amt")


# -- reference SQL (DuckDB) ------------------------------------------------

_NAMED = ", ".join(f"NULLIF(f[list_position(h, '{n}')], '') AS {n}" for n in
                   ("return_id", "txnid", "returned_on", "reason", "refund", "store", "channel"))

_RETURN_ROWS_SQL = f"""
SELECT path, line_no, CAST(return_id AS BIGINT) AS return_id, CAST(txnid AS INTEGER) AS txnid,
       CAST(try_strptime(returned_on, '%Y-%m-%d') AS DATE) AS returned_on, reason, CAST(refund AS DOUBLE) AS refund, store, channel
FROM (SELECT path, line_no, {_NAMED} FROM (SELECT l.path, l.line_no, string_split(l.line, ',') AS f, string_split(t.line, ',') AS h
                            FROM return_lines AS l JOIN return_lines AS t ON t.path = l.path AND t.line_no = 1
                            WHERE l.line_no > 1) AS s WHERE len(f) = len(h)) AS r
WHERE regexp_full_match(return_id, '-?[0-9]+') AND TRY_CAST(return_id AS BIGINT) IS NOT NULL
  AND (txnid IS NULL OR (regexp_full_match(txnid, '-?[0-9]+') AND TRY_CAST(txnid AS INTEGER) IS NOT NULL))
  AND (refund IS NULL OR TRY_CAST(refund AS DOUBLE) IS NOT NULL)
"""

RETURNS_EVOLVING_SCHEMA_SQL = f"SELECT * EXCLUDE (path, line_no) FROM ({_RETURN_ROWS_SQL}) AS r"

LATEST_RETURNS_SQL = f"""
SELECT * FROM ({_RETURN_ROWS_SQL}) AS r QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY path DESC, line_no DESC) = 1
"""

PRODUCT_RETURNS_REPORT_SQL = f"""
SELECT category, product, count(*) AS txn_count, sum(amt) AS sold_amt, count(n) AS returned_txns, count(n) / count(*) AS return_rate,
       sum(refund) AS refund_amt
FROM ({DEDUP_TXNS_SQL}) AS t
LEFT JOIN (SELECT txnid AS id, count(*) AS n, sum(refund) AS refund FROM ({LATEST_RETURNS_SQL}) AS l GROUP BY txnid) AS r ON id = txnid
GROUP BY category, product
"""

REFUND_CONTROL_SQL = f"""
SELECT r.txnid, t.txnid IS NOT NULL AS sale_known, amt AS sold_amt, returns, refund_amt,
       CASE WHEN refund_amt IS NOT NULL AND amt IS NOT NULL THEN greatest(round(refund_amt - amt, 2), 0) END AS excess_amt
FROM (SELECT txnid, count(*) AS returns, round(sum(refund), 2) AS refund_amt FROM ({LATEST_RETURNS_SQL}) AS l WHERE txnid IS NOT NULL GROUP BY txnid) AS r
LEFT JOIN ({DEDUP_TXNS_SQL}) AS t ON t.txnid = r.txnid
"""
