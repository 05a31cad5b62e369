"""Transactions over time: versions, restated months and a compact archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.functions.dates import date_from_path, mdy_date
from etlforge.operators.versions import version_history
from etlforge.plans.etl_jobs import output_folder, table_name
from etlforge.plans.transactions import MDY_SQL, PARSED_TRANSACTIONS_WITH_PATH_SQL, TXN_COLUMNS, parse_transactions, transaction_lines
from etlforge.sinks import read_catalog_table, write_catalog_table

# Rows of one archive file.
ROWS_PER_FILE = 1_000_000


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each transaction, by the drops that brought it."""
    lines = transaction_lines(spark, data_dir).where(F.col("path").endswith(".csv"))
    rows = parse_transactions(lines, keep=("path", "line_no")).where("txnid IS NOT NULL").withColumn("drop", date_from_path(F.col("path")))
    return version_history(rows, "txnid", TXN_COLUMNS, "drop", [F.desc("path"), F.desc("line_no")])


def txn_history_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the history table; what was known on a day are the rows with
    ``valid_from`` up to it and ``valid_to`` null or after it."""
    name = table_name(spark, "txn_history")
    write_catalog_table(transaction_versions(spark, data_dir), name, path=output_folder(spark, out_dir, "tables/txn_history"))
    return read_catalog_table(spark, name)


def restated_sales(versions: DataFrame) -> DataFrame:
    """Sales of each month as known at the end of each month.

    A version enters the sums in the month it came and leaves them in the month it was
    replaced. Only these changes are added up, so versions aren't repeated for every
    month in which they were known.
    """
    month = F.trunc(mdy_date(F.col("dt")), "month")
    came, went = F.trunc("valid_from", "month"), F.trunc("valid_to", "month")
    change = F.array(F.struct(came.alias("known_month"), F.lit(1).alias("sign")), F.struct(went.alias("known_month"), F.lit(-1).alias("sign")))
    dated = versions.select(month.alias("sales_month"), F.col("amt").cast("decimal(38,6)").alias("amt"), F.inline(change))
    sums = dated.dropna(subset=["sales_month", "known_month"]).groupBy("sales_month", "known_month").agg(
        F.sum("sign").alias("n"), F.sum(F.when(F.col("amt").isNotNull(), F.col("sign"))).alias("paid"), F.sum(F.col("amt") * F.col("sign")).alias("amt"))
    # A sales month has one row for each known month at most, so these windows are short.
    by_month = Window.partitionBy("sales_month").orderBy("known_month")
    upto = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = versions.agg(F.trunc(F.max("valid_from"), "month")).scalar()
    until = F.coalesce(F.add_months(F.lead("known_month").over(by_month), -1), last)
    held = sums.select("sales_month", "known_month", until.alias("until"), F.sum("n").over(upto).alias("txn_count"),
                       F.sum("paid").over(upto).alias("paid"), F.sum("amt").over(upto).alias("amt"))
    known = held.withColumn("known_month", F.explode(F.sequence("known_month", "until", F.expr("INTERVAL 1 MONTH"))))
    total = F.when(F.col("paid") > 0, F.round(F.col("amt").cast("double"), 2))
    totals = known.where("txn_count > 0").select("sales_month", "known_month", "txn_count", total.alias("total_amt"))
    follows = F.lag("known_month").over(by_month) == F.add_months("known_month", -1)
    before = F.when(follows, F.lag("total_amt").over(by_month))
    return totals.withColumn("change_amt", F.round(F.col("total_amt") - before, 2))


def monthly_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's reported sales changed as late and corrected transactions came in."""
    return restated_sales(transaction_versions(spark, data_dir))


def txn_monthly_archive(spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE, out_dir: str | None = None) -> DataFrame:
    """Replace the archive of all transaction lines, partitioned by the month of their
    drop, in files of at most ``rows_per_file`` rows; returns rows, amount and files of
    each month as counted in the table.

    A month's rows are dealt to as many tasks as it needs full files. Each task may end
    with a file that isn't full, so there are at most twice as many.
    """
    rows = parse_transactions(transaction_lines(spark, data_dir), keep=("path", "line_no"))
    rows = rows.withColumn("drop_month", F.trunc(date_from_path(F.col("path")), "month"))
    files = rows.groupBy(F.col("drop_month").alias("_month")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    dealt = rows.join(files, F.col("drop_month").eqNullSafe(F.col("_month"))).withColumn(
        "_file", F.pmod(F.xxhash64("path", "line_no"), F.col("_files"))).repartition("drop_month", "_file")
    name = table_name(spark, "txn_archive")
    write_catalog_table(dealt.select(*TXN_COLUMNS, "drop_month"), name, path=output_folder(spark, out_dir, "tables/txn_archive"),
                        partition_by=["drop_month"], max_rows=rows_per_file)
    stored = read_catalog_table(spark, name).withColumn("file", F.input_file_name())
    return stored.groupBy("drop_month").agg(F.count(F.lit(1)).alias("row_count"), F.sum("amt").alias("total_amt"),
                                            F.count_distinct("file").cast("int").alias("file_count"))


# -- reference SQL (DuckDB) ------------------------------------------------

_DROP_SQL = "CAST(try_strptime(regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), '%Y-%m-%d') AS DATE)"
_STATE = ", ".join(TXN_COLUMNS)

TXN_HISTORY_TABLE_SQL = f"""
WITH states AS (SELECT *, {_DROP_SQL} AS day FROM ({PARSED_TRANSACTIONS_WITH_PATH_SQL}) AS p WHERE txnid IS NOT NULL AND ends_with(path, '.csv')
                QUALIFY row_number() OVER (PARTITION BY txnid, day ORDER BY path DESC, line_no DESC) = 1),
     changed AS (SELECT * FROM states QUALIFY row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER (PARTITION BY txnid ORDER BY day))
SELECT {_STATE}, CAST(row_number() OVER w AS INTEGER) AS version, day AS valid_from, lead(day) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY txnid ORDER BY day)
"""

MONTHLY_SALES_RESTATEMENT_SQL = f"""
WITH v AS (SELECT *, date_trunc('month', {MDY_SQL}) AS sales_month FROM ({TXN_HISTORY_TABLE_SQL}) AS h),
     months AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)), INTERVAL 1 MONTH)) AS known_month FROM v),
     sums AS (SELECT sales_month, known_month, count(*) AS txn_count, round(sum(amt), 2) AS total_amt
              FROM months JOIN v ON valid_from <= last_day(known_month) AND (valid_to IS NULL OR valid_to > last_day(known_month))
              WHERE sales_month IS NOT NULL GROUP BY ALL)
SELECT CAST(s.sales_month AS DATE) AS sales_month, CAST(s.known_month AS DATE) AS known_month, s.txn_count, s.total_amt,
       round(s.total_amt - b.total_amt, 2) AS change_amt
FROM sums AS s LEFT JOIN sums AS b ON b.sales_month = s.sales_month AND b.known_month = s.known_month - INTERVAL 1 MONTH
"""

# Without the number of files, which is the writer's choice.
TXN_ARCHIVE_ROWS_SQL = f"""
SELECT CAST(date_trunc('month', {_DROP_SQL}) AS DATE) AS drop_month, count(*) AS row_count, sum(amt) AS total_amt
FROM ({PARSED_TRANSACTIONS_WITH_PATH_SQL}) AS p GROUP BY 1
"""
