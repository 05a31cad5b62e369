"""Daily transaction drops: parse, deduplicate, join, number and aggregate.

Drops land as ``landing/txns/<drop date>/<file>.csv``: comma-separated text
without header or quoting, ``txnid, dt, custid, amt, category, product,
city, state, spendby``. ``dt`` stays text; its calendar date is ``dt`` read
as ``MM-dd-yyyy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.functions.dates import date_from_path, mdy_date
from etlforge.operators.cleanse import filter_range
from etlforge.operators.dedup import keep_highest, keep_smallest_rest
from etlforge.operators.relational import join_on_key, lookup, number_rows, without_match
from etlforge.operators.stats import profile_columns
from etlforge.plans.customers import (ENRICHED_CUSTOMERS_SQL, PARSED_CUSTOMERS_SQL,
                                      customer_rows, enriched_customers, profile_sql)
from etlforge.plans.inputs import landing_table
from etlforge.schemas import TRANSACTION_SCHEMA
from etlforge.sources.delimited import (CORRUPT_COLUMN, line_pattern, malformed_lines,
                                       parse_delimited, parse_record)
from etlforge.sources.lines import lines_matching, lines_under

TXN_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]
DEFAULT_DROP_GLOB = "landing/txns/*/*.csv"
DEFAULT_DROP_FOLDERS = ["landing/txns/2024-01-*", "landing/txns/2024-02-*"]


def parse_transactions(lines: DataFrame, mode: str = "DROPMALFORMED",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Transaction lines typed under the declared nine-column schema."""
    return parse_delimited(lines, TRANSACTION_SCHEMA, ",", mode, keep=keep)


def transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_table(spark, data_dir, "txn_lines")


def transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_transactions(transaction_lines(spark, data_dir))


def parsed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed transaction line of every file, repeats kept."""
    return transaction_rows(spark, data_dir)


def malformed_transaction_lines(lines: DataFrame) -> DataFrame:
    return malformed_lines(lines, TRANSACTION_SCHEMA, ",").select("path", "line_no", "line")


def txn_glob_scan(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_DROP_GLOB) -> DataFrame:
    """Transactions of the files whose path matches ``pattern`` only; the
    default skips ``.csv.tmp`` leftovers of interrupted uploads."""
    return parse_transactions(lines_matching(transaction_lines(spark, data_dir), pattern))


def txn_multi_path_scan(spark: SparkSession, data_dir: str,
                        paths: list[str] | None = None) -> DataFrame:
    """Transactions of every file in the listed drop folders, as one table."""
    paths = paths or DEFAULT_DROP_FOLDERS
    return parse_transactions(lines_under(transaction_lines(spark, data_dir), paths))


# -- deduplication ---------------------------------------------------------

def dedup_by_date_amount(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One line per txnid: highest dt as text, then highest amount (null
    lowest), remaining ties by the smallest other columns, null first. Name the
    ``columns`` if you don't need all."""
    return keep_highest(txns, ["txnid"], ["dt", "amt"], columns)


def dedup_by_date_amount_id(txns: DataFrame) -> DataFrame:
    """One line per (dt, amt, txnid); the smallest other columns win."""
    return keep_smallest_rest(txns, ["dt", "amt", "txnid"])


def dedup_txns(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return dedup_by_date_amount(transaction_rows(spark, data_dir), columns)


def dedup_txns_by_date_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_txns(spark, data_dir)


def dedup_txns_by_date_amount_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_by_date_amount_id(transaction_rows(spark, data_dir))


# -- joins -----------------------------------------------------------------

def join_customers_txns(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Customer lines paired with their transactions on id = custid: five
    customer columns, then nine transaction columns."""
    return join_on_key(customers, txns, "id", "custid").select(*customers.columns, *txns.columns)


def customer_txn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed customer line (not deduplicated) with its deduplicated
    transactions; a repeated customer line repeats its transactions."""
    return join_customers_txns(customer_rows(spark, data_dir), dedup_txns(spark, data_dir))


def txn_serial_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined rows numbered 1..n by dt text, ties by the other columns."""
    joined = customer_txn_join(spark, data_dir)
    order = [F.col("dt").asc_nulls_first()] + [F.col(c).asc_nulls_first()
                                               for c in joined.columns if c != "dt"]
    return number_rows(joined, order, "sno")


def txn_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated transaction with its customer's profession and age
    group; transactions without a known customer keep nulls."""
    txns = dedup_txns(spark, data_dir).select("txnid", "custid", "amt")
    return lookup(txns, enriched_customers(spark, data_dir), "custid", "id",
                  ["custprofession", "agegroup"])


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated transactions whose custid is null or unknown."""
    return without_match(dedup_txns(spark, data_dir), customer_rows(spark, data_dir),
                         "custid", "id")


def amount_range_filter(spark: SparkSession, data_dir: str, lo: float = 0,
                        hi: float = 10000) -> DataFrame:
    return filter_range(dedup_txns(spark, data_dir), "amt", lo, hi)


# -- spend analytics -------------------------------------------------------

def spend_totals(txns: DataFrame) -> DataFrame:
    dated = txns.where(F.col("custid").isNotNull()).withColumn("_date", mdy_date(F.col("dt")))
    return dated.groupBy("custid").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("total_amt"),
        F.min("_date").alias("first_date"), F.max("_date").alias("last_date"))


def customer_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: transactions, total amount, first and last date."""
    return spend_totals(dedup_txns(spark, data_dir, ["custid", "dt", "amt"]))


def top_customers_by_spend(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest total spend (a top-k: each task
    keeps its best ``n`` before one small merge)."""
    order = [F.col("total_amt").desc_nulls_last(), F.col("custid").asc()]
    top = customer_spend_totals(spark, data_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "custid", "total_amt")


def spend_by_profession_agegroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, transactions and spend per profession and age group.

    Transactions are first reduced to one row per customer (a map-side
    combined aggregate), so the join and the final grouping see one row per
    customer however many transactions a hot account such as the walk-in
    customer has.
    """
    per_customer = (dedup_txns(spark, data_dir).where(F.col("custid").isNotNull())
                    .groupBy("custid").agg(F.count(F.lit(1)).alias("_n"), F.sum("amt").alias("_amt")))
    cust = enriched_customers(spark, data_dir).select("id", "custprofession", "agegroup")
    joined = join_on_key(per_customer, cust, "custid", "id")
    return joined.groupBy("custprofession", "agegroup").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_n").alias("txn_count"),
        F.sum("_amt").alias("total_amt"))


def monthly_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly transaction count and spend per category, by business date."""
    dated = dedup_txns(spark, data_dir).withColumn("_date", mdy_date(F.col("dt")))
    return (dated.where(F.col("_date").isNotNull())
                 .groupBy(F.trunc("_date", "month").alias("month"), "category")
                 .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("total_amt")))


def regional_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, customers and sales overall (level 0), per state (1), city (2) and
    category in a city (3), each with its share of the row above it.

    Repeats of a customer in one place and category are added up first. Of the rows left
    the first of a customer in each place is marked, so that customers are counted at every
    level by adding up marks, and no task has to hold the customers of a place."""
    places = ["state", "city", "category"]
    by_customer = dedup_txns(spark, data_dir).groupBy(*places, "custid").agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"))
    # All three numberings use the same sort.
    nth = [F.row_number().over(Window.partitionBy("custid", *places[:n]).orderBy(*places[n:])) for n in range(3)] + [F.lit(1)]
    marked = by_customer.select(*places, "n", "amt", *[(F.col("custid").isNotNull() & (x == 1)).cast("int").alias(f"_first{n}") for n, x in enumerate(nth)])
    unused = F.grouping_id()  # one bit for each unused name
    sums = marked.rollup(*places).agg(
        unused.alias("_unused"), F.sum("n").alias("txn_count"), F.array(*[F.sum(f"_first{n}") for n in range(4)]).alias("_customers"),
        F.round(F.sum("amt"), 2).alias("total_amt"))
    level = F.when(F.col("_unused") == 7, 0).when(F.col("_unused") == 3, 1).when(F.col("_unused") == 1, 2).otherwise(3)
    sums = sums.withColumn("level", level).withColumn("customers", F.get("_customers", F.col("level")))
    above = Window.partitionBy("level", F.when(F.col("level") > 1, F.col("state")), F.when(F.col("level") > 2, F.col("city")))
    return sums.select("level", *places, "txn_count", "customers", "total_amt", (F.col("txn_count") / F.sum("txn_count").over(above)).alias("share"))


def txn_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after its business date each line landed: lines per
    lateness in days, to size late-data allowances."""
    rows = parse_transactions(transaction_lines(spark, data_dir), keep=("path",))
    late = F.datediff(date_from_path(F.col("path")), mdy_date(F.col("dt")))
    return rows.groupBy(late.alias("lateness_days")).agg(F.count(F.lit(1)).alias("line_count"))


def approx_distinct_customers_by_city(spark: SparkSession, data_dir: str,
                                      rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per city."""
    return (transaction_rows(spark, data_dir).groupBy("city")
            .agg(F.approx_count_distinct("custid", rsd).alias("approx_customers")))


def approx_amount_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per category."""
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    return (dedup_txns(spark, data_dir).where(F.col("amt").isNotNull())
            .groupBy("category").agg(q.alias("_q"))
            .select("category", *[F.get(F.col("_q"), i).alias(n)
                                  for i, n in enumerate(["p50", "p90", "p99"])]))


def txn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, duplicates and range of each transaction column."""
    return profile_columns(transaction_rows(spark, data_dir))


def txn_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions sent again in a later drop with another amount: per txnid,
    the drops and distinct amounts seen, the first and last drop date, and
    the amount of the first and of the last line to arrive (by drop date,
    path and line number). Audits the preferred-version rule of the
    deduplication; one map-side combined aggregate, so a hot txnid costs one
    row per task."""
    rows = parse_transactions(transaction_lines(spark, data_dir), keep=("path", "line_no"))
    rows = rows.where(F.col("txnid").isNotNull()).withColumn("_drop", date_from_path(F.col("path")))
    arrival = F.struct("_drop", "path", "line_no")
    per_txn = rows.groupBy("txnid").agg(
        F.count_distinct("_drop").alias("drops"), F.count_distinct("amt").alias("amounts"),
        F.min("_drop").alias("first_drop"), F.max("_drop").alias("last_drop"),
        F.min_by("amt", arrival).alias("first_amt"), F.max_by("amt", arrival).alias("last_amt"))
    return per_txn.where((F.col("drops") > 1) & (F.col("amounts") > 1))


def txn_drop_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing drop (the date folder of the path): files, lines, lines of
    leftover partial uploads (not ending in '.csv'), malformed lines, parsed
    lines and distinct transaction ids, to reconcile each load with its
    source. One pass over the lines and one map-side combined aggregate."""
    lines = transaction_lines(spark, data_dir)
    rec = malformed_flag(lines)
    drop = date_from_path(F.col("path"))
    return rec.groupBy(drop.alias("drop_date")).agg(
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("path").endswith(".csv"), F.lit(1))).alias("leftover_lines"),
        F.count(F.when(~F.col("_valid"), F.lit(1))).alias("malformed_lines"),
        F.count(F.when(F.col("_valid"), F.lit(1))).alias("parsed_lines"),
        F.count_distinct(F.when(F.col("_valid"), F.col("_txnid"))).alias("distinct_txnids"))


def malformed_flag(lines: DataFrame) -> DataFrame:
    """The lines with ``_valid`` (well formed) and the parsed ``_txnid``."""
    line = F.col("line")
    rec = parse_record(line, TRANSACTION_SCHEMA, ",")
    valid = line.rlike(line_pattern(TRANSACTION_SCHEMA, ",")) & rec.getField(CORRUPT_COLUMN).isNull()
    return lines.select("path", F.coalesce(valid, F.lit(False)).alias("_valid"),
                        rec.getField("txnid").alias("_txnid"))


# -- reference SQL (DuckDB) ------------------------------------------------

_TXN_VALID = """len(f) = 9
  AND (f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
  AND (f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
  AND (f[4] = '' OR regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))"""

_TXN_FIELDS = """TRY_CAST(NULLIF(f[1], '') AS INTEGER) AS txnid, NULLIF(f[2], '') AS dt,
       TRY_CAST(NULLIF(f[3], '') AS INTEGER) AS custid, TRY_CAST(NULLIF(f[4], '') AS DOUBLE) AS amt,
       NULLIF(f[5], '') AS category, NULLIF(f[6], '') AS product, NULLIF(f[7], '') AS city,
       NULLIF(f[8], '') AS state, NULLIF(f[9], '') AS spendby"""

PARSED_TRANSACTIONS_SQL = f"""
SELECT {_TXN_FIELDS}
FROM (SELECT string_split(line, ',') AS f FROM txn_lines) AS s
WHERE {_TXN_VALID}
"""

PARSED_TRANSACTIONS_WITH_PATH_SQL = f"""
SELECT path, line_no, {_TXN_FIELDS}
FROM (SELECT path, line_no, string_split(line, ',') AS f FROM txn_lines) AS s
WHERE {_TXN_VALID}
"""

MALFORMED_TRANSACTION_LINES_SQL = f"""
SELECT path, line_no, line FROM (SELECT *, string_split(line, ',') AS f FROM txn_lines) AS s
WHERE NOT ({_TXN_VALID})
"""

TXN_GLOB_SCAN_SQL = f"""
SELECT {_TXN_FIELDS}
FROM (SELECT string_split(line, ',') AS f FROM txn_lines
      WHERE regexp_full_match(path, 'landing/txns/[^/]*/[^/]*\\.csv')) AS s
WHERE {_TXN_VALID}
"""

TXN_MULTI_PATH_SCAN_SQL = f"""
SELECT {_TXN_FIELDS}
FROM (SELECT string_split(line, ',') AS f FROM txn_lines
      WHERE starts_with(path, 'landing/txns/2024-01-')
         OR starts_with(path, 'landing/txns/2024-02-')) AS s
WHERE {_TXN_VALID}
"""

_TXN_REST = ("custid ASC NULLS FIRST, category ASC NULLS FIRST, product ASC NULLS FIRST, "
             "city ASC NULLS FIRST, state ASC NULLS FIRST, spendby ASC NULLS FIRST")

DEDUP_TXNS_SQL = f"""
SELECT txnid, dt, custid, amt, category, product, city, state, spendby FROM (
  SELECT *, row_number() OVER (PARTITION BY txnid ORDER BY dt DESC NULLS LAST,
           amt DESC NULLS LAST, {_TXN_REST}) AS rn
  FROM ({PARSED_TRANSACTIONS_SQL}) AS p) AS r
WHERE rn = 1
"""

DEDUP_TXNS_BY_DATE_AMOUNT_ID_SQL = f"""
SELECT txnid, dt, custid, amt, category, product, city, state, spendby FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, amt, txnid ORDER BY {_TXN_REST}) AS rn
  FROM ({PARSED_TRANSACTIONS_SQL}) AS p) AS r
WHERE rn = 1
"""

TXN_UPSERT_BY_ID_SQL = f"SELECT * FROM ({DEDUP_TXNS_SQL}) AS d WHERE txnid IS NOT NULL"


_PARSED_CUST_SQL, _ENRICHED_CUST_SQL = PARSED_CUSTOMERS_SQL, ENRICHED_CUSTOMERS_SQL

CUSTOMER_TXN_JOIN_SQL = f"""
SELECT c.id, c.custfname, c.custlname, c.custage, c.custprofession,
       t.txnid, t.dt, t.custid, t.amt, t.category, t.product, t.city, t.state, t.spendby
FROM ({_PARSED_CUST_SQL}) AS c JOIN ({DEDUP_TXNS_SQL}) AS t ON c.id = t.custid
"""

TXN_SERIAL_NUMBERS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY dt ASC NULLS FIRST, id ASC NULLS FIRST,
       custfname ASC NULLS FIRST, custlname ASC NULLS FIRST, custage ASC NULLS FIRST,
       custprofession ASC NULLS FIRST, txnid ASC NULLS FIRST, custid ASC NULLS FIRST,
       amt ASC NULLS FIRST, category ASC NULLS FIRST, product ASC NULLS FIRST,
       city ASC NULLS FIRST, state ASC NULLS FIRST, spendby ASC NULLS FIRST) AS INTEGER) AS sno
FROM ({CUSTOMER_TXN_JOIN_SQL}) AS j
"""

TXN_CUSTOMER_LOOKUP_SQL = f"""
SELECT t.txnid, t.custid, t.amt, e.custprofession, e.agegroup
FROM ({DEDUP_TXNS_SQL}) AS t LEFT JOIN ({_ENRICHED_CUST_SQL}) AS e ON t.custid = e.id
"""

ORPHAN_TRANSACTIONS_SQL = f"""
SELECT t.* FROM ({DEDUP_TXNS_SQL}) AS t
WHERE t.custid IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({_PARSED_CUST_SQL}) AS c WHERE c.id = t.custid)
"""

AMOUNT_RANGE_FILTER_SQL = f"SELECT * FROM ({DEDUP_TXNS_SQL}) AS t WHERE amt BETWEEN 0 AND 10000"

MDY_SQL = ("CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
        "THEN CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) END")

CUSTOMER_SPEND_TOTALS_SQL = f"""
SELECT custid, count(*) AS txn_count, sum(amt) AS total_amt,
       min({MDY_SQL}) AS first_date, max({MDY_SQL}) AS last_date
FROM ({DEDUP_TXNS_SQL}) AS t WHERE custid IS NOT NULL GROUP BY custid
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amt DESC NULLS LAST, custid ASC) AS INTEGER) AS rank,
       custid, total_amt
FROM ({CUSTOMER_SPEND_TOTALS_SQL}) AS s
ORDER BY total_amt DESC NULLS LAST, custid ASC LIMIT 10
"""

SPEND_BY_PROFESSION_AGEGROUP_SQL = f"""
SELECT e.custprofession, e.agegroup, count(DISTINCT e.id) AS customers, count(*) AS txn_count,
       sum(t.amt) AS total_amt
FROM ({DEDUP_TXNS_SQL}) AS t JOIN ({_ENRICHED_CUST_SQL}) AS e ON t.custid = e.id
GROUP BY e.custprofession, e.agegroup
"""

MONTHLY_SPEND_BY_CATEGORY_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, category, count(*) AS txn_count,
       sum(amt) AS total_amt
FROM (SELECT *, {MDY_SQL} AS d FROM ({DEDUP_TXNS_SQL}) AS t) AS x
WHERE d IS NOT NULL GROUP BY 1, 2
"""

TXN_LATENESS_PROFILE_SQL = f"""
SELECT CAST(date_diff('day', d, drop_date) AS INTEGER) AS lateness_days, count(*) AS line_count
FROM (SELECT {MDY_SQL} AS d,
             CAST(try_strptime(regexp_extract(path, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2),
                               '%Y-%m-%d') AS DATE) AS drop_date
      FROM ({PARSED_TRANSACTIONS_WITH_PATH_SQL}) AS p) AS x
GROUP BY 1
"""

TXN_STREAM_DEDUP_SQL = f"""
SELECT txnid, dt, custid, amt, category, product, city, state, spendby FROM (
  SELECT *, row_number() OVER (PARTITION BY txnid ORDER BY
           regexp_extract(path, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2), path, line_no) AS rn
  FROM ({PARSED_TRANSACTIONS_WITH_PATH_SQL}) AS p WHERE txnid IS NOT NULL) AS r
WHERE rn = 1
"""

TXN_STREAM_DAILY_SALES_SQL = f"""
SELECT sale_date, category, count(*) AS txn_count, sum(amt) AS total_amt
FROM (SELECT *, {MDY_SQL} AS sale_date, CAST(try_strptime(regexp_extract(path, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2), '%Y-%m-%d') AS DATE) AS arrived
      FROM (SELECT * FROM ({PARSED_TRANSACTIONS_WITH_PATH_SQL}) AS p WHERE txnid IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY txnid ORDER BY regexp_extract(path, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2), path, line_no) = 1) AS f) AS d
WHERE date_diff('day', sale_date, arrived) <= 7 GROUP BY sale_date, category
"""

TXN_STREAM_SPEND_BY_STATE_SQL = f"""
SELECT state, count(*) AS txn_count, sum(amt) AS total_amt
FROM ({TXN_STREAM_DEDUP_SQL}) AS d GROUP BY state
"""


TXN_PROFILE_SQL = profile_sql(PARSED_TRANSACTIONS_SQL, [
    ("txnid", "CAST({} AS VARCHAR)"), ("dt", "{}"), ("custid", "CAST({} AS VARCHAR)"),
    ("amt", "regexp_replace(CAST({} AS VARCHAR), '\\.0$', '')"), ("category", "{}"), ("product", "{}"), ("city", "{}"),
    ("state", "{}"), ("spendby", "{}")])

TXN_CORRECTIONS_SQL = f"""
SELECT txnid, count(DISTINCT d) AS drops, count(DISTINCT amt) AS amounts, min(d) AS first_drop,
       max(d) AS last_drop, arg_min(amt, (d, path, line_no)) AS first_amt,
       arg_max(amt, (d, path, line_no)) AS last_amt
FROM (SELECT *, CAST(try_strptime(regexp_extract(path, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2),
                                  '%Y-%m-%d') AS DATE) AS d
      FROM ({PARSED_TRANSACTIONS_WITH_PATH_SQL}) AS p WHERE txnid IS NOT NULL) AS x
GROUP BY txnid HAVING count(DISTINCT d) > 1 AND count(DISTINCT amt) > 1
"""

TXN_DROP_RECONCILIATION_SQL = f"""
SELECT d AS drop_date, count(DISTINCT path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE NOT ends_with(path, '.csv')) AS leftover_lines,
       count(*) FILTER (WHERE NOT ok) AS malformed_lines,
       count(*) FILTER (WHERE ok) AS parsed_lines,
       count(DISTINCT CASE WHEN ok THEN TRY_CAST(NULLIF(f[1], '') AS INTEGER) END) AS distinct_txnids
FROM (SELECT path, f, {_TXN_VALID} AS ok,
             CAST(try_strptime(regexp_extract(path, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2),
                               '%Y-%m-%d') AS DATE) AS d
      FROM (SELECT path, string_split(line, ',') AS f FROM txn_lines) AS s) AS x
GROUP BY d
"""

REGIONAL_SALES_REPORT_SQL = f"""
WITH s AS (SELECT CAST(3 - grouping(state) - grouping(city) - grouping(category) AS INTEGER) AS level, state, city, category, count(*) AS txn_count,
                  count(DISTINCT custid) AS customers, round(sum(amt), 2) AS total_amt
           FROM ({DEDUP_TXNS_SQL}) AS t GROUP BY ROLLUP (state, city, category))
SELECT a.*, a.txn_count / coalesce(b.txn_count, a.txn_count) AS share
FROM s AS a LEFT JOIN s AS b ON b.level = a.level - 1 AND (a.level < 2 OR b.state IS NOT DISTINCT FROM a.state)
                            AND (a.level < 3 OR b.city IS NOT DISTINCT FROM a.city)
WHERE a.txn_count > 0
"""
