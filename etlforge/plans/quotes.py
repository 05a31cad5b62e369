"""Stock quotes: '~'-separated text ``exn~stock~price`` without header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.functions.dates import date_from_path
from etlforge.operators.stats import describe_column
from etlforge.plans.inputs import landing_table
from etlforge.schemas import QUOTE_SCHEMA
from etlforge.sources.delimited import infer_delimited, parse_delimited

SEP = "~"


def quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_delimited(landing_table(spark, data_dir, "quote_lines"), QUOTE_SCHEMA, SEP)


def quote_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of exn, stock and price, price moments and range, and the
    text range of exn and stock, in one aggregate."""
    q = quote_rows(spark, data_dir)
    price = F.col("price")
    return q.agg(
        F.count("exn").alias("exn_count"), F.count("stock").alias("stock_count"),
        F.count(price).alias("price_count"), F.avg(price).alias("price_mean"),
        F.stddev_samp(price).alias("price_stddev"), F.min(price).alias("price_min"),
        F.max(price).alias("price_max"), F.min("exn").alias("exn_min"),
        F.max("exn").alias("exn_max"), F.min("stock").alias("stock_min"),
        F.max("stock").alias("stock_max"))


def quote_price_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_column(quote_rows(spark, data_dir), "price", group_by=["exn"])


def quotes_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote lines with column types inferred from the data (``_c0..``)."""
    return infer_delimited(landing_table(spark, data_dir, "quote_lines"), SEP)


def quote_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote day (the date folder of the landing path) and exchange code
    as written: quotes, quotes with a price, and the lowest, highest and
    mean price, to follow prices over time."""
    q = parse_delimited(landing_table(spark, data_dir, "quote_lines"), QUOTE_SCHEMA, SEP,
                        keep=("path",))
    return q.groupBy(date_from_path(F.col("path")).alias("quote_date"), "exn").agg(
        F.count(F.lit(1)).alias("quotes"), F.count("price").alias("priced"),
        F.min("price").alias("price_min"), F.max("price").alias("price_max"),
        F.avg("price").alias("price_mean"))


def daily_bars(quotes: DataFrame, mean_over: int = 20) -> DataFrame:
    """Per exchange (in upper case), stock and day with a price: first, highest, lowest
    and last price, the last day's close, the change on it and the mean close of the
    latest ``mean_over`` bars. Days without a price are skipped."""
    line = F.struct("path", "line_no")
    bars = (quotes.where("price IS NOT NULL").groupBy(F.upper("exn").alias("exn"), "stock", date_from_path(F.col("path")).alias("day"))
                  .agg(F.min_by("price", line).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                       F.max_by("price", line).alias("close"), F.count(F.lit(1)).alias("quotes")))
    # One bar for each day, so a stock's window is short however many quotes it has.
    by_day = Window.partitionBy("exn", "stock").orderBy("day")
    before = F.lag("close").over(by_day)
    close, before_wide = F.col("close").cast("double"), before.cast("double")
    return bars.select("*", before.alias("prev_close"), (close / F.nullif(before_wide, F.lit(0.0)) - 1).alias("change"),
                       F.avg("close").over(by_day.rowsBetween(1 - mean_over, 0)).alias("avg_close"))


def stock_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price bars per stock with change and moving average."""
    return daily_bars(parse_delimited(landing_table(spark, data_dir, "quote_lines"), QUOTE_SCHEMA, SEP, keep=("path", "line_no")))


# -- reference SQL (DuckDB) ------------------------------------------------

QUOTE_ROWS_SQL = """
SELECT NULLIF(f[1], '') AS exn, NULLIF(f[2], '') AS stock, TRY_CAST(NULLIF(f[3], '') AS FLOAT) AS price
FROM (SELECT string_split(line, '~') AS f FROM quote_lines) AS s
WHERE len(f) = 3
  AND (f[3] = '' OR regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
"""

QUOTE_LOAD_PROFILE_SQL = f"""
SELECT count(exn) AS exn_count, count(stock) AS stock_count, count(price) AS price_count,
       avg(price) AS price_mean, stddev_samp(price) AS price_stddev, min(price) AS price_min,
       max(price) AS price_max, min(exn) AS exn_min, max(exn) AS exn_max,
       min(stock) AS stock_min, max(stock) AS stock_max
FROM ({QUOTE_ROWS_SQL}) AS q
"""

QUOTE_PRICE_BY_EXCHANGE_SQL = f"""
SELECT exn, count(price) AS price_count, avg(price) AS price_mean,
       stddev_samp(price) AS price_stddev, min(price) AS price_min, max(price) AS price_max
FROM ({QUOTE_ROWS_SQL}) AS q GROUP BY exn
"""

QUOTE_DAILY_PRICES_SQL = f"""
SELECT CAST(try_strptime(regexp_extract(path, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2),
                         '%Y-%m-%d') AS DATE) AS quote_date,
       exn, count(*) AS quotes, count(price) AS priced, min(price) AS price_min,
       max(price) AS price_max, avg(price) AS price_mean
FROM (SELECT path, NULLIF(f[1], '') AS exn, TRY_CAST(NULLIF(f[3], '') AS FLOAT) AS price
      FROM (SELECT path, string_split(line, '~') AS f FROM quote_lines) AS s
      WHERE len(f) = 3
        AND (f[3] = '' OR regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
     ) AS q
GROUP BY 1, 2
"""

STOCK_DAILY_BARS_SQL = """
WITH q AS (SELECT path, line_no, upper(NULLIF(f[1], '')) AS exn, NULLIF(f[2], '') AS stock, TRY_CAST(NULLIF(f[3], '') AS FLOAT) AS price,
                  CAST(try_strptime(regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), '%Y-%m-%d') AS DATE) AS day
           FROM (SELECT path, line_no, string_split(line, '~') AS f FROM quote_lines) AS s
           WHERE len(f) = 3 AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')),
     bars AS (SELECT exn, stock, day, arg_min(price, (path, line_no)) AS open, max(price) AS high, min(price) AS low,
                     arg_max(price, (path, line_no)) AS close, count(*) AS quotes FROM q GROUP BY ALL)
SELECT *, lag(close) OVER w AS prev_close, CAST(close AS DOUBLE) / NULLIF(CAST(lag(close) OVER w AS DOUBLE), 0) - 1 AS change,
       avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS avg_close
FROM bars WINDOW w AS (PARTITION BY exn, stock ORDER BY day)
"""
