"""What customers are worth: statements, scores, retention and win-back chances."""

from __future__ import annotations

import datetime

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.functions.dates import mdy_date
from etlforge.operators.running import count_before, running_by_key
from etlforge.plans.customers import DEDUP_BY_AGE_SQL, dedup_customers_by_age
from etlforge.plans.returns import LATEST_RETURNS_SQL, latest_returns, returned_sales
from etlforge.plans.transactions import CUSTOMER_SPEND_TOTALS_SQL, DEDUP_TXNS_SQL, MDY_SQL, customer_spend_totals, dedup_txns
from etlforge.session import ensure_checkpoint_dir

CUTOFF = datetime.date(2024, 10, 1)


def customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's transactions in date order with a running total."""
    rows = dedup_txns(spark, data_dir).where("custid IS NOT NULL").select(
        "custid", "txnid", mdy_date(F.col("dt")).alias("txn_date"), "amt")
    order = [F.asc_nulls_first("txn_date"), F.asc_nulls_first("txnid")]
    done = running_by_key(rows, ["custid"], order, "txn_no", {"total": "amt"}, {"before": "txn_date"})
    return done.select("custid", "txn_no", "txnid", "txn_date", "amt", F.round(F.col("total").cast("double"), 2).alias("running_amt"),
                       F.datediff("txn_date", "before").alias("days_since_prev"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer
    bought, by the share of all customers who do strictly worse."""
    ensure_checkpoint_dir(spark)
    # Every score compares a customer with all others, so the totals are kept instead of being worked out for each.
    totals = customer_spend_totals(spark, data_dir).checkpoint()
    latest = totals.agg(F.max("last_date")).scalar()
    scored = totals.select("custid", F.datediff(latest, "last_date").alias("recency_days"), "txn_count", "total_amt",
                           F.round("total_amt", 2).alias("_spent"))
    customers = totals.agg(F.count(F.lit(1))).scalar()
    scores = {"r_score": ("recency_days", F.desc_nulls_first), "f_score": ("txn_count", F.asc_nulls_first), "m_score": ("_spent", F.asc_nulls_first)}
    for name, (value, worst_first) in scores.items():
        scored = count_before(scored, value, worst_first(value), name)
        scored = scored.withColumn(name, (F.floor(5 * F.col(name) / customers) + 1).cast("int"))
    return scored.drop("_spent")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For customers by month of their first purchase, the share that bought in each later month."""
    month = F.trunc(mdy_date(F.col("dt")), "month")
    active = dedup_txns(spark, data_dir).select("custid", month.alias("month")).dropna().distinct()
    # One row for each customer and month, so a customer's window is short.
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("custid")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_customers"), "active_customers",
                         (F.col("active_customers") / size).alias("retention"))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who each customer is, what they bought and what they sent back."""
    known = dedup_customers_by_age(spark, data_dir).where("id IS NOT NULL")
    sales = returned_sales(dedup_txns(spark, data_dir).where("custid IS NOT NULL"), latest_returns(spark, data_dir))
    by_category = sales.withColumn("_date", mdy_date(F.col("dt"))).groupBy("custid", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"), F.max("_date").alias("last"), F.count("returns").alias("back"),
        F.sum("refund_amt").alias("refund"))
    first = Window.partitionBy("custid").orderBy(F.col("category").isNull(), F.desc("n"), "category")
    bought = by_category.withColumn("nth", F.row_number().over(first)).groupBy("custid").agg(
        F.sum("n").alias("txn_count"), F.round(F.sum("amt"), 2).alias("total_amt"), F.max("last").alias("last_date"),
        F.max(F.when(F.col("nth") == 1, F.col("category"))).alias("top_category"), F.sum("back").alias("returned_txns"),
        F.round(F.sum("refund"), 2).alias("refund_amt"))
    return known.join(bought, F.col("id") == F.col("custid"), "full").select(
        F.coalesce("id", "custid").alias("id"), *[c for c in known.columns if c != "id"], F.coalesce("txn_count", F.lit(0)).alias("txn_count"),
        "total_amt", "last_date", "top_category", F.coalesce("returned_txns", F.lit(0)).alias("returned_txns"), "refund_amt")


def repurchase_scores(purchases: DataFrame, cutoff: datetime.date, days: int) -> DataFrame:
    """The chance that a customer buys within ``days`` from ``cutoff``: custid,
    ``txn_count`` (purchases before) and ``score``.

    ``purchases`` has ``custid`` and ``date``. The same question is asked of the past: of
    the customers with so many purchases before an earlier cutoff, how many bought in the
    ``days`` after it? An isotonic fit makes the answer grow with the number of purchases.
    As the history was shorter then, today's numbers are scaled to its length. Without any
    earlier customers the score is 0.5.
    """
    past = purchases.where(F.col("date") < cutoff)
    earlier = F.lit(cutoff - datetime.timedelta(days))
    then = past.groupBy("custid").agg(F.count(F.when(F.col("date") < earlier, 1)).alias("n"), F.max(F.col("date") >= earlier).alias("again"))
    answers = then.where("n > 0").groupBy(F.col("n").cast("double").alias("n")).agg(
        F.avg(F.col("again").cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("weight"))
    counts = past.groupBy("custid").agg(F.count(F.lit(1)).alias("txn_count"))
    if answers.isEmpty():
        return counts.withColumn("score", F.lit(0.5))
    model = IsotonicRegression(featuresCol="n", labelCol="share", weightCol="weight", predictionCol="score").fit(answers)
    length = past.agg(F.datediff(earlier, F.min("date")) / F.datediff(F.lit(cutoff), F.min("date"))).scalar()
    scaled = counts.withColumn("n", F.greatest(F.lit(1.0), F.col("txn_count") * length))
    return model.transform(scaled).select("custid", "txn_count", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def customer_repurchase_scores(spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF, days: int = 90) -> DataFrame:
    """How likely each customer is to buy again soon, learned from past purchases."""
    purchases = dedup_txns(spark, data_dir).select("custid", mdy_date(F.col("dt")).alias("date")).dropna()
    return repurchase_scores(purchases, cutoff, days)


# -- reference SQL (DuckDB) ------------------------------------------------

_DATED_SQL = f"SELECT *, {MDY_SQL} AS day FROM ({DEDUP_TXNS_SQL}) AS t WHERE custid IS NOT NULL"

CUSTOMER_STATEMENT_SQL = f"""
SELECT custid, row_number() OVER w AS txn_no, txnid, day AS txn_date, amt, round(coalesce(sum(amt) OVER w, 0), 2) AS running_amt,
       CAST(date_diff('day', lag(day) OVER w, day) AS INTEGER) AS days_since_prev
FROM ({_DATED_SQL}) AS d
WINDOW w AS (PARTITION BY custid ORDER BY day NULLS FIRST, txnid NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUSTOMER_RFM_SCORES_SQL = f"""
SELECT custid, recency_days, txn_count, total_amt,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY txn_count) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY round(total_amt, 2) NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM (SELECT *, CAST(date_diff('day', last_date, max(last_date) OVER ()) AS INTEGER) AS recency_days
      FROM ({CUSTOMER_SPEND_TOTALS_SQL}) AS s) AS r
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT custid, CAST(date_trunc('month', day) AS DATE) AS month FROM ({_DATED_SQL}) AS d WHERE day IS NOT NULL),
     cohort AS (SELECT custid, min(month) AS cohort_month FROM active GROUP BY custid),
     size AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohort GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_customers,
       count(*) AS active_customers, count(*) / cohort_customers AS retention
FROM active JOIN cohort USING (custid) JOIN size USING (cohort_month) GROUP BY cohort_month, months_since, cohort_customers
"""

CUSTOMER_OVERVIEW_SQL = f"""
WITH back AS (SELECT txnid AS r, sum(refund) AS refund FROM ({LATEST_RETURNS_SQL}) AS l WHERE txnid IS NOT NULL GROUP BY txnid),
     sale AS (SELECT d.*, r, refund FROM ({_DATED_SQL}) AS d LEFT JOIN back ON r = txnid),
     top AS (SELECT custid, category FROM sale WHERE category IS NOT NULL GROUP BY custid, category
             QUALIFY row_number() OVER (PARTITION BY custid ORDER BY count(*) DESC, category) = 1),
     sums AS (SELECT custid, count(*) AS txn_count, round(sum(amt), 2) AS total_amt, max(day) AS last_date, count(r) AS returned_txns,
                     round(sum(refund), 2) AS refund_amt FROM sale GROUP BY custid)
SELECT coalesce(c.id, s.custid) AS id, custfname, custlname, custage, custprofession, coalesce(txn_count, 0) AS txn_count, total_amt,
       last_date, top.category AS top_category, coalesce(returned_txns, 0) AS returned_txns, refund_amt
FROM (SELECT * FROM ({DEDUP_BY_AGE_SQL}) AS a WHERE id IS NOT NULL) AS c FULL JOIN sums AS s ON c.id = s.custid
LEFT JOIN top ON top.custid = s.custid
"""
