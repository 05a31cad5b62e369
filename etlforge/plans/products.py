"""Products: what sells together, what to recommend and what will sell next."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.functions.dates import mdy_date
from etlforge.operators.baskets import item_pairs, recommend
from etlforge.plans.customer_value import CUTOFF
from etlforge.plans.transactions import DEDUP_TXNS_SQL, dedup_txns

# Lengths in weeks of the past that the forecast chooses from.
SPANS = (4, 8, 13, 26, 52)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products with common customers, and how much more of them there
    are than if customers chose each product by chance (lift)."""
    owned = dedup_txns(spark, data_dir).select("custid", "product").dropna().distinct()
    owners = owned.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = item_pairs(owned, "custid", "product").join(owners.select(F.col("product").alias("item_a"), F.col("n").alias("a")), "item_a").join(
        owners.select(F.col("product").alias("item_b"), F.col("n").alias("b")), "item_b")
    customers = owned.agg(F.count_distinct("custid")).scalar()
    lift = F.col("both").cast("double") * customers / (F.col("a").cast("double") * F.col("b"))
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("a").alias("customers_a"),
                        F.col("b").alias("customers_b"), F.col("both").alias("customers_both"), lift.alias("lift"))


def product_recommendations(spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF, k: int = 5) -> DataFrame:
    """Five products for each customer that they haven't bought, learned from all purchases before ``cutoff``."""
    bought = dedup_txns(spark, data_dir).where(mdy_date(F.col("dt")) < cutoff).select("custid", "product").dropna().distinct()
    return recommend(bought, "custid", "product", k)


def demand_forecast(sales: DataFrame, keys: list[str], cutoff: datetime.date, weeks: int = 8, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Expected weekly sales of each item: ``keys``, ``week_start`` and ``units``.

    ``sales`` has one row per sale with its ``date``. An item's forecast is its weekly
    mean over the last so many weeks. How many suits these goods best is learned: the
    span that would have forecast the last ``weeks`` weeks before ``cutoff`` with the
    least absolute error over all items. Items sold in the last 364 days get rows.
    """
    ago = F.floor((F.datediff(F.lit(cutoff), "date") - 1) / 7)  # 0 for the week before the cutoff
    by_week = (sales.where((F.col("date") < cutoff) & (F.col("date") >= cutoff - datetime.timedelta(7 * (52 + weeks))))
                    .groupBy(*keys, ago.alias("ago")).agg(F.count(F.lit(1)).alias("n")))

    def mean(first: int, span: int):
        return F.sum(F.when(F.col("ago").between(first, first + span - 1), F.col("n")).otherwise(0)) / span

    actual = [F.sum(F.when(F.col("ago") == w, F.col("n")).otherwise(0)).alias(f"week_{w}") for w in range(weeks)]
    items = by_week.groupBy(*keys).agg(*[mean(weeks, s).alias(f"past_{s}") for s in spans], *[mean(0, s).alias(f"now_{s}") for s in spans],
                                       F.max(F.col("ago") < 52).alias("recent"), *actual)
    errors = items.agg(*[F.sum(sum((F.abs(F.col(f"week_{w}") - F.col(f"past_{s}")) for w in range(weeks)), F.lit(0.0))).alias(str(s)) for s in spans]).first()
    best = min(spans, key=lambda s: (errors[str(s)] or 0, s))
    starts = F.sequence(F.lit(cutoff), F.lit(cutoff + datetime.timedelta(7 * (weeks - 1))), F.expr("INTERVAL 7 DAYS"))
    return items.where("recent").select(*keys, F.explode(starts).alias("week_start"), F.col(f"now_{best}").alias("units"))


def product_demand_forecast(spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF, weeks: int = 8) -> DataFrame:
    """How often each product will sell in each of the next weeks."""
    sales = dedup_txns(spark, data_dir).select("category", "product", mdy_date(F.col("dt")).alias("date")).where("date IS NOT NULL")
    return demand_forecast(sales, ["category", "product"], cutoff, weeks)


# -- reference SQL (DuckDB) ------------------------------------------------

PRODUCT_AFFINITY_SQL = f"""
WITH owned AS (SELECT DISTINCT custid, product FROM ({DEDUP_TXNS_SQL}) AS t WHERE custid IS NOT NULL AND product IS NOT NULL),
     n AS (SELECT product, count(*) AS customers FROM owned GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, na.customers AS customers_a, nb.customers AS customers_b, count(*) AS customers_both,
       count(*) * any_value(total) / (na.customers * nb.customers) AS lift
FROM (SELECT count(DISTINCT custid) AS total FROM owned) AS c, owned AS a JOIN owned AS b ON a.custid = b.custid AND a.product < b.product
JOIN n AS na ON na.product = a.product JOIN n AS nb ON nb.product = b.product GROUP BY a.product, b.product, na.customers, nb.customers
"""
