"""Learned reports against simple guesses on held-out purchases, and jobs without reference SQL."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import initial_plan, lines_df
from etlforge.functions.dates import mdy_date
from etlforge.plans import customer_value, history, products, transactions, visits

CUTOFF = datetime.date(2024, 10, 1)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def purchases(spark, folder):
    txns = transactions.dedup_txns(spark, folder)
    return [tuple(r) for r in txns.select("custid", "category", "product", mdy_date(F.col("dt"))).collect() if r[3]]


def test_recommendations_hit_like_the_most_popular_products(spark, folder, purchases):
    past, later, owners = defaultdict(set), set(), Counter()
    for custid, _, product, day in purchases:
        if custid is not None and product is not None:
            if day < CUTOFF:
                past[custid].add(product)
            else:
                later.add((custid, product))
    owners.update(p for owned in past.values() for p in owned)
    popular = sorted(owners, key=lambda p: (-owners[p], p))
    guess = {(c, p) for c, owned in past.items() for p in [p for p in popular if p not in owned][:5]}
    found = defaultdict(list)
    for r in products.product_recommendations(spark, folder).orderBy("custid", "rank").collect():
        assert r["rank"] == len(found[r.custid]) + 1 and r.product in owners and r.product not in past[r.custid]
        found[r.custid].append((r.product, r.score))
    for custid, owned in past.items():
        rows = found[custid]
        assert len({p for p, _ in rows}) == len(rows) == min(5, len(owners) - len(owned))
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))
    hits = sum((c, p) in later for c, rows in found.items() for p, _ in rows)
    assert len(guess & later) >= 200 and hits >= 0.8 * len(guess & later)


def test_repurchase_scores_rank_and_fit(spark, folder, purchases):
    counts = Counter(c for c, _, _, day in purchases if c is not None and day < CUTOFF)
    buyers = {c for c, _, _, day in purchases if CUTOFF <= day < CUTOFF + datetime.timedelta(90)}
    rows = customer_value.customer_repurchase_scores(spark, folder).collect()
    assert {r.custid: r.txn_count for r in rows} == counts and len(rows) == len(counts)

    def chance(value):
        """That a buyer has more than another customer, equal ones counting half."""
        yes, no = Counter(), Counter()
        for r in rows:
            (yes if r.custid in buyers else no)[value(r)] += 1
        return sum(a * b * ((x > y) + (x == y) / 2) for x, a in yes.items() for y, b in no.items()) / sum(yes.values()) / sum(no.values())

    assert chance(lambda r: r.score) >= chance(lambda r: r.txn_count) - 0.01
    rows.sort(key=lambda r: (r.score, r.custid))
    for n in range(5):
        fifth = rows[n * len(rows) // 5:(n + 1) * len(rows) // 5]
        assert abs(sum(r.score for r in fifth) - sum(r.custid in buyers for r in fifth)) <= 0.1 * len(fifth)


def test_repurchase_scores_without_history(spark):
    new = spark.createDataFrame([(1, datetime.date(2024, 9, 30))], "custid int, date date")
    assert [tuple(r) for r in customer_value.repurchase_scores(new, CUTOFF, 90).collect()] == [(1, 1, 0.5)]
    assert customer_value.repurchase_scores(new.limit(0), CUTOFF, 90).count() == 0


def test_demand_forecast_errs_no_more_than_the_last_weeks_mean(spark, data_root):
    folder = f"{data_root}/sf0.1"
    txns = transactions.dedup_txns(spark, folder).select("category", "product", F.datediff(mdy_date(F.col("dt")), F.lit(CUTOFF)).alias("day"))
    counts = Counter(map(tuple, txns.where("day BETWEEN -364 AND 55").collect()))
    actual, past, sold = Counter(), Counter(), set()
    for (category, product, day), n in counts.items():
        if day >= 0:
            actual[category, product, day // 7] += n
        else:
            sold.add((category, product))
            past[category, product] += n * (day >= -56)
    rows = products.product_demand_forecast(spark, folder).collect()
    found = {(r.category, r.product, (r.week_start - CUTOFF).days / 7): r.units for r in rows}
    assert len(found) == len(rows) and found.keys() == {(*p, w) for p in sold for w in range(8)} and min(found.values()) >= 0
    error = sum(abs(units - actual[key]) for key, units in found.items())
    assert sum(actual.values()) >= 5000 and error <= 1.1 * sum(abs(past[key[:2]] / 8 - actual[key]) for key in found)


def test_archive_files_are_few_and_bounded(spark, folder, scratch):
    lines = transactions.parsed_transactions(spark, folder).count()
    first, again = ([(r.drop_month, r.row_count, round(r.total_amt, 2), r.file_count) for r in history.txn_monthly_archive(
        spark, folder, rows_per_file=300, out_dir=scratch).orderBy("drop_month").collect()] for _ in range(2))
    assert first == again and sum(r[1] for r in first) == lines
    for _, rows, _, files in first:
        assert 1 <= files <= 2 * -(-rows // 300)
    files = spark.read.parquet(scratch).groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] <= 300 and files.count() == sum(r[3] for r in first)


def test_funnel_counts_steps_in_order_over_all_visits(spark):
    rows = [(1, "a", 0, "2024-01-31T23:00:00Z", ["cart", "product"]), (1, "a", 1, "2024-02-01T00:00:00Z", [None, "cart"]),
            (2, "b", 0, "2024-01-01T00:00:00Z", None), (2, "b", 1, "2024-03-01T00:00:00Z", ["product", "cart", "home", "checkout"]),
            (3, "c", 0, "2024-02-01T00:00:00Z", ["checkout", "cart"]), (None, "c", 1, "2024-02-01T00:00:00Z", ["product"]), (4, "c", 2, "soon", ["product"])]
    got = visits.purchase_funnel(spark.createDataFrame(rows, "id long, path string, place int, ts string, pagevisit array<string>"))
    january, february = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
    assert [tuple(r) for r in got.orderBy("first_month", "step").collect()] == [
        (january, 1, "product", 2, 1.0), (january, 2, "cart", 2, 1.0), (january, 3, "checkout", 1, 0.5),
        (february, 1, "product", 0, 0.0), (february, 2, "cart", 0, 0.0), (february, 3, "checkout", 0, 0.0)]


def test_customer_scores_read_the_transactions_once(spark, scratch):
    lines = ["1,01-05-2024,1,5,a,p,c,s,cash", "1,01-05-2024,1,7,a,p,c,s,cash",  # a repeated id: the higher amount counts
             "2,01-01-2024,2,,a,p,c,s,cash", "3,2024,3,7,a,p,c,s,cash", "3,2024,3,7,a,p,c,s,cash", "4,01-05-2024,,9,a,p,c,s,cash",
             ",01-04-2024,4,1,a,p,c,s,cash", "5,01-02-2024,4,1,a,p,c,s,cash"]
    lines_df(spark, lines).write.parquet(f"{scratch}/txn_lines.parquet")
    scores = customer_value.customer_rfm_scores(spark, scratch)
    assert "FileScan" not in initial_plan(scores)
    assert sorted(map(tuple, scores.collect())) == [(1, 0, 1, 7.0, 4, 1, 3), (2, 4, 1, None, 2, 1, 1), (3, None, 1, 7.0, 1, 1, 3), (4, 1, 2, 2.0, 3, 4, 2)]
    lines_df(spark, []).write.parquet(f"{scratch}/none/txn_lines.parquet")
    assert customer_value.customer_rfm_scores(spark, f"{scratch}/none").collect() == []
