"""Merged tables and streams: rerunnable, resumable and order independent."""

import glob
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helpers import initial_plan, same_rows
from etlforge.operators import upsert
from etlforge.operators.upsert import read_batches
from etlforge.plans import etl_jobs, merges
from etlforge.plans.transactions import customer_txn_join, dedup_by_date_amount, parse_transactions
from etlforge.schemas import VISIT_SCHEMA_V2
from etlforge.session import output_root
from etlforge.sinks import write_csv, write_single_file
from etlforge.sources.json_docs import invalid_documents, json_records
from etlforge.streaming import jobs, refunds
from etlforge.streaming import transactions as txs
from etlforge.streaming import visits as vs

upsert_write = upsert.write_batch

# Made-up transaction drops: a correction of txn 1 in a later drop, an exact
# repeat, a leftover .tmp copy, a null txnid and a malformed line.
DROPS = {
    "landing/txns/2024-01-01/t-00.csv": ["1,01-01-2024,10,5.0,C,P,X,S1,cash",
                                         "2,01-01-2024,11,6.0,C,P,X,S2,cash",
                                         "2,01-01-2024,11,6.0,C,P,X,S2,cash"],
    "landing/txns/2024-01-01/t-00.csv.tmp": ["2,01-01-2024,11,6.0,C,P,X,S2,cash"],
    "landing/txns/2024-01-02/t-00.csv": ["1,01-01-2024,10,7.5,C,P,X,S1,cash",
                                         ",01-02-2024,12,1.0,C,P,X,S3,cash",
                                         "3,12-31-2023,,2.0,C,P,X,,cash"],
    "landing/txns/2024-01-03/t-00.csv": ["4,01-03-2024,13,$1,C,P,X,S1,cash",
                                         "5,01-03-2024,13,9.0,C,P,X,S1,cash"],
}


def drop_lines(spark, paths=None):
    rows = [(p, i + 1, line) for p, ls in DROPS.items() if paths is None or p in paths
            for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def expected_upsert(spark):
    return dedup_by_date_amount(parse_transactions(drop_lines(spark))).where("txnid IS NOT NULL")


def applied_files(spark, root):
    return [tuple(r) for r in spark.read.parquet(root + "/files").orderBy("batch", "path").select("batch", "path").collect()]


def test_upsert_resume_and_reapply(spark, scratch, monkeypatch):
    root, lines, files = scratch + "/by_id", drop_lines(spark), sorted(DROPS)
    merges.merge_transaction_drops(spark, drop_lines(spark, files[:1]), root)
    # The next run is cut off after its rows are written, before its files are noted.
    with monkeypatch.context() as cut:
        cut.setattr(upsert, "write_batch", lambda df, path, *rest: None if path.endswith("/files") else upsert_write(df, path, *rest))
        merges.merge_transaction_drops(spark, lines, root)
    assert applied_files(spark, root) == [(0, files[0])]
    table = merges.merge_transaction_drops(spark, lines, root)
    assert applied_files(spark, root) == [(0, files[0])] + [(1, f) for f in files[1:]]
    first = table.read().collect()
    assert same_rows(first, expected_upsert(spark).collect())
    assert {r.txnid: r.amt for r in first}[1] == 7.5
    merges.merge_transaction_drops(spark, lines, root)
    assert len(applied_files(spark, root)) == len(files) and same_rows(table.read().collect(), first)


def test_upsert_does_not_depend_on_grouping(spark, scratch):
    one = merges.merge_transaction_drops(spark, drop_lines(spark), scratch + "/a")
    for path in sorted(DROPS, reverse=True):
        table = merges.merge_transaction_drops(spark, drop_lines(spark, [path]), scratch + "/b")
    assert len({b for b, _ in applied_files(spark, table.root)}) == len(DROPS)
    assert same_rows(one.read().collect(), table.read().collect())


def _land(spark, landing, paths):
    drop_lines(spark, paths).coalesce(1).write.mode("append").parquet(landing)


def test_stream_restart_without_loss_or_repeat(spark, scratch):
    landing, root = scratch + "/landing", scratch + "/state"
    paths = list(DROPS)
    _land(spark, landing, paths[:2])
    txs.run_transaction_stream(spark, landing, root)
    first = {r.txnid: r.amt for r in txs.deduplicated(spark, root).collect()}
    assert first == {1: 5.0, 2: 6.0}
    _land(spark, landing, paths[2:])
    txs.run_transaction_stream(spark, landing, root)
    txs.run_transaction_stream(spark, landing, root)
    got = {r.txnid: r.amt for r in txs.deduplicated(spark, root).collect()}
    # The first arrival wins: the later correction of txn 1 is ignored.
    assert got == {1: 5.0, 2: 6.0, 3: 2.0, 5: 9.0}
    totals = {r.state: (r.txn_count, r.total_amt) for r in txs.spend_by_state(spark, root).collect()}
    assert totals == {"S1": (2, 14.0), "S2": (1, 6.0), None: (1, 2.0)}


def year_of_drops(spark, data):
    # Made-up transactions, one in each of 230 daily drops.
    spark.range(230).selectExpr("date_add(date'2024-01-01', int(id)) AS d", "id").selectExpr(
        "concat('landing/txns/', d, '/t.csv') AS path", "1L AS line_no",
        "concat(id, ',', date_format(d, 'MM-dd-yyyy'), ',1,2,C,P,X,S,cash') AS line").write.parquet(data + "/txn_lines.parquet")


def test_stream_takes_in_a_backlog_as_one_batch(spark, scratch):
    year_of_drops(spark, scratch)
    assert [tuple(r) for r in jobs.txn_stream_spend_by_state(spark, scratch).collect()] == [("S", 230, 460.0)]
    root = f"{output_root(spark)}/streams/transactions/{merges.source_tag(scratch)}/state"
    assert read_batches(spark, root + "/spend_by_state", StructType()).select("batch").distinct().count() == 1
    assert jobs.txn_stream_daily_sales(spark, scratch).agg(F.sum("txn_count")).first()[0] == 230
    assert read_batches(spark, root + "/daily_sales", StructType()).select("batch").distinct().count() == 1


def test_visit_stream_counts_pages_once(spark, scratch):
    landing, root = scratch + "/docs", scratch + "/state"
    # Made-up visitor documents; the second one is truncated.
    docs = [("a.json", '[{"id": 1, "name": "A", "ts": "2024-01-01T00:00:00Z", '
                       '"pagevisit": ["home", "cart", "home"]}]'),
            ("b.json", '[{"id": 2, "name": "B", "ts": "2024-01-01'),
            ("c.json", '[{"id": 3, "name": "C", "ts": "2024-08-01T00:00:00Z", "pagevisit": [], '
                       '"device": {"os": "ios", "browser": null}}]')]
    spark.createDataFrame(docs[:2], "path string, doc string").write.mode("append").parquet(landing)
    vs.run_visit_stream(spark, landing, root)
    spark.createDataFrame(docs[2:], "path string, doc string").write.mode("append").parquet(landing)
    vs.run_visit_stream(spark, landing, root)
    vs.run_visit_stream(spark, landing, root)
    got = {r.page: r.visits for r in vs.visit_page_counts(spark, root).collect()}
    assert got == {"home": 2, "cart": 1}
    assert [tuple(r) for r in spark.read.parquet(root + "/invalid_documents").collect()] == [docs[1]]


def test_single_file_export(spark, scratch):
    df = spark.range(1000).select(F.col("id"), F.lit(None).cast("string").alias("n")).repartition(7)
    write_single_file(df, scratch + "/out", sep="|")
    files = glob.glob(scratch + "/out/part-*")
    assert len(files) == 1
    with open(files[0]) as f:
        assert sum(1 for _ in f) == 1000


def test_modular_etl_writes_and_replaces_outputs(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out = scratch + "/etl"
    for _ in range(2):
        etl_jobs.customer_etl_modular(spark, data_dir, out_dir=out)
    for name in ["sample", "customer_txns", "customers_by_profession", "masked_customers"]:
        assert os.path.exists(f"{out}/{name}/_SUCCESS"), name
    joined = spark.read.json(out + "/customer_txns")
    assert joined.count() == customer_txn_join(spark, data_dir).count()
    sample = spark.read.csv(out + "/sample")
    assert len(sample.columns) == 12
    masked = spark.read.csv(out + "/masked_customers").collect()
    assert all(r[1] is None or len(r[1]) == 32 for r in masked)


def test_batches_tell_what_they_changed(spark, scratch):
    schema = StructType.fromDDL("k int, v int")
    table = upsert.BestRows(spark, scratch + "/kt", schema, "k", [F.desc("v")])

    def add(batch, *rows):
        return sorted(map(tuple, table.add(spark.createDataFrame(rows, schema), batch).collect()))

    assert add(0, (1, 1), (2, 1), (100_000, 1), (None, 9)) == [(1, 1, 1), (2, 1, 1), (100_000, 1, 1)]
    changes = [(2, 1, -1), (2, 5, 1), (-7, 0, 1)]
    assert add(1, (2, 5), (2, 4), (1, 1), (-7, 0)) == sorted(changes) == add(1, (2, 5), (2, 4), (1, 1), (-7, 0))
    assert add(2) == [] and sorted(map(tuple, table.read().collect())) == [(-7, 0), (1, 1), (2, 5), (100_000, 1)]


def test_best_rows_are_sorted_once(spark, scratch):
    table = upsert.BestRows(spark, scratch + "/kt", StructType.fromDDL("k int, v int"), "k", [F.desc("v")])
    table.add(spark.createDataFrame([(1, 1), (1, 2), (70_000, 3)], table.schema), 0)
    best = table.read()
    assert sorted(map(tuple, best.collect())) == [(1, 2), (70_000, 3)]
    assert initial_plan(table.read()).count("Sort [") == 1


def test_stream_first_arrival_is_decided_by_the_data(spark, scratch):
    landing, root = scratch + "/landing", scratch + "/state"
    paths = list(DROPS)
    # The 2024-01-02 drop lands before the 2024-01-01 drop.
    _land(spark, landing, [paths[2]])
    txs.run_transaction_stream(spark, landing, root)
    assert {r.txnid: r.amt for r in txs.deduplicated(spark, root).collect()}[1] == 7.5
    _land(spark, landing, paths[:2])
    txs.run_transaction_stream(spark, landing, root)
    got = {r.txnid: r.amt for r in txs.deduplicated(spark, root).collect()}
    assert got == {1: 5.0, 2: 6.0, 3: 2.0}
    totals = {r.state: (r.txn_count, r.total_amt) for r in txs.spend_by_state(spark, root).collect()}
    assert totals == {"S1": (1, 5.0), "S2": (1, 6.0), None: (1, 2.0)}


def test_inline_etl_writes_table_and_report(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    report = etl_jobs.customer_etl_inline(spark, data_dir, out_dir=scratch + "/inline").collect()
    table = spark.table("enriched_customers_inline")
    assert table.count() == spark.read.parquet(scratch + "/inline/enriched_customers").count()
    assert {r.agegroup for r in table.collect()} <= {"Adult", "Child"}
    written = spark.read.json(scratch + "/inline/report").collect()
    assert len(written) == len(report) and all(r.agegroup == "Adult" for r in report)


def test_daily_sales_and_rows_set_aside_make_up_all_rows(spark, scratch):
    landing, root = scratch + "/landing", scratch + "/state"
    # Made-up drops: txn 1 first seems in time, then an earlier file shows it undated; txn 2 comes 8 days late.
    drops = [("landing/txns/2024-01-09/a.csv", 1, "1,01-05-2024,1,5,C,P,X,S,cash"), ("landing/txns/2024-01-09/a.csv", 2, "2,01-01-2024,1,6,C,P,X,S,cash"),
             ("landing/txns/2024-01-09/a.csv", 3, "3,01-02-2024,1,,C,P,X,S,cash"), ("landing/txns/2024-01-02/b.csv", 1, "1,,1,5,C,P,X,S,cash"),
             ("landing/txns/2024-01-02/b.csv", 2, "4,01-20-2024,1,7,C,P,X,S,cash")]
    for part in (drops[:3], drops[3:]):
        spark.createDataFrame(part, "path string, line_no bigint, line string").coalesce(1).write.mode("append").parquet(landing)
        txs.run_transaction_stream(spark, landing, root)
    sales = sorted((str(r.sale_date), r.category, r.txn_count, r.total_amt) for r in txs.daily_sales(spark, root).collect())
    assert sales == [("2024-01-02", "C", 1, None), ("2024-01-20", "C", 1, 7.0)]
    assert sorted(r.txnid for r in txs.set_aside(spark, root).collect()) == [1, 2]
    assert txs.deduplicated(spark, root).count() == 4


def test_refunds_meet_sales_in_any_order(spark, scratch):
    # Made-up feeds: a return before its sale, a corrected return and a return of an unknown sale.
    head = "return_id,txnid,returned_on,reason,refund"
    feeds = [("returns", "landing/returns/2024-01-01/r.csv", [head, "1,10,2024-01-01,x,9", "2,10,2024-01-01,x,3", "3,11,2024-01-01,x,"]),
             ("sales", "landing/txns/2024-01-01/t.csv", ["10,01-01-2024,1,5,C,P,X,S,cash"]),
             ("returns", "landing/returns/2024-01-08/r.csv", [head, "1,10,2024-01-01,x,4.5", "4,,2024-01-01,x,1"]),
             ("sales", "landing/txns/2024-01-08/t.csv", ["10,01-02-2024,1,6,C,P,X,S,cash"])]
    seen = []
    for feed in ("sales", "returns"):
        spark.createDataFrame([], "path string, line_no bigint, line string").write.parquet(f"{scratch}/{feed}")
    for feed, path, lines in feeds:
        spark.createDataFrame([(path, n + 1, x) for n, x in enumerate(lines)], "path string, line_no bigint, line string").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/{feed}")
        refunds.run_refund_streams(spark, scratch + "/sales", scratch + "/returns", scratch + "/state")
        seen.append([tuple(r) for r in refunds.refund_control(spark, scratch + "/state").orderBy("txnid").collect()])
    unknown = (11, False, None, 1, None, None)
    assert seen == [[(10, False, None, 2, 12.0, None), unknown], [(10, True, 5.0, 2, 12.0, 7.0), unknown],
                    [(10, True, 5.0, 2, 7.5, 2.5), unknown], [(10, True, 6.0, 2, 7.5, 1.5), unknown]]


def test_stream_survives_a_batch_of_only_malformed_lines(spark, scratch):
    landing, root = scratch + "/landing", scratch + "/state"
    # Made-up drop files: the first holds malformed lines only.
    spark.createDataFrame([("landing/txns/2024-01-01/t.csv", 1, "T1,01-01-2024,1,$5,C,P,X,S,cash")],
                          "path string, line_no bigint, line string").write.parquet(landing + "/a")
    txs.run_transaction_stream(spark, landing, root)
    assert txs.deduplicated(spark, root).count() == 0
    assert txs.spend_by_state(spark, root).count() == 0
    _land(spark, landing, list(DROPS)[:1])
    txs.run_transaction_stream(spark, landing, root)
    totals = {r.state: (r.txn_count, r.total_amt) for r in txs.spend_by_state(spark, root).collect()}
    assert totals == {"S1": (1, 5.0), "S2": (1, 6.0)}


def test_upsert_of_keyless_lines_is_empty(spark, scratch):
    # Made-up landing folder whose only line has no txnid.
    data = scratch + "/landing"
    spark.createDataFrame([("landing/txns/2024-01-01/t.csv", 1, ",01-01-2024,1,5,C,P,X,S,cash")],
                          "path string, line_no bigint, line string").write.parquet(data + "/txn_lines.parquet")
    out = merges.txn_upsert_by_id(spark, data, root=scratch + "/by_id")
    assert out.count() == 0 and out.columns[0] == "txnid"


def test_csv_keeps_outer_spaces(spark, scratch):
    rows = [("a ", " b", "c"), ("d", None, " ")]
    write_csv(spark.createDataFrame(rows, "x string, y string, z string"), scratch + "/csv")
    back = spark.read.csv(scratch + "/csv", schema="x string, y string, z string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_text_after_a_document_makes_it_invalid(spark):
    # Made-up visitor documents.
    good = '[{"id": 1, "pagevisit": ["home"]}]'
    docs = spark.createDataFrame([(d,) for d in (good, good + "}", good + " x", good + "]", good + ', "y": 1', "[]", "null", '{"id": 1}')], "doc string")
    assert json_records(docs, VISIT_SCHEMA_V2).count() == 1
    assert invalid_documents(docs, VISIT_SCHEMA_V2).count() == 6


def test_stream_jobs_see_files_that_arrive_later(spark, scratch):
    data, lines = scratch + "/data", drop_lines(spark)
    docs = spark.createDataFrame([("a.json", '[{"id": 1, "pagevisit": ["home"]}]')], "path string, doc string")
    path = list(DROPS)
    lines.where(F.col("path") == path[0]).write.parquet(data + "/txn_lines.parquet")
    docs.write.parquet(data + "/visit_docs.parquet")
    before = jobs.txn_stream_dedup(spark, data).count()
    assert [tuple(r) for r in jobs.visit_stream_page_counts(spark, data).collect()] == [("home", 1)]
    lines.where(F.col("path") != path[0]).write.mode("append").parquet(data + "/txn_lines.parquet")
    docs.withColumn("path", F.lit("b.json")).write.mode("append").parquet(data + "/visit_docs.parquet")
    assert jobs.txn_stream_dedup(spark, data).count() > before
    assert [tuple(r) for r in jobs.visit_stream_page_counts(spark, data).collect()] == [("home", 2)]


def test_late_file_of_an_old_drop_is_merged(spark, scratch):
    # Made-up transaction lines of one drop date.
    def lines(name, txnid):
        return spark.createDataFrame([(f"landing/txns/2024-01-01/{name}.csv", 1, f"{txnid},01-01-2024,1,5,C,P,X,S,cash")],
                                     "path string, line_no bigint, line string")
    merges.merge_transaction_drops(spark, lines("a", 1), scratch + "/t")
    table = merges.merge_transaction_drops(spark, lines("a", 1).union(lines("b", 2)), scratch + "/t")
    assert sorted(r.txnid for r in table.read().collect()) == [1, 2]
