"""Web visitor documents: one pretty-printed JSON array of visitors per file.

Documents from mid-2024 on add ``device {os, browser}``; some documents are
truncated uploads and are set aside with their paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.plans.inputs import landing_table
from etlforge.schemas import VISIT_SCHEMA_V1, VISIT_SCHEMA_V2
from etlforge.sinks import write_parquet
from etlforge.session import output_root
from etlforge.sources.json_docs import invalid_documents, json_records, parsed_array


def visit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_table(spark, data_dir, "visit_docs")


def visitor_records(docs: DataFrame) -> DataFrame:
    """Records of all valid documents under the current (widest) schema."""
    return json_records(docs, VISIT_SCHEMA_V2)


def flatten_visits(records: DataFrame) -> DataFrame:
    return records.select(
        "id", "name", F.try_to_timestamp("ts").alias("ts"), "pagevisit",
        F.col("device.os").alias("os"), F.col("device.browser").alias("browser"),
        F.get(F.col("pagevisit"), 0).alias("first_page"))


def visit_json_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flattened visitor records; invalid documents are written aside with
    their paths and texts."""
    docs = visit_documents(spark, data_dir)
    out = out_dir or output_root(spark) + "/visits"
    write_parquet(invalid_documents(docs, VISIT_SCHEMA_V2).select("path", "doc"), out + "/invalid_documents")
    return flatten_visits(visitor_records(docs))


def first_page_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page of each record's list; null for a null or empty list."""
    recs = json_records(visit_documents(spark, data_dir), VISIT_SCHEMA_V1)
    return recs.select("id", F.get(F.col("pagevisit"), 0).alias("first_page"))


def visit_records_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of documents with and without ``device`` combined by column
    name: each document is read under the schema version it carries and the
    two sets are united, missing columns null."""
    docs = visit_documents(spark, data_dir)
    # A document without the key text has no device field; one that merely
    # mentions the word is read under the wider schema, giving a null device.
    has_device = F.col("doc").contains('"device"')
    older = json_records(docs.where(~has_device), VISIT_SCHEMA_V1)
    newer = json_records(docs.where(has_device), VISIT_SCHEMA_V2)
    return older.unionByName(newer, allowMissingColumns=True).select(
        "id", "name", "ts", "pagevisit", "device")


def page_transitions(records: DataFrame) -> DataFrame:
    """How often visits move from page to page. Null stands for the outside: visits come
    from there and leave to it. ``share`` is of all moves from the same page."""
    pages = F.array_compact("pagevisit")
    out = F.array(F.lit(None).cast("string"))
    moves = records.where(F.size(pages) > 0).select(
        F.inline(F.arrays_zip(F.concat(out, pages).alias("from_page"), F.concat(pages, out).alias("to_page"))))
    counts = moves.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


def visit_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How visitors move from page to page, where they enter and where they leave."""
    return page_transitions(visitor_records(visit_documents(spark, data_dir)))


FUNNEL = ("product", "cart", "checkout")


def purchase_funnel(records: DataFrame, pages: tuple[str, ...] = FUNNEL) -> DataFrame:
    """By month of a visitor's first record, how many reach each of ``pages`` in this order.

    ``records`` has ``id``, ``path``, ``place`` (position in the document), ``ts`` and
    ``pagevisit``. A step is reached at the first view of its page after the step before:
    one aggregate per step finds it for all visitors, so no visitor's whole path is held.
    """
    timed = records.withColumn("ts", F.try_to_timestamp("ts")).dropna(subset=["id", "ts"])
    first = F.trunc(F.to_utc_timestamp(F.min("ts"), F.current_timezone()), "month")
    reached = timed.groupBy("id").agg(first.alias("first_month"))
    views = timed.select("id", F.posexplode("pagevisit").alias("nth", "page"), F.struct("ts", "path", "place").alias("visit"))
    views = views.where(F.col("page").isin(*pages)).select("id", "page", F.struct("visit.*", "nth").alias("at"))
    for step, page in enumerate(pages, 1):
        on_page = views.where(F.col("page") == page)
        if step > 1:
            on_page = on_page.join(before, "id").where(F.col("at") > F.col("after"))
        before = on_page.groupBy("id").agg(F.min("at").alias("after"))
        reached = reached.join(before.select("id", F.lit(1).alias(f"step_{step}")), "id", "left")
    counts = reached.groupBy("first_month").agg(F.count(F.lit(1)).alias("all"), *[F.count(f"step_{n}").alias(f"n_{n}") for n in range(1, len(pages) + 1)])
    steps = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(p).alias("page"), F.col(f"n_{n}").alias("visitors")) for n, p in enumerate(pages, 1)])
    return counts.select("first_month", "all", F.inline(steps)).select("first_month", "step", "page", "visitors", (F.col("visitors") / F.col("all")).alias("share"))


def visitor_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors get from product page to cart to checkout."""
    docs = visit_documents(spark, data_dir)
    records = F.posexplode(parsed_array(F.col("doc"), VISIT_SCHEMA_V2)).alias("place", "r")
    return purchase_funnel(docs.select("path", records).select("path", "place", "r.*"))


# -- reference SQL (DuckDB) ------------------------------------------------

_RECORD_TYPE = ("'[{\"id\":\"BIGINT\",\"name\":\"VARCHAR\",\"ts\":\"VARCHAR\","
                "\"pagevisit\":[\"VARCHAR\"],\"device\":{\"os\":\"VARCHAR\",\"browser\":\"VARCHAR\"}}]'")

VISITOR_RECORDS_SQL = f"""
SELECT r.id AS id, r.name AS name, r.ts AS ts, r.pagevisit AS pagevisit, r.device AS device
FROM (SELECT unnest(from_json(doc, {_RECORD_TYPE})) AS r
      FROM visit_docs WHERE json_valid(doc)) AS x
"""

VISIT_JSON_LOAD_SQL = f"""
SELECT id, name, CAST(CAST(ts AS TIMESTAMPTZ) AS TIMESTAMP) AS ts, pagevisit,
       device.os AS os, device.browser AS browser, pagevisit[1] AS first_page
FROM ({VISITOR_RECORDS_SQL}) AS v
"""

FIRST_PAGE_VISIT_SQL = f"SELECT id, pagevisit[1] AS first_page FROM ({VISITOR_RECORDS_SQL}) AS v"

VISIT_RECORDS_MERGED_SCHEMA_SQL = VISITOR_RECORDS_SQL

VISIT_STREAM_PAGE_COUNTS_SQL = f"""
SELECT page, count(*) AS visits
FROM (SELECT unnest(pagevisit) AS page FROM ({VISITOR_RECORDS_SQL}) AS v) AS p
WHERE page IS NOT NULL
GROUP BY page
"""

VISIT_PAGE_TRANSITIONS_SQL = f"""
WITH p AS (SELECT list_filter(pagevisit, lambda x: x IS NOT NULL) AS pages FROM ({VISITOR_RECORDS_SQL}) AS v),
     moves AS (SELECT unnest(list_prepend(NULL, pages)) AS from_page, unnest(list_append(pages, NULL)) AS to_page FROM p WHERE len(pages) > 0)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share FROM moves GROUP BY from_page, to_page
"""
