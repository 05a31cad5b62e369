"""Visitor documents as a stream: running page-visit counts.

Two queries read the same landing folder of document tables (``path``,
``doc``), each with its own checkpoint:

* invalid documents are appended to a Parquet folder by the file sink,
  which commits each batch exactly once;
* page counts are a stateful streaming aggregation; its full result is
  rewritten after every batch, and the state store's checkpoint makes a
  restart continue the counts without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from etlforge.schemas import VISIT_SCHEMA_V2
from etlforge.sources.json_docs import parsed_array

DOCS_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                            T.StructField("doc", T.StringType())])


def _records(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_r", parsed_array(F.col("doc"), VISIT_SCHEMA_V2))


def page_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every page across all visitor records."""
    pages = (_records(docs).where(F.col("_r").isNotNull())
             .select(F.explode("_r.pagevisit").alias("_pv"))
             .select(F.explode("_pv").alias("page"))
             .where(F.col("page").isNotNull()))
    return pages.groupBy("page").agg(F.count(F.lit(1)).alias("visits"))


def run_visit_stream(spark: SparkSession, landing_dir: str, root: str,
                     available_now: bool = True) -> list:
    docs = spark.readStream.schema(DOCS_SCHEMA).option("recursiveFileLookup", "true")
    docs = docs.parquet(landing_dir)
    invalid = (_records(docs).where(F.col("_r").isNull()).select("path", "doc")
               .writeStream.format("parquet").option("path", root + "/invalid_documents")
               .option("checkpointLocation", root + "/_checkpoint_invalid"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(root + "/page_counts")

    counts = (page_counts(docs).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", root + "/_checkpoint_counts"))
    if available_now:
        invalid, counts = invalid.trigger(availableNow=True), counts.trigger(availableNow=True)
    queries = [invalid.start(), counts.start()]
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def visit_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest page counts; empty before the first batch."""
    try:
        return spark.read.parquet(root + "/page_counts")
    except AnalysisException:
        return spark.createDataFrame([], "page string, visits bigint")
