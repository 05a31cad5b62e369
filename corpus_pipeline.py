"""Corpus pipeline: from raw documents to a mixed, tokenized training set.

``STAGES`` lists the steps in order. Each takes (spark, docs, data folder) and
returns the documents it keeps, with their columns; the last returns their
piece ids and positions in the mixture. :func:`run` writes every step's result as Parquet in the shared
checkpoint folder and reads it again for the next one, so a lost executor
never costs more than the current step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from etlforge.llm import mixing, pieces, quality_model, simhash, toxicity
from etlforge.llm.corpus import read_table
from etlforge.session import checkpoint_base


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that probably miss the good grade of the ratings."""
    return quality_model.select_good(docs, quality_model.train(docs, read_table(spark, data_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are probably toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts all documents in an order that follows the sources' target weights."""
    return mixing.in_mixed_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes every document as piece ids, with its ``position`` in the mixture.

    Spark reads files in any order, so sort by ``position`` to get the mixture.
    """
    return pieces.encode_documents(mixing.with_position(docs), also=["position"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    folder = f"{checkpoint_base(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
