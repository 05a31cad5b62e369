"""Shared helpers: reading corpus tables, labelled samples, texts as bytes."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.session import checkpoint_base

# Bytes of text turned into arrays at a time; bounds a task's temporary memory.
CHUNK_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def utf8(text: str | None) -> bytes:
    """The text's bytes; a null text counts as empty."""
    return (text or "").encode("utf-8", "replace")


def byte_chunks(texts: Iterable[bytes], gap: bytes = b"\n") -> Iterator[tuple[bytes, np.ndarray]]:
    """Texts joined a few megabytes at a time, each followed by ``gap``, with
    the start of every text and the end. One longer text makes a longer chunk."""
    parts: list[bytes] = []
    size = 0
    for part in texts:
        if parts and size + len(part) > CHUNK_BYTES:
            yield _joined(parts, gap)
            parts, size = [], 0
        parts.append(part)
        size += len(part)
    if parts:
        yield _joined(parts, gap)


def _joined(parts: list[bytes], gap: bytes) -> tuple[bytes, np.ndarray]:
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + len(gap)
    return gap.join(parts) + gap, np.concatenate([[0], np.cumsum(lengths)])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, limit: int,
                    id_col: str = "doc_id", text_col: str = "text", most: int | None = None) -> DataFrame:
    """Texts with their labels (id, text, label), at most ``limit`` for each
    label value and ``most`` in all, shared out evenly among the values.

    The labelled ids are chosen by a hash, so every run takes the same ones,
    and only they are sent to the tasks that read the texts. Rows with a null
    id or label are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), label.alias("label")).dropna().distinct()
    nth = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    chosen = known.withColumn("nth", nth).where(F.col("nth") <= limit)
    if most is not None:
        chosen = chosen.orderBy("nth", F.xxhash64("id"), "id", "label").limit(most)
    chosen = chosen.drop("nth")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id")


def stored(df: DataFrame) -> DataFrame:
    """The rows written as Parquet to the shared checkpoint folder and read again:
    cuts the lineage, and Spark plans what follows by their true size."""
    path = f"{checkpoint_base(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
