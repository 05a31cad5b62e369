"""Mixing sources to target weights by fair scheduling (Pfair).

The documents of each source are cut into blocks. With a share ``w`` of all
slots, the source's block ``k`` may run from slot ``floor(k / w)`` and must run
before slot ``ceil((k + 1) / w)``. Taking, in every slot, the released block
with the earliest deadline keeps all these windows: at any point each source
is less than one block away from its share.

Windows follow from the exact weights over all blocks, so no rounding adds up.
The driver schedules blocks, not documents: it needs only the sources' sizes,
and takes about four seconds for a million blocks. Blocks of very large corpora hold more
documents, so that there are never more than :data:`MOST_BLOCKS`. When a source is used up its
slots stay empty and the others keep their proportions; no document is dropped.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping
from fractions import Fraction
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.llm.corpus import read_table

# Documents of a block, unless that makes more blocks than the driver should schedule.
BLOCK_DOCS = 8
MOST_BLOCKS = 2_000_000
# Default weights are document counts to this power: small sources get more than their share.
FLATTENING = 0.7


def whole_weights(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Whole numbers in exactly the proportions of the weights as written in decimals."""
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    scale = lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * scale) for s, w in exact.items()}


def schedule_blocks(weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> pa.Table:
    """Rows (``name``, ``block``, ``release``, ``deadline``, ``slot``) for the
    given number of blocks of each source, earliest deadline first."""
    whole = whole_weights(weights)
    total = sum(whole.values())
    names = sorted((s for s in blocks if blocks[s]), key=lambda s: (s is None, s))
    own, sizes = [whole[s] for s in names], [blocks[s] for s in names]
    source, number, release, deadline, slots = array("i"), array("q"), array("q"), array("q"), array("q")
    # Only the next block of a source can run: (deadline, source, block, release) once released, before that by release.
    ready = [(-(-total // w), n, 0, 0) for n, w in enumerate(own)]
    heapq.heapify(ready)
    later: list[tuple[int, int, int]] = []
    slot = 0
    while ready or later:
        if not ready:
            slot = max(slot, later[0][0])
        while later and later[0][0] <= slot:
            start, n, k = heapq.heappop(later)
            heapq.heappush(ready, (-(-(k + 1) * total // own[n]), n, k, start))
        end, n, k, start = heapq.heappop(ready)
        source.append(n)
        number.append(k)
        release.append(start)
        deadline.append(end)
        slots.append(slot)
        slot += 1
        if k + 1 < sizes[n]:
            heapq.heappush(later, ((k + 1) * total // own[n], n, k + 1))
    columns = {"block": number, "release": release, "deadline": deadline, "slot": slots}
    name = pa.array([None if s is None else str(s) for s in names], pa.string()).take(pa.array(np.array(source, np.int32)))
    return pa.table({"name": name} | {c: pa.array(np.array(v, np.int64)) for c, v in columns.items()})


def _sizes(docs: DataFrame, source_col: str) -> dict[str | None, int]:
    """Document counts by source. Brings one row for each source to the driver."""
    return {r[0]: r[1] for r in docs.groupBy(source_col).count().collect()}


def natural_weights(docs: DataFrame, source_col: str = "source", power: float = FLATTENING) -> dict[str | None, float]:
    """Document counts to a power, by source."""
    return {s: float(n) ** power for s, n in _sizes(docs, source_col).items()}


def _numbered(docs: DataFrame, source_col: str, id_col: str) -> DataFrame:
    """Rows of each source numbered from 0 in a repeatable random order.

    A source is spread over many buckets by a hash of the id; rows are numbered
    within a bucket and shifted by the sizes of the buckets before it, so even
    a source with most of the rows is never sorted in one task.
    """
    buckets = max(32, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hashed = F.xxhash64(id_col)
    # Keys without nulls: the join below then finds the rows where the window has left them.
    keys = {"of source": F.coalesce(F.col(source_col).cast("string"), F.lit("")), "no source": F.col(source_col).isNull(),
            "of bucket": F.pmod(hashed, F.lit(buckets)).cast("int")}
    rows = docs.withColumns(keys)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("size"))
    before = Window.partitionBy("of source", "no source").orderBy("of bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*keys, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"))
    own = Window.partitionBy(*keys).orderBy(hashed, id_col)
    numbered = rows.withColumn("number of row", F.row_number().over(own) - 1)
    return (numbered.join(shifts, list(keys)).withColumn("number of row", F.col("number of row") + F.col("shift"))
            .drop(*keys, "shift"))


def schedule(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source_col: str = "source",
             id_col: str = "doc_id", block_docs: int = BLOCK_DOCS, out: str = "mix", most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """All rows and columns of ``docs`` and a struct ``out``: ``block`` (number
    in its source), ``release``, ``deadline`` and ``slot`` of the block, and the
    row's ``position`` in the mixture; positions are unique but leave gaps.

    Blocks hold ``block_docs`` documents, or more where that would make over ``most_blocks``.
    Without ``weights``, :func:`natural_weights`. Null is a source like any
    other. Every source needs a weight above zero; rows of others would have no
    place, so they are an error. A column already named ``out`` is replaced.
    """
    sizes = _sizes(docs, source_col)
    if not sizes:
        return docs.withColumn(out, F.lit(None).cast("struct<block:bigint,release:bigint,deadline:bigint,slot:bigint,position:bigint>"))
    weights = {s: float(n) ** FLATTENING for s, n in sizes.items()} if weights is None else weights
    # Each source may end with a block that isn't full.
    block_docs = max(block_docs, -(-sum(sizes.values()) // max(1, most_blocks - len(sizes))))
    missing = [s for s in sizes if not weights.get(s, 0) > 0]
    if missing:
        raise ValueError(f"no weight for sources {missing}")
    plan = docs.sparkSession.createDataFrame(schedule_blocks(weights, {s: -(-n // block_docs) for s, n in sizes.items()}))
    rows = _numbered(docs, source_col, id_col).withColumn("block of row", F.floor(F.col("number of row") / block_docs))
    place = F.col("slot of block") * block_docs + F.pmod(F.col("number of row"), F.lit(block_docs))
    plan = plan.select([F.col(c).alias(f"{c} of block") for c in plan.columns])
    parts = [F.col(f"{c} of block").alias(c) for c in ("block", "release", "deadline", "slot")]
    return (rows.join(plan, F.col(source_col).cast("string").eqNullSafe(F.col("name of block")) & (F.col("block of row") == F.col("block of block")), "left")
            .withColumn(out, F.struct(*parts, place.alias("position"))).drop("number of row", "block of row", *plan.columns))


def with_position(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source_col: str = "source",
                  id_col: str = "doc_id", out: str = "position") -> DataFrame:
    """All rows and columns of ``docs`` and each row's position in the mixture.

    Only ids and sources are scheduled, so whole rows are shuffled just once.
    Rows with the same id and source share out their positions.
    """
    key = F.struct(F.col(source_col), F.col(id_col)).alias("key in mix")
    places = (schedule(docs.select(source_col, id_col), weights, source_col, id_col, out="place in mix")
              .groupBy(key).agg(F.sort_array(F.collect_list("place in mix.position")).alias("places in mix")))
    nth = F.row_number().over(Window.partitionBy("key in mix").orderBy("key in mix"))
    return (docs.withColumn("key in mix", key).join(places, "key in mix", "left")
            .withColumn(out, F.get("places in mix", nth - 1)).drop("key in mix", "places in mix"))


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source_col: str = "source",
                   id_col: str = "doc_id") -> DataFrame:
    """The same rows and columns, sorted by their positions in the mixture.

    Files written from the result may be read in another order;
    :func:`with_position` gives positions that last.
    """
    return with_position(docs, weights, source_col, id_col, out="place in mix").orderBy("place in mix").select(docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's block and position in the mixture, in mixed order."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return schedule(docs).select("doc_id", "source", "mix.*").orderBy("position")
