"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; documents whose fingerprints differ in a
few bits only are linked, and linked documents form groups. Links are searched
among distinct fingerprints, so exact copies cost nothing extra:

1. The 64 bits are cut into ``max_bits + 2`` blocks. Two fingerprints within
   ``max_bits`` bits of each other agree on at least two whole blocks, so each
   pair of blocks is a shard key and no link is missed.
2. Each task gets the fingerprints of some shards and builds one BK-tree per
   shard: the children of a node are keyed by their Hamming distance to it.
   A search follows only edges within the radius of its own distance. Shards
   too large for one task are dealt out as pairs of chunks.
3. Tasks return one link per fingerprint to its group within the task; the
   groups of all tasks are joined by contracting the links to stars.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.llm.corpus import read_table
from etlforge.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints of one shard that a task takes; larger shards are split exactly.
CHUNK_PRINTS = 1 << 20
HASH_SEED = 42
# (query, node) pairs looked at together.
FRONTIER = 1 << 15


def simhash64(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as an unsigned 64-bit integer.

    A bit is set if it is set in over half of the shingles' hashes, repeats
    included. Fewer words than a shingle has make one shingle; none make 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, FRONTIER):
        block = hashes[at : at + FRONTIER].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`simhash64` of a text column, as a signed ``bigint`` of the same bits."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([simhash64(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(found.view(np.int64))

    return prints(text)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0 to n-1 with links a-b, the smallest item each can reach."""
    label = np.arange(n)
    while len(a):
        left, right = label[a], label[b]
        open_ = left != right
        if not open_.any():
            break
        a, b, left, right = a[open_], b[open_], left[open_], right[open_]
        low = np.minimum(left, right)
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        while (label[label] != label).any():
            label = label[label]
    return label


class BKForest:
    """One BK-tree per shard, built and searched level by level in arrays.

    Nodes are numbered by level; ``_edges`` holds parent * 65 + distance in
    ascending order, so a node's children within a range of distances are
    one slice.
    """

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        self._prints = prints
        _, tree = np.unique(shards, return_inverse=True)
        waiting = np.argsort(tree, kind="stable")
        keys = tree[waiting] - len(prints) - 1  # below every real edge
        self._root = tree
        items, edges, base = [], [], 0
        while len(waiting):
            first = np.append(True, keys[1:] != keys[:-1])
            own = np.cumsum(first) - 1
            heads = waiting[first]
            items.append(heads)
            edges.append(keys[first])
            rest, own = waiting[~first], own[~first]
            keys = (base + own) * 65 + np.bitwise_count(prints[rest] ^ prints[heads[own]])
            order = np.argsort(keys, kind="stable")
            waiting, keys, base = rest[order], keys[order], base + len(heads)
        self._items = np.concatenate(items) if items else np.zeros(0, np.int64)
        self._edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links between prints of one tree within the radius, enough of them
        to connect all that are linked.

        Where a print lies within the radius of a node, the node's children
        within the radius are already linked with it through the node, so the
        search leaves them out. Dense groups thus cost little.
        """
        n = len(self._prints)
        stack = [(np.arange(i, min(i + FRONTIER, n)), None) for i in range(0, n, FRONTIER)]
        while stack:
            query, node = stack.pop()
            if node is None:
                node = self._root[query]
            elif len(query) > FRONTIER:
                stack.append((query[FRONTIER:], node[FRONTIER:]))
                query, node = query[:FRONTIER], node[:FRONTIER]
            item = self._items[node]
            distance = np.bitwise_count(self._prints[query] ^ self._prints[item]).astype(np.int64)
            near = distance <= radius
            yield query[near], item[near]
            low = np.where(near, radius + 1, distance - radius)
            start = np.searchsorted(self._edges, node * 65 + low)
            stop = np.searchsorted(self._edges, node * 65 + np.minimum(distance + radius, 64), "right")
            count = np.maximum(stop - start, 0)
            if total := int(count.sum()):
                shift = np.repeat(start - (np.cumsum(count) - count), count)
                stack.append((np.repeat(query, count), np.arange(total) + shift))


def _linked_prints(radius: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        got = [b for b in batches if len(b)]
        if not got:
            return
        rows = pd.concat(got, ignore_index=True)
        shards = rows.groupby(["shard", "low", "high"], sort=False).ngroup().to_numpy()
        prints = rows["print"].to_numpy(np.int64).view(np.uint64)
        del rows, got
        several = np.bincount(shards)[shards] > 1
        shards, prints = shards[several], prints[several]
        distinct, place = np.unique(prints, return_inverse=True)
        label = np.arange(len(distinct))
        a, b, held = [], [], 0
        for left, right in BKForest(shards, prints).links(radius):
            a.append(place[left])
            b.append(place[right])
            held += len(left)
            if held > 1 << 22:
                label = _merged(label, a, b)
                a, b, held = [], [], 0
        label = _merged(label, a, b)
        moved = np.flatnonzero(label != np.arange(len(label)))
        signed = distinct.view(np.int64)
        yield pd.DataFrame({"a": signed[moved], "b": signed[label[moved]]})

    return search


def _merged(label: np.ndarray, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    own = np.arange(len(label))
    return smallest_reachable(len(label), np.concatenate([own, *a]), np.concatenate([label, *b]))


def _shard_keys(value: Column, max_bits: int) -> list[Column]:
    """A key for every pair of blocks: the pair's number and both blocks' bits."""
    count = max_bits + 2
    cuts = [round(i * 64 / count) for i in range(count + 1)]
    masks = [((1 << cuts[i + 1]) - (1 << cuts[i])) for i in range(count)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    return [F.xxhash64(F.lit(i * count + j), value.bitwiseAND(F.lit(signed[i]).cast("long")),
                       value.bitwiseAND(F.lit(signed[j]).cast("long")))
            for i, j in combinations(range(count), 2)]


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, chunk: int = CHUNK_PRINTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``
    bits of each other. ``prints`` has one column ``print`` without repeats."""
    keyed = prints.select("print", F.explode(F.array(*_shard_keys(F.col("print"), max_bits))).alias("shard"))
    large = keyed.groupBy("shard").count().where(F.col("count") > chunk)
    chunks = F.ceil(F.coalesce("count", F.lit(1)) / chunk).cast("int")
    own = F.pmod(F.xxhash64("print", F.lit("chunk")), F.col("chunks")).cast("int")
    dealt = (keyed.join(large, "shard", "left").withColumn("chunks", chunks).withColumn("own", own)
             .select("print", "shard", "own", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
             .select("print", "shard", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return dealt.repartition("shard", "low", "high").mapInPandas(_linked_prints(max_bits), "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, root): for every node of the links (a, b), the smallest node
    it can reach; nodes that are their own root have no row.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number
    of steps grows with the logarithm of the longest chain.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state[0] == 0 or state == before:
            return edges
        before = state
        both = edges.union(edges.select("root", "node"))
        larger = (both.join(_least(both), "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())
        smaller = larger.join(_least(larger), "node")
        edges = (smaller.select("node", F.col("least").alias("root"))
                 .union(smaller.where("root <> least").select("root", "least")).distinct().checkpoint())


def _least(edges: DataFrame) -> DataFrame:
    # A shuffle of its own lets the join split a node that has very many edges.
    return edges.groupBy("node").agg(F.min("root").alias("least")).hint("rebalance")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id of its group.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows with a null id get a row too; a group of only such rows has a null
    ``component_id``. Repeated rows stay repeated. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("id"))
    roots = connected(linked_fingerprints(distinct.select("print"), max_bits))
    rooted = (distinct.join(roots, F.col("print") == F.col("node"), "left")
              .select("print", "id", F.coalesce("root", "print").alias("root")))
    # A shuffle of its own lets the join split a group of very many fingerprints.
    first = rooted.groupBy("root").agg(F.min("id").alias("component_id")).hint("rebalance")
    groups = rooted.join(first, "root").select("print", "component_id").checkpoint()
    return prints.join(groups, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the
    smallest id stays, with all its columns. Of repeated rows one stays. Rows
    with a null id stay: nothing tells them apart from their group."""
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("id that goes")).distinct()
    left = docs.join(gone, docs[id_col] == F.col("id that goes"), "left_anti")
    # Null ids are spread over windows of their own.
    spread = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    order = Window.partitionBy(id_col, "copy of").orderBy(id_col)
    return (left.withColumn("copy of", spread).withColumn("copy number", F.row_number().over(order))
            .where(F.col("copy number") == 1).drop("copy of", "copy number"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
