"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup sketch: each distinct paragraph's
64-bit digest is put into one cell of each of three tables; a cell keeps a
count and the exclusive-or of its digests and of their checks. Subtracting two
versions' fingerprints removes all paragraphs they share. What is left is peeled: a
cell with one digest gives it away, and taking it out of the other tables frees
further cells. Fingerprints are small and tell a few differences; versions that
differ in more get stuck and are compared again with larger sketches.

The larger sketches are kept as rows, one for each cell in use, so that Spark's compiled
aggregates build, subtract and peel those of all documents together.

A paragraph here is a line or, in lines of several sentences, a sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlforge.llm.corpus import stored

TABLES = 3
# Cells of each table in a fingerprint.
PRINT_CELLS = 4
# Cells of each table for every paragraph of two versions that got stuck; each time
# they get stuck again there are ``GROWTH`` times as many.
CELLS_PER_DIGEST = 4
GROWTH = 4
# Peeling steps, each of one table.
STEPS = 6
# Sketches take several times the memory of their digests, so they get smaller partitions.
PARTITIONS_FACTOR = 4
# Hexadecimal digits of a cell's count, digests and checks in a fingerprint's text.
_DIGITS = (8, 16, 16)


def paragraphs(text: Column) -> Column:
    """Digests of the text's distinct paragraphs; none for null."""
    parts = F.filter(F.split(text, r"(?<=[.!?])[ \t]+|\n"), lambda p: p != "")
    return F.coalesce(F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p))), F.array().cast("array<bigint>"))


def _cell(n: Column, keys: Column, checks: Column) -> Column:
    return F.struct(n.cast("bigint").alias("n"), keys.cast("bigint").alias("keys"), checks.cast("bigint").alias("checks"))


def _place(digest: Column, table: int, cells: Column) -> Column:
    """The digest's cell in a table of this size, from bits of its own for each table.
    Tables follow each other 2^40 apart."""
    return F.pmod(F.shiftrightunsigned(digest, 20 * table), cells) + (table << 40)


def fingerprint(digests: Column) -> Column:
    """The sketch of a text's paragraphs: an array of all its cells (n, keys, checks)."""
    size, zero = F.lit(PRINT_CELLS).cast("bigint"), F.lit(0).cast("bigint")

    def cell(table: int, number: int) -> Column:
        here = F.filter(digests, lambda d: F.pmod(F.shiftrightunsigned(d, 20 * table), size) == number)
        return _cell(F.size(here), F.aggregate(here, zero, lambda a, d: a.bitwiseXOR(d)),
                     F.aggregate(here, zero, lambda a, d: a.bitwiseXOR(F.xxhash64(d))))

    return F.array(*(cell(t, c) for t in range(TABLES) for c in range(PRINT_CELLS)))


def as_text(sketch: Column) -> Column:
    """A fingerprint as hexadecimal text, to be stored and compared later."""
    def digits(value: Column, width: int) -> Column:
        return F.substring(F.lpad(F.hex(value), 16, "0"), 17 - width, width)

    return F.lower(F.array_join(F.transform(sketch, lambda c: F.concat(*(digits(c[f], w) for f, w in zip(("n", "keys", "checks"), _DIGITS)))), ""))


def from_text(text: Column) -> Column:
    """The fingerprint that :func:`as_text` wrote."""
    def number(cell: Column, start: int, width: int) -> Column:
        return F.conv(F.substring(text, cell * sum(_DIGITS) + start, F.lit(width)), 16, -10).cast("bigint")

    return F.transform(F.sequence(F.lit(0), F.lit(TABLES * PRINT_CELLS - 1)), lambda c: _cell(number(c, 1, 8), number(c, 9, 16), number(c, 25, 16)))


def _alone(n: Column, keys: Column, checks: Column) -> Column:
    return (F.abs(n) == 1) & (F.xxhash64(keys) == checks)


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the same cell added up; cells without content are left out."""
    return rows.groupBy(*keys, "cells", "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("keys").alias("keys"), F.bit_xor("checks").alias("checks")).where("n <> 0 OR keys <> 0")


def _peeled(rows: DataFrame, keys: list[str], table: int, digests: bool) -> DataFrame:
    """Takes every digest that stands alone in a cell of this table out of the sketch.
    Digests found are rows told by negative cell numbers: one for each or, without
    ``digests``, one that counts those of each version."""
    alone = (F.shiftright("cell", 40) == table) & _alone(F.col("n"), F.col("keys"), F.col("checks"))

    def row(cell: Column, n: Column, keys=F.col("keys"), checks=F.col("checks")) -> Column:
        return F.struct(cell.cast("bigint").alias("cell"), n.cast("bigint").alias("n"), keys.cast("bigint").alias("keys"), checks.cast("bigint").alias("checks"))

    taken = [row(_place(F.col("keys"), t, F.col("cells")), -F.col("n")) for t in range(TABLES) if t != table]
    zero = F.lit(0)
    found = row(F.col("keys").bitwiseOR(F.lit(-(2**63))), F.col("n")) if digests else row(F.col("n") - 2, F.col("n"), zero, zero)
    return _summed(rows.select(*keys, "cells", F.inline(F.when(alone, F.array(found, *taken)).otherwise(F.array(row(F.col("cell"), F.col("n")))))), keys)


def _told(sketches: DataFrame, keys: list[str], digests: bool) -> DataFrame:
    """What subtracted sketches tell, and whether they got ``stuck``."""
    for step in range(STEPS):
        sketches = _peeled(sketches, keys, step % TABLES, digests)
    found = F.col("cell") < 0
    first, second = found & (F.col("n") > 0), found & (F.col("n") < 0)
    told = ([F.collect_list(F.when(c, F.col("keys"))) for c in (first, second)] if digests else
            [F.coalesce(F.sum(F.when(c, F.abs("n"))), F.lit(0)) for c in (first, second)])
    return sketches.groupBy(*keys).agg(told[0].alias("removed"), told[1].alias("added"), F.max(~found).alias("stuck"))


def differences(pairs: DataFrame, keys: list[str], digests: bool = True) -> DataFrame:
    """``keys``, ``removed`` and ``added`` for each two versions that differ: the digests
    that only the first or only the second has, or, without ``digests``, their numbers.

    ``pairs`` has the versions' fingerprints ``first`` and ``second`` and their paragraphs'
    digests ``a`` and ``b``. Fingerprints are subtracted and peeled. Only where that gets
    stuck the digests are used: they are sketched anew, larger each time, until nothing
    is left. ``keys`` have to name each pair once.
    """
    named, keys = keys, [f"_key{i}" for i in range(len(keys))]
    pairs = pairs.select(*(F.col(k).alias(k2) for k, k2 in zip(named, keys)), "first", "second", "a", "b")
    less = F.zip_with("first", "second", lambda x, y: _cell(x["n"] - y["n"], x["keys"].bitwiseXOR(y["keys"]), x["checks"].bitwiseXOR(y["checks"])))
    compared = pairs.withColumn("less", less).where(F.exists("less", lambda c: (c["n"] != 0) | (c["keys"] != 0)))
    # Without any digest alone in its cell there is nothing to begin with.
    begins = F.exists("less", lambda c: _alone(c["n"], c["keys"], c["checks"]))
    cell = F.shiftleft(F.floor(F.col("at") / PRINT_CELLS), 40) + F.col("at") % PRINT_CELLS
    cells = compared.where(begins).select(*keys, F.posexplode("less").alias("at", "c")).select(
        *keys, F.lit(PRINT_CELLS).cast("bigint").alias("cells"), cell.alias("cell"), "c.*")
    told = stored(_told(_summed(cells, keys), keys, digests))
    solved = told.where("NOT stuck").drop("stuck")
    # Digests are dealt out once: the join and all steps after it leave them there.
    parts = PARTITIONS_FACTOR * int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = compared.select(*keys, "a", "b")
    left, attempt = compared.repartition(parts, *keys).join(solved.select(*keys), keys, "left_anti"), 0
    while True:
        wanted = F.ceil((F.size("a") + F.size("b")) * (CELLS_PER_DIGEST * GROWTH**attempt))
        versions = F.array(F.struct(F.lit(1).alias("n"), F.col("a").alias("digests")), F.struct(F.lit(-1).alias("n"), F.col("b").alias("digests")))
        digest = left.select(*keys, F.greatest(wanted, F.lit(16)).cast("bigint").alias("cells"), F.inline(versions)).select(
            *keys, "cells", "n", F.explode("digests").alias("keys"))
        places = F.array(*(_place(F.col("keys"), t, F.col("cells")) for t in range(TABLES)))
        rows = digest.select("*", F.xxhash64("keys").alias("checks"), F.explode(places).alias("cell"))
        told = stored(_told(_summed(rows, keys), keys, digests))
        solved = solved.unionByName(told.where("NOT stuck").drop("stuck"))
        again = told.where("stuck").select(*keys)
        if again.isEmpty():
            return solved.select(*(F.col(k2).alias(k) for k, k2 in zip(named, keys)), "removed", "added")
        left, attempt = compared.join(again, keys, "left_semi").repartition(parts, *keys), attempt + 1


def likeness(common_to: Column, differing: Column) -> Column:
    """The share of both versions' paragraphs (their number is ``common_to``) that they
    have in common; 1 for two texts without any."""
    return F.when(common_to == 0, 1.0).otherwise(1 - F.coalesce(differing, F.lit(0)) / common_to)
