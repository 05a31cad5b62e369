"""Fingerprints against plain set differences. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from etlforge.llm import fingerprints


def lines(rng, n):
    return "\n".join(f"line {rng.randrange(60)}" for _ in range(n))


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(2)
    rows = [(n, lines(rng, rng.randrange(1, 90)), lines(rng, rng.randrange(1, 90))) for n in range(40)]
    for n in range(40, 60):
        text = lines(rng, 50)
        rows.append((n, text, text.replace("line 7", "changed").replace("line 9\n", "")))
    rows += [(60, "", None), (61, "same\ntext", "text\nsame"), (62, None, "one"), (63, "One. Two! Three", "One. Three")]
    return {n: tuple(set((t or "").replace(". ", "\n").replace("! ", "\n").split("\n")) - {""} for t in (a, b)) for n, a, b in rows}, \
        spark.createDataFrame(rows, "n int, x string, y string")


def compare(versions, **options):
    digests = versions.select("n", fingerprints.paragraphs(F.col("x")).alias("a"), fingerprints.paragraphs(F.col("y")).alias("b"))
    # As stored texts, read back.
    prints = digests.select("*", *(fingerprints.from_text(fingerprints.as_text(fingerprints.fingerprint(F.col(c)))).alias(n) for c, n in (("a", "first"), ("b", "second"))))
    return {r.n: r for r in fingerprints.differences(prints, ["n"], **options).collect()}


@pytest.mark.parametrize("cells_per_digest", [4, 0.3])
def test_digests_found_are_exactly_the_differing_paragraphs(spark, versions, monkeypatch, cells_per_digest):
    monkeypatch.setattr(fingerprints, "CELLS_PER_DIGEST", cells_per_digest)
    texts, table = versions
    found = compare(table)
    names = {x for a, b in texts.values() for x in (a | b)}
    plain = {r.h: r.x.strip(".!") for r in spark.createDataFrame([(x + end,) for x in names for end in ("", ".", "!")], "x string").withColumn("h", F.xxhash64("x")).collect()}
    for n, (a, b) in texts.items():
        if a == b:
            assert n not in found
        else:
            assert (sorted(plain[d] for d in found[n].removed), sorted(plain[d] for d in found[n].added)) == (sorted(a - b), sorted(b - a))


def test_numbers_without_digests_and_empty_tables(versions):
    texts, table = versions
    assert {n: (r.removed, r.added) for n, r in compare(table, digests=False).items()} == {
        n: (len(a - b), len(b - a)) for n, (a, b) in texts.items() if a != b}
    assert compare(table.limit(0)) == {}


def test_few_changes_need_no_digests(spark, versions):
    _, table = versions
    few = table.where("n BETWEEN 40 AND 61").withColumn("y", F.when(F.col("n") < 60, F.concat("x", F.lit("\nnew"))).otherwise(F.col("y")))
    prints = few.select("n", *(fingerprints.fingerprint(fingerprints.paragraphs(F.col(c))).alias(o) for c, o in (("x", "first"), ("y", "second"))),
                        F.array().cast("array<bigint>").alias("a"), F.array().cast("array<bigint>").alias("b"))
    found = fingerprints.differences(prints, ["n"]).collect()
    assert len(found) == 20 and all(r.removed == [] and len(r.added) == 1 for r in found)
