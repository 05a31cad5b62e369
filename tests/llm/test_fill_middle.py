"""Fill-in-the-middle texts against a plain version that cuts strings. Texts are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from etlforge.llm import fill_middle

TEXTS = [None, "", "a", "word", "two words", "été 漢字 🎉 mixed Text", "has <P> mark", "<<S>", "<M", "x" * 100_000, "\n\n", " ", "P>S>M>", "two words"]


def plain_version(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(h[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_restores(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("abZ é漢🎉.<\n") for _ in range(rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("form", F.lit("mine"))
    rows = fill_middle.transform(docs).withColumn("back", fill_middle.restored(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.fim.n_units, r.fim.form, r.fim.prefix_chars, r.fim.middle_chars, r.fim.output) == plain_version(r.doc_id, r.text)
        assert r.back == (r.text or "") and r.form == "mine"
    assert {r.fim.form for r in rows} == {"plain", "psm", "spm"}


def test_null_keys_repeats_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some words here"), (None, "some words here")], "doc_id long, text string")
    first, second = fill_middle.transform(docs, out="text").collect()
    assert first == second
    assert fill_middle.transform(docs.limit(0)).count() == 0


@pytest.mark.parametrize("suffix_first", [True, False])
def test_rotation_round_trip_at_every_cut(suffix_first):
    text = "aé漢b".encode()
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            out = fill_middle.arrange(text, first, second, suffix_first)
            assert fill_middle.put_back(bytes(out), "spm" if suffix_first else "psm") == text
