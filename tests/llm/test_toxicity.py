"""Toxicity learned from made-up texts with made-up insults."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from etlforge.llm import toxicity

WORDS = "the river runs past old stone houses and of quiet fields where people in town walk to market every morning".split()


def table_of(spark, insults, n, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(30)]
        if i % 3 == 0:
            words[rng.randrange(30)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.mark.parametrize("insults,n", [(["blorgface", "snarkwit"], 30), (["zog"], 120), (["zog", "blorgface"], 300)])
def test_few_labels_and_short_insults(spark, insults, n):
    labelled = table_of(spark, insults, n)
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    rows = toxicity.score(table_of(spark, insults, 90, seed=2), model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in rows)


def test_word_values_equal_the_kernel_by_brute_force():
    def features(word):
        found = {}
        for at in combinations(range(len(word)), toxicity.LETTERS):
            span = at[-1] - at[0] + 1
            if span <= toxicity.LONGEST_SPAN:
                key = "".join(word[i] for i in at)
                found[key] = found.get(key, 0) + toxicity.DECAY**span
        return found

    words = ["idiot", "idxiot", "morning", "moron", "clownish", "abcdefgh"]
    got = toxicity._vectors([w.encode() for w in words], [w.encode() for w in words])
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            fa, fb = features(a), features(b)
            norm = np.prod([float(toxicity._norms(np.array([len(w)]))[0]) for w in (a, b)])
            assert got[i, j] == pytest.approx(sum(v * fb.get(k, 0) for k, v in fa.items()) / norm, rel=1e-4, abs=1e-6)


def test_odd_rows_missing_labels_and_no_checkpoint_folder(spark):
    labelled = table_of(spark, ["blorgface"], 60)
    assert toxicity.train(labelled, labelled.where("toxic = 0")) is None and toxicity.train(labelled.limit(0), labelled) is None
    model = toxicity.train(labelled, labelled)
    odd = spark.createDataFrame([(None, None, "mine"), (1, "", "mine"), (1, "", "mine"), (2, "x" * 100_000, "a"), (3, "BLORG-FACE!", "b")], "doc_id long, text string, toxicity string")
    assert [r.toxicity >= 0.5 for r in toxicity.score(odd.coalesce(1), model).collect()] == [False, False, False, False, True]
    assert toxicity.score(odd.limit(0), model).count() == 0 and toxicity.score(odd, None).agg(F.max("toxicity")).first()[0] == 0
    assert toxicity.drop_toxic(odd, model).count() == 4
