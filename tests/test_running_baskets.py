"""Running totals, pairs, recommendations and versions against plain Python, on made-up rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from helpers import initial_plan
from etlforge.operators.baskets import item_pairs, recommend
from etlforge.operators.running import count_before, running_by_key
from etlforge.operators.versions import version_history


@pytest.fixture(scope="module")
def amounts(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2] + [7] * 9), n, rng.choice([None, 1.5, 2.0, -3.25])) for n in range(500)]
    return rows, spark.createDataFrame(rows, "k int, n int, amt double").repartition(7)


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_totals_continue_over_segments(amounts, keys):
    rows, df = amounts
    got = running_by_key(df, keys, [F.col("n")], "nth", {"total": "amt"}, {"before": "amt"}).collect()
    state, want = defaultdict(lambda: (0, 0.0, None)), []
    for k, n, amt in sorted(rows, key=lambda r: r[1]):
        count, total, last = state[k if keys else 0]
        want.append((k, n, amt, count + 1, total + (amt or 0), last))
        state[k if keys else 0] = want[-1][3:5] + (amt,)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_running_totals_of_an_empty_table(amounts):
    assert running_by_key(amounts[1].limit(0), ["k"], [F.col("n")], "nth", {"total": "amt"}).count() == 0


def test_count_before_gives_equal_values_equal_numbers(amounts):
    rows, df = amounts
    place = {None: -99.0}
    for r in count_before(df, "amt", F.col("amt").asc_nulls_first(), "worse").collect():
        assert r.worse == sum(place.get(a, a) < place.get(r.amt, r.amt) for _, _, a in rows)


@pytest.mark.parametrize("items_per_part", [500, 3])
def test_pairs_equal_plain_counts(spark, items_per_part):
    rng = random.Random(2)
    baskets = {o: {rng.choice("abcdefghij") for _ in range(rng.randrange(1, 9))} for o in range(30)} | {99: set("abcdefghij")}
    owned = spark.createDataFrame([(o, i) for o, b in baskets.items() for i in b], "o int, i string")
    want = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    assert {(r.item_a, r.item_b): r.both for r in item_pairs(owned, "o", "i", items_per_part).collect()} == want


def test_recommendations_follow_what_others_bought(spark):
    baskets = {o: {"tea", "pot"} for o in range(40)} | {o: {"ball", "net"} for o in range(40, 90)} | {
        90: {"tea"}, 91: {"ball"}, 92: {"tea", "pot", "ball", "net", "rare"}, 93: {"tea", "pot", "ball", "net"}}
    owned = spark.createDataFrame([(o, i) for o, b in baskets.items() for i in b], "o int, i string")
    found = defaultdict(list)
    for r in recommend(owned, "o", "i", 2, prior=1).orderBy("o", "rank").collect():
        found[r.o].append((r.i, r.score))
    assert found[90][0][0] == "pot" and found[91][0][0] == "net"
    assert 92 not in found and [i for i, _ in found[93]] == ["rare"]
    for o, rows in found.items():
        assert not {i for i, _ in rows} & baskets[o] and [s for _, s in rows] == sorted([s for _, s in rows], reverse=True)
        assert len(rows) == min(2, 5 - len(baskets[o]))


def test_recommendations_deal_out_owners_once(spark):
    owned = spark.createDataFrame([(o, i) for o in range(9) for i in "abcdef"[o % 3:o % 4 + 2]], "o int, i string")
    assert initial_plan(recommend(owned, "o", "i", 2)).count("Exchange hashpartitioning(o#") == 1


def test_versions_note_returns_to_earlier_states(spark):
    rows = [(1, "a", None, 1, 1), (1, "b", None, 1, 2), (1, "b", None, 2, 1), (1, "a", None, 3, 1), (1, "a", 5.0, 4, 1), (2, None, None, 4, 1)]
    df = spark.createDataFrame(rows, "id int, s string, amt double, day int, line int")
    got = version_history(df, "id", ["id", "s", "amt"], "day", [F.desc("line")]).orderBy("id", "version").collect()
    assert [tuple(r) for r in got] == [(1, "b", None, 1, 1, 3), (1, "a", None, 2, 3, 4), (1, "a", 5.0, 3, 4, None), (2, None, None, 1, 4, None)]
