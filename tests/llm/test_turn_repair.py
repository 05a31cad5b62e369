"""Conversation repair against a search through all edits. All messages are made up."""

import itertools
import random
import re

from etlforge.llm import turn_repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def all_repairs(symbols):
    """(cost, edits) of every way to a sound order with at most two inserted messages in a row."""
    def step(rest, order, cost, edits):
        for inserted in range(3):
            for roles in itertools.product("ua", repeat=inserted):
                before, paid, done = order + "".join(roles), cost + 5 * inserted, edits + "I" * inserted
                if not rest:
                    if re.fullmatch("(s?(ua)+)?", before):
                        yield paid, done
                    continue
                if not re.match("^s?(ua)*u?$", before):
                    continue
                first, extra = rest[0], 5 if rest[0].isupper() else 0
                yield from step(rest[1:], before, paid + 2, done + "D")
                if first != "x":
                    yield from step(rest[1:], before + first.lower(), paid + extra, done + "K")
                    for role in "ua":
                        yield from step(rest[1:], before + role, paid + 1 + extra, done + "R")
    return min(step(symbols, "", 0, ""))


def test_cheapest_edits_equal_full_search():
    rng = random.Random(6)
    sequences = [""] + ["".join(rng.choice("xsuaoSUAO") for _ in range(rng.randrange(1, 5))) for _ in range(250)] + ["uaua", "uuaa", "suas"]
    assert turn_repair.Grammar().solve(sequences) == [all_repairs(s) for s in sequences]


def test_compression_changes_nothing():
    rng = random.Random(7)
    sequences = ["".join(rng.choice("xsuuuaaaoUA") for _ in range(rng.randrange(300))) for _ in range(60)] + ["ua" * 20_000, "u" * 999]
    shared, plain = turn_repair.Grammar(), turn_repair.Grammar(most_symbols=0)
    half = len(sequences) // 2
    assert shared.solve(sequences[:half]) + shared.solve(sequences[half:]) == plain.solve(sequences)
    assert len(shared.pairs) > 50 and not plain.pairs


def test_repair_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."),
            (2, 5, "user", None), (2, None, None, "Who?"), (2, 9, "assistant", "no end"),
            (3, 0, "system", "Be kind."), (3, 1, "user", "Go!"), (3, 4, "user", "On."),
            (None, 0, "user", "\t \n")]
    table = spark.createDataFrame([(*r, "mine") for r in rows], "conv_id long, turn long, role string, text string, conv string")
    found = {r.conv: r for r in turn_repair.repair(table).collect()}
    assert [tuple(found[1])[1:8], tuple(found[2])[1:8]] == [(0, 0, 1, 0, 1, 2, "KKD"), (3, 1, 0, 1, 1, 6, "DDD")]
    assert tuple(found[3])[1:8] == (2, 0, 0, 0, 1, 1, "KKR")
    assert [tuple(m) for m in found[3].messages] == [("system", "Be kind."), ("user", "Go!"), ("assistant", "On.")]
    assert found[None].messages == [] and found[None].audit == "D"
    assert turn_repair.repair(table.limit(0)).count() == 0
