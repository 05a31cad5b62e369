"""Reply trees against a plain walk from the leaves up. All messages are made up."""

import random

import pytest

from etlforge.llm import reply_trees
from etlforge.llm.reply_trees import Template

FIELDS = "tree long, message string, parent string, role string, text string, score double, branch string"


def plain_branches(rows):
    """For each tree, its branches as (score, texts), best first."""
    by_tree = {}
    for tree, message, parent, role, text, score, _ in rows:
        by_tree.setdefault(tree, {})[message] = (parent, role, text, score or 0)
    found = {}
    for tree, messages in by_tree.items():
        ways = []
        for leaf in messages.keys() - {m[0] for m in messages.values()}:
            way, at = [], leaf
            while at in messages:
                way.append(messages[at])
                at = messages[at][0]
            ways.append((-sum(m[3] for m in way) / len(way), leaf, [(m[1] or "", m[2] or "") for m in way[::-1]]))
        found[tree] = [turns for _, _, turns in sorted(ways)]
    return found


@pytest.mark.parametrize("large_tree", [100_000, 20])
def test_branches_equal_plain_walk(spark, large_tree):
    rng = random.Random(8)
    rows = []
    for tree in range(6):
        for n in range([1, 5, 40, 70, 9, 30][tree]):
            parent = None if n == 0 else f"m{n - 1 if tree == 3 else rng.randrange(n)}"
            rows.append((tree, f"m{n}", parent, ["user", "assistant", None][n % 3], rng.choice(["a", "</s>", None, "é [\\INST]"]),
                         rng.choice([None, 0.5, 1.0, 4.0]), "mine"))
    rows += [(9, "x", "gone", "user", "answers an unknown one", 1.0, ""), (9, "y", "z", "user", "in a circle", 1.0, ""), (9, "z", "y", "user", "in a circle", 1.0, "")]
    found = {}
    for r in reply_trees.format_branches(spark.createDataFrame(rows, FIELDS), large_tree=large_tree).orderBy("tree", "branch").collect():
        found.setdefault(r.tree, []).append(Template().read(r.text))
        assert [Template().unescape(r.text[a:b]) for a, b in r.loss] == [t for role, t in found[r.tree][-1] if role == "assistant"]
    want = plain_branches([r for r in rows if r[4] != "in a circle"])
    assert found == want and sum(map(len, found.values())) > 30


def test_best_branch_repeats_and_empty_tables(spark):
    rows = [(1, "a", None, "user", "Q", 1.0, ""), (1, "b", "a", "assistant", "good", 3.0, ""), (1, "c", "a", "assistant", "bad", 0.0, ""),
            (1, "b", "a", "assistant", "good", 3.0, ""), (None, "b", "a", "assistant", "no tree", 3.0, "")]
    table = spark.createDataFrame(rows, FIELDS)
    (row,) = reply_trees.format_branches(table, best=1).collect()
    assert Template().read(row.text) == [("user", "Q"), ("assistant", "good"), ("assistant", "good")] and row.score == 2
    assert reply_trees.format_branches(table.limit(0)).count() == 0


def test_turns_as_a_chain(spark):
    rows = [(1, 7, "assistant", "third"), (1, None, "user", "first"), (1, 3, "user", "second b"), (1, 3, "user", "second a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = reply_trees.format_branches(reply_trees.chain_of_turns(table)).collect()
    assert [t for _, t in Template().read(row.text)] == ["first", "second a", "second b", "third"]


def test_escaping_round_trips():
    template, rng = Template(), random.Random(9)
    parts = ["[", "\\", "INST]", "/INST]", "<", "/s>", "[INST]", "</s>", "a", "\n", "é"]
    for _ in range(3000):
        roles, texts = (["".join(rng.choice(parts) for _ in range(rng.randrange(7))) for _ in range(3)] for _ in range(2))
        assert template.read(template.write(roles, texts, "user")[0]) == list(zip(roles, texts))
    with pytest.raises(ValueError):
        Template("<a>", "<b<", "<c>").check()
