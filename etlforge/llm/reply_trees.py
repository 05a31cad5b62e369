"""Training conversations from reply trees.

People answer each other's messages, so a discussion is a tree, and each way from its
first message to an unanswered one is a conversation. Self-joins find these ways: every
message first knows the one it answers, then the one two above, four, eight and so on,
so the number of joins grows with the logarithm of the depth. Branches are ranked by the
mean score of their messages, and every chosen one is written as one text by a template.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlforge.llm.corpus import stored

# Larger trees are spread over tasks, which shuffles their texts twice instead of once.
LARGE_TREE = 100_000
# Stands for a null turn, and so comes first.
NO_TURN = -(2**62)


class Template(NamedTuple):
    """Control strings before a role, between role and text, and after the text.

    Where one occurs inside a role or text, a backslash is put after its first
    character, one more if some are there already; taking one away restores the text.
    """
    turn: str = "[INST]"
    says: str = "[/INST]"
    end: str = "</s>"

    def check(self) -> Template:
        """Raises ValueError for strings that could arise where text and control strings meet."""
        if any(first in c[1:] or "\\" in c or len(c) < 2 for first in {c[:1] for c in self} for c in self):
            raise ValueError("a control string's first character may occur in none of them again, and none may hold a backslash")
        return self

    def _between(self, slashes: str) -> re.Pattern:
        return re.compile("|".join(f"(?<={re.escape(c[0])}){slashes}(?={re.escape(c[1:])})" for c in self))

    def escape(self, text: str) -> str:
        return self._between(r"\\*").sub(lambda found: found[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._between(r"\\+").sub(lambda found: found[0][1:], text)

    def write(self, roles: list[str], texts: list[str], learned: str) -> tuple[str, list[int], list[int]]:
        """The conversation, and where the texts of the role ``learned`` start and end in it."""
        parts, starts, ends, size = [], [], [], 0
        for role, text in zip(roles, texts):
            before, body = self.turn + self.escape(role or "") + self.says, self.escape(text or "")
            if role == learned:
                starts.append(size + len(before))
                ends.append(starts[-1] + len(body))
            parts += (before, body, self.end)
            size += len(before) + len(body) + len(self.end)
        return "".join(parts), starts, ends

    def read(self, conversation: str) -> list[tuple[str, str]]:
        """Roles and texts of a written conversation."""
        turns = (t[len(self.turn):].split(self.says) for t in conversation.split(self.end)[:-1])
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def chain_of_turns(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Plain conversations as reply trees: ``rows`` with the columns ``tree``, ``message``
    and ``parent``, every turn answering the one before. Rows of the same turn share its
    place; a null turn comes first."""
    turn = F.coalesce(F.col(turn_col).cast("bigint"), F.lit(NO_TURN))
    earlier = Window.partitionBy("tree").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumns({"tree": F.col(conv_col), "message": turn})
                .withColumn("parent", F.max("message").over(earlier)))


def branches(replies: DataFrame, best: int | None = None) -> DataFrame:
    """Every message's places in the chosen ways from a first to an unanswered message:
    ``tree``, ``branch`` (1 for the best), ``score``, ``message`` and ``above`` (the
    number of messages below it on this way).

    ``replies`` has ``tree``, ``message``, ``parent`` and ``score``; null scores count as
    0, repeated rows once, with the smallest parent and the highest score. Rows without
    tree or message are left out. A null or unknown parent makes a first message. Messages that answer each other in a circle
    have no first one and give nothing. ``best`` keeps so many branches of a tree.
    """
    state = stored(replies.dropna(subset=["tree", "message"]).groupBy("tree", "message").agg(
        F.min("parent").alias("up"), F.coalesce(F.max("score"), F.lit(0)).cast("double").alias("total")).withColumn("n", F.lit(1)))
    parents = state.select("tree", F.col("up").alias("message"))
    done, climbing = state.where("up IS NULL"), state.where("up IS NOT NULL")
    levels, left = [], climbing.count()
    while left:
        above = state.select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("total").alias("t"), F.col("n").alias("m"))
        known = F.when(F.col("m").isNotNull(), F.col("up"))
        joined = stored(climbing.join(above, ["tree", "up"], "left").select(
            "tree", "message", known.alias("up"), "next", (F.col("total") + F.coalesce("t", F.lit(0.0))).alias("total"),
            (F.col("n") + F.coalesce("m", F.lit(0))).alias("n")))
        levels.append(joined.where("up IS NOT NULL").select("tree", "message", "up"))
        moved = joined.select("tree", "message", F.col("next").alias("up"), "total", "n")
        done, climbing = done.unionByName(moved.where("up IS NULL")), moved.where("up IS NOT NULL")
        state = done.unionByName(climbing)
        before, left = left, climbing.count()
        if left == before:  # only circles are left
            break
    score = F.col("total") / F.col("n")
    ends = done.join(parents, ["tree", "message"], "left_anti").withColumn("score", score)
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "message")
    ways = ends.select("tree", F.row_number().over(order).alias("branch"), "score", "message", F.lit(0).alias("above"))
    if best is not None:
        ways = ways.where(F.col("branch") <= best)
    for n, level in reversed(list(enumerate(levels))):
        higher = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message"), (F.col("above") + 2**n).alias("above")))
        ways = ways.join(level, ["tree", "message"], "left").select(
            "tree", "branch", "score", F.inline(F.array_compact(F.array(F.struct("message", "above"), higher))))
    return ways


def _gathered(messages: DataFrame, ways: DataFrame, by: list[str]) -> DataFrame:
    """Messages of each branch in order, dealt to tasks by the columns ``by``."""
    texts = messages.select("tree", "message", F.struct("role", "text").alias("turn"))
    together = texts.unionByName(ways.select("tree", "message", F.struct("branch", "score", "above").alias("place")), True)
    by_message = together.repartition(*by).groupBy("tree", "message").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), F.collect_list("place").alias("places"))
    placed = by_message.select("tree", "turns", F.inline("places"))
    turns = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("above", "turns")), asc=False), lambda m: m["turns"]))
    return placed.groupBy("tree", "branch").agg(F.first("score").alias("score"), turns.alias("turns"))


def format_branches(messages: DataFrame, best: int | None = None, template: Template = Template(), learned: str = "assistant",
                    large_tree: int = LARGE_TREE) -> DataFrame:
    """One row for every chosen branch: ``tree``, ``branch``, ``score``, ``text`` (the
    conversation by the template) and ``loss`` (start and end, in characters, of every
    text to learn from, those of the role ``learned``).

    ``messages`` has ``tree``, ``message``, ``parent``, ``role``, ``text`` and perhaps
    ``score``; for the ways taken see :func:`branches`. Rows with the same message
    stand one after the other, by role and text. Null roles and texts count as empty.
    """
    template.check()
    score = F.col("score") if "score" in messages.columns else F.lit(None).cast("double")
    ways = stored(branches(messages.select("tree", "message", "parent", score.alias("score")), best))
    # At most one tree for every ``large_tree`` places, so this table is small.
    large = stored(ways.groupBy("tree").count().where(F.col("count") > large_tree).select("tree"))
    if large.isEmpty():
        found = _gathered(messages, ways, ["tree"])
    else:
        small, big = ([t.join(F.broadcast(large), "tree", how) for t in (messages, ways)] for how in ("left_anti", "left_semi"))
        found = _gathered(*small, ["tree"]).unionByName(_gathered(*big, ["tree", "message"]))

    @F.pandas_udf("text string, starts array<int>, ends array<int>")
    def written(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([template.write(r, t, learned) for r, t in zip(roles, texts)], columns=["text", "starts", "ends"])

    done = found.withColumn("c", written.asNondeterministic()("turns.role", "turns.text"))
    return done.select("tree", "branch", "score", "c.text", F.arrays_zip(F.col("c.starts").alias("start"), F.col("c.ends").alias("end")).alias("loss"))


def read_turns(conversation: Column, template: Template = Template()) -> Column:
    """Roles and texts of a written conversation, as an array of structs."""

    @F.pandas_udf("roles array<string>, texts array<string>")
    def turns(conversations: pd.Series) -> pd.DataFrame:
        found = [template.read(c) for c in conversations]
        return pd.DataFrame({"roles": [[r for r, _ in c] for c in found], "texts": [[t for _, t in c] for c in found]})

    read = turns(conversation)
    return F.arrays_zip(read["roles"].alias("role"), read["texts"].alias("text"))


def read_learned(conversation: Column, loss: Column, template: Template = Template()) -> Column:
    """The texts under the loss mask, joined."""

    @F.pandas_udf("string")
    def learned(conversations: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series(["".join(template.unescape(c[a:b]) for a, b in zip(s, e)) for c, s, e in zip(conversations, starts, ends)],
                         dtype=object)

    return learned(conversation, loss["start"], loss["end"])
