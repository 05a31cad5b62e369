"""Repair of damaged conversations: the cheapest edits that restore the turn order.

A sound conversation is empty or has an optional system message and then pairs of
user and assistant messages. Every message becomes one symbol (its role and fault).
The symbols of many conversations are compressed by Re-Pair: the most frequent pair
becomes a new symbol, again and again. Each symbol has a min-plus matrix: the least
cost of getting from one place in the turn order to another, with the edits made. A
pair's matrix is the product of its halves', so it is computed once and shared by all
conversations that hold the pair.

Edits are written as a rope, halves joined by reference, and spelled out only for the
result. Spark groups the messages and applies the edits; Python sees symbols only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
# Symbols of one task's grammar. More only save time; messages outside all pairs count one by one.
GRAMMAR_SYMBOLS = 256
SPACES = r"\x20\x09-\x0D"

# Places in the turn order: at the start, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
# A message that has to go; then roles by initial, in upper case where the text is truncated.
_MUST_GO = "x"
_SYMBOLS = _MUST_GO + "suaoSUAO"


class Way(NamedTuple):
    """The cheapest edits between two places. ``rank`` orders the edits of all ways
    from one place as texts. It needs no texts: no way's edits are the beginning of
    another's, as all deal with the same messages and end with the last one's edit."""
    cost: int
    rank: int
    edits: object


# For each place, the ways to others.
Matrix = list[dict[int, Way]]


def _ranked(ways: dict[int, tuple[int, object, object]]) -> dict[int, Way]:
    """Ways from (cost, order, edits), ranked by order."""
    order = {place: n for n, place in enumerate(sorted(ways, key=lambda p: ways[p][1]))}
    return {place: Way(cost, order[place], edits) for place, (cost, _, edits) in ways.items()}


def _symbol_matrix(symbol: str) -> Matrix:
    """All ways to deal with one message, with messages inserted before it."""
    extra = TRUNCATED_COST if symbol.isupper() else 0
    role = symbol.lower()
    matrix = []
    for start in range(4):
        found: dict[int, list[tuple[int, str]]] = {}
        place = start
        for inserted in range(3):
            before, cost = "I" * inserted, INSERT_COST * inserted
            found.setdefault(place, []).append((cost + DELETE_COST, before + "D"))
            if role != _MUST_GO:
                after = _NEXT[place]
                found.setdefault(after, []).append((cost + ROLE_COST + extra, before + "R"))
                if role == _ROLE_NAMES[after][0]:
                    found[after].append((cost + extra, before + "K"))
                if role == "s" and place == _START:
                    found.setdefault(_SYSTEM, []).append((cost + extra, before + "K"))
            place = _NEXT[place]
        best = {p: min(ways) for p, ways in found.items()}
        matrix.append(_ranked({p: (cost, edits, edits) for p, (cost, edits) in best.items()}))
    return matrix


def _follow(ways: dict[int, Way], then: Matrix) -> dict[int, Way]:
    """Extend ways from one place by those of the next symbol. Edits differ between
    ways that end in different places, so cost and rank decide."""
    best: dict[int, tuple[int, int, int]] = {}
    for middle, way in ways.items():
        for end, step in then[middle].items():
            found = (way.cost + step.cost, way.rank, middle)
            if end not in best or found < best[end]:
                best[end] = found
    return _ranked({end: (cost, (rank, then[middle][end].rank), (ways[middle].edits, then[middle][end].edits))
                    for end, (cost, rank, middle) in best.items()})


def _spelled(rope: object) -> str:
    parts, rest = [], [rope]
    while rest:
        node = rest.pop()
        if isinstance(node, str):
            parts.append(node)
        else:
            rest += (node[1], node[0])
    return "".join(parts)


class Grammar:
    """Frequent pairs of symbols with their matrices; grows with the sequences it is given."""

    def __init__(self, most_symbols: int = GRAMMAR_SYMBOLS):
        self.matrices = [_symbol_matrix(s) for s in _SYMBOLS]
        self.pairs: list[tuple[int, int]] = []
        self.most = most_symbols

    def _replace(self, codes: np.ndarray, pair: tuple[int, int], symbol: int) -> np.ndarray:
        found = np.flatnonzero((codes[:-1] == pair[0]) & (codes[1:] == pair[1]))
        if pair[0] == pair[1] and len(found):
            # Of overlapping places, take every second one of each run.
            run_start = np.maximum.accumulate(np.where(np.diff(found, prepend=-2) > 1, found, 0))
            found = found[(found - run_start) % 2 == 0]
        codes = codes.copy()
        codes[found] = symbol
        return np.delete(codes, found + 1)

    def compress(self, sequences: Iterable[str]) -> list[list[int]]:
        """Each sequence in symbols of the grammar, which first takes in their frequent pairs."""
        text = "".join(s + "\n" for s in sequences)
        table = np.full(128, -1)
        table[[ord(s) for s in _SYMBOLS]] = range(len(_SYMBOLS))
        codes = table[np.frombuffer(text.encode(), np.uint8)]
        for n, pair in enumerate(self.pairs):
            codes = self._replace(codes, pair, len(_SYMBOLS) + n)
        while len(self.matrices) < self.most and len(codes) > 1:
            inside = (codes[:-1] >= 0) & (codes[1:] >= 0)
            counts = np.bincount((codes[:-1] * self.most + codes[1:])[inside])
            if not len(counts) or counts.max() < 4:  # a new matrix costs as much as four steps
                break
            left, right = divmod(int(counts.argmax()), self.most)
            self.pairs.append((left, right))
            self.matrices.append([_follow(ways, self.matrices[right]) for ways in self.matrices[left]])
            codes = self._replace(codes, (left, right), len(self.matrices) - 1)
        return _split_at_ends(codes.tolist())

    def solve(self, sequences: list[str]) -> list[tuple[int, str]]:
        """Least cost and edits (D, I, K, R) of each sequence; of equally cheap ones the first as text."""
        results = []
        for codes in self.compress(sequences):
            ways = {_START: Way(0, 0, "")}
            for code in codes:
                ways = _follow(ways, self.matrices[code])
            ends = []
            for place, way in ways.items():
                missing = {_SYSTEM: 2, _USER: 1}.get(place, 0)
                ends.append((way.cost + missing * INSERT_COST, way.rank, missing, way.edits))
            cost, _, missing, edits = min(ends, key=lambda e: e[:2])
            results.append((cost, _spelled(edits) + "I" * missing))
        return results


def _split_at_ends(codes: list[int]) -> list[list[int]]:
    """Sequences out of codes with -1 after each."""
    sequences: list[list[int]] = [[]]
    for code in codes:
        if code < 0:
            sequences.append([])
        else:
            sequences[-1].append(code)
    return sequences[:-1]


def _outcome(symbols: str, edits: str) -> tuple[list[int], list[str | None]]:
    """For every message of the repaired conversation, the number of the original one
    (-1 for an inserted one) and its new role (None: as it was)."""
    rows, roles, place, row = [], [], _START, 0
    for edit in edits:
        if edit != "D":
            system = edit == "K" and symbols[row] in "sS"
            place = _SYSTEM if system else _NEXT[place]
            rows.append(-1 if edit == "I" else row)
            roles.append(None if edit == "K" else _ROLE_NAMES[place])
        row += edit != "I"
    return rows, roles


def _cheapest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    grammar = Grammar()
    for sequences in batches:
        which, different = pd.factorize(sequences)
        solved = [(cost, edits, *_outcome(s, edits)) for s, (cost, edits) in zip(different, grammar.solve(list(different)))]
        yield pd.DataFrame([solved[i] for i in which], columns=["cost", "audit", "rows", "roles"])


def _fault(text: Column, copy: Column) -> Column:
    return (F.when(~F.coalesce(text, F.lit("")).rlike(f"[^{SPACES}]"), "blank").when(copy > 1, "duplicate")
             .when(~text.rlike(rf"[.!?][{SPACES}]*\z"), "truncated").otherwise(""))


def repair(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """One row for every conversation: ``conv``, the numbers of missing turns (``gaps``),
    of ``blank``, ``duplicate`` and ``truncated`` messages and of ``illegal`` neighbours,
    the least ``cost`` of a repair, its edits (``audit``: D delete, I insert, K keep, R
    change the role) and the repaired ``messages`` (role, text).

    Messages stand in order of turn, null first, then of role and text. Only a message's
    first fault counts: no text but white space, a repeat of an earlier message with the
    same role and text, no closing mark at the end. The first two have to go; keeping a
    truncated one costs extra. Roles count by their first letter; null and unknown ones
    can't be kept. Inserted messages are empty. Other columns are ignored. The texts are
    shuffled once; a conversation is one row of the result, so it has to fit a task.
    """
    rows = messages.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                           F.col(text_col).alias("text")).repartition("conv")
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    rows = rows.withColumn("copy", copy).withColumn("fault", _fault(F.col("text"), F.col("copy")))
    found = rows.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "fault"))).alias("m"))

    def number(fault: str) -> Column:
        return F.size(F.filter("m", lambda m: m["fault"] == fault)).cast("bigint").alias(fault)

    initial = F.transform("m", lambda m: F.coalesce(F.substring(m["role"], 1, 1), F.lit("")))
    turns = F.array_compact(F.col("m.turn"))
    gaps = F.array_max(turns) - F.array_min(turns) + 1 - F.size(F.array_distinct(turns))

    def symbol(m: Column) -> Column:
        role = F.substring(m["role"], 1, 1)
        known = F.when(role.isin("s", "u", "a"), role).otherwise("o")
        return (F.when(m["fault"].isin("blank", "duplicate"), _MUST_GO)
                 .when(m["fault"] == "truncated", F.upper(known)).otherwise(known))

    judged = found.withColumn("first", initial).select(
        "conv", "m", F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        number("blank"), number("duplicate"), number("truncated"),
        F.size(F.filter("first", lambda x, i: (i > 0) & ~F.concat(F.get("first", i - 1), x).isin("su", "ua", "au")))
         .cast("bigint").alias("illegal"),
        F.array_join(F.transform("m", symbol), "").alias("symbols"))
    cheapest = F.pandas_udf(_cheapest, "cost long, audit string, rows array<int>, roles array<string>")
    solved = judged.withColumn("r", cheapest.asNondeterministic()("symbols"))

    def message(row: Column, place: Column) -> Column:
        old = F.get("m", row)
        return F.struct(F.coalesce(F.get("r.roles", place), old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return solved.select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "r.cost", "r.audit",
                         F.transform("r.rows", message).alias("messages"))
