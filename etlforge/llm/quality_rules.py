"""Quality rules: a table of thresholds compiled into one projection.

``RULES`` bounds ratios of a text's measurements. The rules become one Spark
expression over the text column; no row leaves the executor's JVM and nothing
is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.llm.corpus import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Signs that prose uses at the end of some sentences, not after every word.
SHOUTS = "!?=~^_"
# Frequent words of English, German, French and Spanish.
STOP_WORDS = """the of and to in is that it for was with as by are be this on not or from
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le les et des en un une du dans que est pour qui par sur pas au
    el los que y del se las por con para su al lo no es""".split()


class Rule(NamedTuple):
    """``metric`` must lie between ``least`` and ``most`` in texts of at least
    ``from_words`` words; a bound of None is open."""

    metric: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("word_length", least=2.0, most=14.0),
    Rule("symbols_per_word", most=0.2),
    Rule("shouts_per_word", most=0.5),
    Rule("stop_word_share", least=0.05, from_words=40),
    Rule("repeated_line_share", most=0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]")),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Words in windows of ``width`` words that occur at least twice in the
    text. Windows are compared by 64-bit hashes."""
    def windows(codes: Column) -> Column:
        return F.transform(F.slice(codes, 1, F.greatest(F.size(codes) - (width - 1), F.lit(0))),
                           lambda code, at: F.xxhash64(code, *(F.get(codes, at + n) for n in range(1, width))))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda code, at: F.struct(code.alias("code"), at.alias("at"))))
        return let(ordered, lambda rows: let(F.array_sort(F.transform(F.filter(rows, lambda row, n: F.coalesce(
            row["code"] == F.get(rows, n + 1)["code"], F.lit(False)) | ((n > 0) & F.coalesce(
                row["code"] == F.get(rows, F.greatest(n - 1, F.lit(0)))["code"], F.lit(False)))),
            lambda row: row["at"])), lambda places: F.aggregate(F.transform(
                places, lambda place, n: F.least(F.coalesce(F.get(places, n + 1) - place, F.lit(width)), F.lit(width))),
                F.lit(0), lambda total, n: total + n)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: let(windows(codes), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))))


def measure(text: Column) -> Column:
    """A struct of the counts that the rules use, all ``bigint``."""
    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - count_characters(text, SPACES)).cast("long").alias("word_chars"),
            count_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            count_characters(text, SHOUTS).cast("long").alias("n_shouts"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(F.split(text, "\n")).cast("long").alias("n_lines"))

    return let(split_words(text), counts)


def passes(counts: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the counts keep every rule."""
    words = F.greatest(counts["n_words"], F.lit(1))
    metrics = {
        "word_length": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "shouts_per_word": counts["n_shouts"] / words,
        "stop_word_share": counts["n_stop_words"] / words,
        "repeated_line_share": counts["n_dup_lines"] / counts["n_lines"],
    }
    verdict = F.lit(True)
    for rule in rules:
        value = metrics[rule.metric]
        fits = F.lit(True)
        if rule.least is not None:
            fits &= value >= rule.least
        if rule.most is not None:
            fits &= value <= rule.most
        verdict &= fits | (counts["n_words"] < rule.from_words)
    return verdict


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", out: str = "quality") -> DataFrame:
    """All columns of ``docs`` and a struct ``out`` of the counts, ``base_failed``
    (too few words or too many repeated ones) and ``kept``.

    Null and empty texts have no words and fail. A column already named
    ``out`` is replaced.
    """
    # A name of its own for the counts, so that they are computed once.
    counts = "counts of text"
    measured = docs.withColumn(counts, measure(F.coalesce(F.col(text_col), F.lit(""))))
    c = F.col(f"`{counts}`")
    failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
    result = F.struct(f"`{counts}`.*", failed.alias("base_failed"), (~failed & passes(c, rules)).alias("kept"))
    return measured.withColumn(out, result).drop(counts)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = apply_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))
