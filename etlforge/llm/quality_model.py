"""Quality classifier: ordinal regression on graded ratings of documents.

A text's features are the relative frequencies of its hashed byte trigrams and
the share of words that repeat the word before. One weight vector serves all
grades; ordered thresholds cut its score into them (a cumulative-link model):
P(grade > k) = sigmoid(score - threshold[k]). Hence each document gets an
expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.llm.corpus import byte_chunks, labelled_sample, read_table, utf8

HASH_BITS = 12
# Rated documents that a fit uses at most: for each grade, and in all. Each takes the driver 16 KB.
RATED_PER_GRADE = 1500
RATED_DOCS = 3000
STEPS = 150
# Trigrams added to a text's count, so that few trigrams weigh little.
PRIOR_TRIGRAMS = 60
# The repeat share stands for many trigrams that follow from it.
REPEAT_SCALE = 80
MIN_PROBABILITY = 0.5


@dataclass(frozen=True)
class OrdinalModel:
    """``grades`` in ascending order, one threshold between neighbours."""

    grades: tuple[float, ...]
    weights: np.ndarray
    repeat_weight: float
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """For each score, the probability of every grade above the lowest, or a better one."""
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def repeat_share(text: bytes) -> float:
    """Share of words that are equal to the word before."""
    words = text.split()
    return sum(map(eq, words, islice(words, 1, None))) / len(words) if words else 0.0


def _trigrams(joined: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash bucket for every byte position, and which positions begin a
    trigram within one text and its closing newline."""
    b = np.frombuffer(joined, np.uint8).astype(np.uint32)
    mixed = np.zeros(len(b), np.uint32)
    mixed[:-2] = b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35
    mixed ^= mixed >> 15
    inside = np.ones(len(b), bool)
    inside[starts[1:] - 1] = False
    inside[np.maximum(starts[1:] - 2, 0)] = False
    return (mixed * 0x2C1B3C6D) >> (32 - HASH_BITS), inside


def text_features(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Each text's trigram frequencies with its repeat share at the end."""
    for raw in map(utf8, texts):
        joined, starts = next(byte_chunks([raw]))
        bucket, inside = _trigrams(joined, starts)
        counts = np.bincount(bucket[inside], minlength=1 << HASH_BITS)
        yield np.append(counts / (counts.sum() + PRIOR_TRIGRAMS), repeat_share(raw)).astype(np.float32)


def text_scores(texts: Iterable[str | None], model: OrdinalModel) -> np.ndarray:
    """The model's score of each text; equals weights times features."""
    found = []
    repeats = []

    def seen() -> Iterator[bytes]:
        for text in map(utf8, texts):
            repeats.append(repeat_share(text))
            yield text

    for joined, starts in byte_chunks(seen()):
        bucket, inside = _trigrams(joined, starts)
        value = model.weights[bucket]
        value[~inside] = 0
        count = np.maximum(np.diff(starts) - 2, 0) + PRIOR_TRIGRAMS
        found.append(np.add.reduceat(value, starts[:-1], dtype=np.float64) / count)
    return np.concatenate([*found, []]) + model.repeat_weight * np.array(repeats)


def fit(features: np.ndarray, grades: np.ndarray, steps: int = STEPS, decay: float = 1e-3) -> OrdinalModel:
    """Fit by gradient descent (Adam) on the likelihood of the grades, with a
    penalty on large weights. Features are scaled by their root mean square."""
    levels = np.unique(grades)
    y = np.searchsorted(levels, grades)
    over = (y[:, None] > np.arange(len(levels) - 1)).astype(np.float64)
    scale = 1 / (np.sqrt(np.einsum("ij,ij->j", features, features) / len(features)) + 1e-4)
    scale[-1] *= REPEAT_SCALE
    x = features * (scale / np.sqrt(features.shape[1])).astype(np.float32)
    share = np.clip(over.mean(axis=0), 1e-3, 1 - 1e-3)
    first = np.log((1 - share) / share)
    # The first threshold, then the logarithms of the steps to the next ones.
    cuts = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    params = np.concatenate([np.zeros(x.shape[1]), cuts])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    width = x.shape[1]
    for step in range(1, steps + 1):
        w, cuts = params[:width], params[width:]
        thresholds = np.cumsum(np.append(cuts[:1], np.exp(cuts[1:])))
        error = (_sigmoid((x @ w.astype(np.float32))[:, None] - thresholds) - over) / len(y)
        by_cut = -error.sum(axis=0)[::-1].cumsum()[::-1]
        by_cut[1:] *= np.exp(cuts[1:])
        gradient = np.append(error.sum(axis=1).astype(np.float32) @ x + decay * w / len(w), by_cut)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    w = params[:width] * scale / np.sqrt(width)
    cuts = params[width:]
    thresholds = np.cumsum(np.append(cuts[:1], np.exp(cuts[1:])))
    return OrdinalModel(tuple(float(g) for g in levels), w[:-1].astype(np.float32), float(w[-1]), thresholds)


def train(docs: DataFrame, ratings: DataFrame, grade_col: str = "quality", per_grade: int = RATED_PER_GRADE,
          most: int = RATED_DOCS) -> OrdinalModel | None:
    """Fit on at most ``per_grade`` rated documents of each grade and ``most`` in all.
    Grades are any numbers. None where fewer than two of them have documents."""

    # As bytes, which the driver takes without a Python object for every number.
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([x.tobytes() for x in text_features(texts)], dtype=object)

    number = F.col(grade_col).cast("double")
    rated = labelled_sample(docs, ratings, number, per_grade, most=most)
    rows = rated.select("label", features("text")).collect()
    grades = np.array([r[0] for r in rows])
    if len(np.unique(grades)) < 2:
        return None
    model = fit(np.frombuffer(b"".join(r[1] for r in rows), np.float32).reshape(len(rows), -1), grades)
    # The sample has about as many documents of every grade; the ratings don't.
    counts = dict(ratings.groupBy(number.alias("grade")).count().where(F.col("grade").isin(*model.grades)).collect())
    rated_share = _odds_above([counts[g] for g in model.grades])
    sample_share = _odds_above([int((grades == g).sum()) for g in model.grades])
    return replace(model, thresholds=np.maximum.accumulate(model.thresholds + sample_share - rated_share))


def _odds_above(counts: list[int]) -> np.ndarray:
    """Log odds of being above each grade but the best."""
    up_to = np.cumsum(counts)[:-1]
    return np.log((sum(counts) - up_to) / up_to)


def grade(docs: DataFrame, model: OrdinalModel | None, wanted: float | None = None, text_col: str = "text",
          out: str = "rating") -> DataFrame:
    """All columns of ``docs`` and a struct ``out`` of ``expected_grade`` and
    ``tail_probability``, that of reaching the grade ``wanted`` (by default
    the second lowest of the model).

    Null and empty texts are scored as texts without trigrams. Without a model
    both fields are null. A column already named ``out`` is replaced.
    """
    if model is None:
        return docs.withColumn(out, F.lit(None).cast("struct<expected_grade:double,tail_probability:double>"))
    cut = next((i for i, g in enumerate(model.grades[1:]) if wanted is None or g >= wanted), len(model.grades) - 2)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            tails = model.tails(text_scores(texts, model))
            expected = model.grades[0] + tails @ np.diff(model.grades)
            yield pd.DataFrame({"expected_grade": expected, "tail_probability": tails[:, cut]})

    # Marked so that a filter on the result does not evaluate it a second time.
    return docs.withColumn(out, rate.asNondeterministic()(F.col(text_col)))


def select_good(docs: DataFrame, model: OrdinalModel | None, least: float = MIN_PROBABILITY) -> DataFrame:
    """The documents that probably reach the wanted grade, with their columns.
    Without a model all stay."""
    if model is None:
        return docs
    return grade(docs, model, out="rating of text").where(F.col("rating of text.tail_probability") >= least).drop("rating of text")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, probability of good quality and selection of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rated = grade(docs, train(docs, read_table(spark, data_dir, "labels")))
    tail = F.col("rating.tail_probability")
    return rated.select("doc_id", "rating.expected_grade", tail.alias("tail_probability"),
                        F.coalesce(tail >= MIN_PROBABILITY, F.lit(True)).alias("selected"))
