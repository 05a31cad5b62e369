"""Toxicity scores by a string kernel that tolerates gaps inside words.

Two words are alike if they share subsequences of four letters, which need not
stand together: each occurrence counts ``DECAY`` to the power of the letters it
spans. So `i.d.i.o.t`, `idxiot` and a stem with another ending stay close to
the insult they were made from. A support vector machine learns from the words
of labelled documents. Its kernel is approximated from landmark words
(Nystroem), which lets the decision for a word be written as one sum over its
own subsequences: a lookup table scores any number of texts without comparing
them with the landmarks again.

A document's score comes from its most suspicious word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.llm.corpus import byte_chunks, labelled_sample, read_table, utf8
from etlforge.session import ensure_checkpoint_dir

LETTERS = 4
LONGEST_SPAN = 6
DECAY = 0.6
# Labelled documents that training uses for each label, at most.
LABELLED_DOCS = 1500
# Value of the likelihood ratio test from which a word counts as an insult. Where labels
# are too few for it, less is enough.
STANDS_OUT = 12
INSULTS, OTHER_WORDS, LIKE_INSULTS, LANDMARKS = 1500, 15_000, 5000, 240

# Offsets of a subsequence's letters after the first.
_OFFSETS = [o for o in combinations(range(1, LONGEST_SPAN), LETTERS - 1)]
_SPACES = b" \t\n\r\x0b\x0c"


def _letter_tables() -> tuple[bytes, bytes]:
    """A translation of bytes to letters or spaces, and the bytes to leave out.

    Digits become the letters they are written for. The bytes of letters
    outside ASCII fall into five classes, written as characters after `z`.
    """
    table = bytearray(b" " * 256)
    for c in range(26):
        table[97 + c] = table[65 + c] = 97 + c
    for digit, letter in zip(b"013457", b"oieast"):
        table[digit] = letter
    for c in range(128, 256):
        table[c] = 123 + c % 5
    keep = {*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ013457", *_SPACES, *range(128, 256)}
    return bytes(table), bytes(c for c in range(256) if c not in keep)


_TABLE, _DROPPED = _letter_tables()


def letters_of(text: str | None) -> bytes:
    """The text's letters and the spaces between its words."""
    return utf8(text).translate(_TABLE, _DROPPED)


@dataclass(frozen=True)
class WordStream:
    """Letters (1 to 31) of many texts in a row, with 0 between words."""

    codes: np.ndarray
    starts: np.ndarray  # of the texts, and the end
    words: np.ndarray  # first letter of every word
    lengths: np.ndarray


def word_stream(texts: Iterable[bytes]) -> Iterator[WordStream]:
    """Letters of texts from :func:`letters_of`, a few megabytes at a time.
    Letters that stand alone one after the other (`i d i o t`) become one word."""
    for joined, starts in byte_chunks(texts, gap=b"  "):
        codes = np.frombuffer(joined, np.uint8).astype(np.int32) - 96
        codes[codes < 0] = 0
        gap = np.concatenate([[True], codes == 0, [True]])
        alone = ~gap[1:-1] & gap[:-2] & gap[2:]
        between = np.zeros(len(codes), bool)
        between[1:-1] = alone[:-2] & alone[2:]
        if between.any():
            kept = ~between
            starts = np.concatenate([[0], np.cumsum(kept)])[starts]
            codes = codes[kept]
        letter = np.concatenate([[False], codes > 0, [False]])
        edges = np.flatnonzero(letter[1:] != letter[:-1])
        yield WordStream(codes, starts, edges[::2], edges[1::2] - edges[::2])


def _subsequences(stream: WordStream) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For every choice of gaps: first letters, index of the four letters, weight."""
    codes = stream.codes
    room = np.zeros(len(codes) + 1, np.int8)  # letters left in the word, up to the longest span
    for back in range(LONGEST_SPAN):
        fits = stream.lengths > back
        # The letter `back` places before a word's end has back + 1 letters left.
        room[stream.words[fits] + stream.lengths[fits] - 1 - back] = back + 1
    inside = np.repeat(stream.lengths > LONGEST_SPAN, stream.lengths)
    if inside.any():
        every = np.flatnonzero(codes > 0)
        room[every[inside & (room[every] == 0)]] = LONGEST_SPAN
    by_room = {span: np.flatnonzero(room >= span) for span in range(LETTERS, LONGEST_SPAN + 1)}
    for offsets in _OFFSETS:
        at = by_room[offsets[-1] + 1]
        index = codes[at]
        for o in offsets:
            index = (index << 5) | codes[at + o]
        yield at, index, DECAY ** (offsets[-1] + 1)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's vector if all its subsequences differ; the kernel divides by it."""
    square = np.zeros(len(lengths))
    for offsets in _OFFSETS:
        square += np.maximum(lengths - offsets[-1], 0) * DECAY ** (2 * offsets[-1] + 2)
    return np.sqrt(np.maximum(square, DECAY ** (2 * LETTERS)))


def word_values(stream: WordStream, table: np.ndarray) -> np.ndarray:
    """For every word, the sum over its subsequences in the table, by its norm."""
    if not len(stream.words):
        return np.zeros(0)
    sums = np.zeros(len(stream.codes), np.float32)
    for at, index, weight in _subsequences(stream):
        sums[at] += table[index] * np.float32(weight)
    return np.add.reduceat(sums, stream.words, dtype=np.float64) / _norms(stream.lengths)


# Value of a text with a short insult: that of a word well inside the insults' side.
SHORT_VALUE = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """``table``: value of each subsequence; ``short``: insults too short for the kernel,
    found as they are; ``slope`` and ``offset`` turn the highest word value of a text into
    a probability."""

    table: np.ndarray
    short: tuple[bytes, ...] = ()
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, peak: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * peak + self.offset, -500, 500)))

    def peaks(self, texts: pd.Series) -> np.ndarray:
        """The highest word value of each text."""
        letters = [letters_of(t) for t in texts]
        peak = highest_values(letters, self.table)
        if self.short:
            found = re.compile(rb"(?<!\S)(?:" + b"|".join(map(re.escape, self.short)) + rb")(?!\S)").search
            peak[[found(t) is not None for t in letters]] += SHORT_VALUE
        return peak


def highest_values(letters: Iterable[bytes], table: np.ndarray) -> np.ndarray:
    """The highest word value of each text, given by its letters; at least 0."""
    found = [np.zeros(0)]
    for stream in word_stream(letters):
        peak = np.zeros(len(stream.starts) - 1)
        text = np.searchsorted(stream.starts, stream.words, "right") - 1
        np.maximum.at(peak, text, word_values(stream, table))
        found.append(peak)
    return np.concatenate(found)


def _vectors(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel values of every word with every landmark."""
    (marks,) = list(word_stream([b" ".join(landmarks)]))
    columns, rows = [], len(words)
    streams = list(word_stream([b" ".join(words)]))
    owner = np.repeat(np.arange(len(landmarks)), marks.lengths)
    place = np.zeros(len(marks.codes), np.int64)
    place[marks.codes > 0] = owner
    scale = 1 / _norms(marks.lengths)
    tables = np.zeros((len(landmarks), 0), np.float32)
    found = [(place[at], index, weight) for at, index, weight in _subsequences(marks)]
    used = np.unique(np.concatenate([i for _, i, _ in found]))
    tables = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for own, index, weight in found:
        np.add.at(tables, (np.searchsorted(used, index), own), weight * scale[own])
    for stream in streams:
        values = np.zeros((len(stream.words), len(landmarks)), np.float32)
        word = np.zeros(len(stream.codes), np.int64)
        word[stream.codes > 0] = np.repeat(np.arange(len(stream.words)), stream.lengths)
        for at, index, weight in _subsequences(stream):
            slot = np.searchsorted(used, index)
            hit = used[np.minimum(slot, len(used) - 1)] == index
            np.add.at(values, word[at[hit]], tables[slot[hit]] * np.float32(weight))
        columns.append(values / _norms(stream.lengths)[:, None])
    vectors = np.concatenate(columns)
    assert len(vectors) == rows
    return vectors


def fit_words(insults: list[bytes], others: list[bytes], landmarks: int = LANDMARKS, steps: int = 40) -> np.ndarray:
    """Train on words (from :func:`letters_of`) and return the subsequence table.

    Half of the landmarks are insults, half other words, in the given order.
    Each insult is also learned with a letter put into it. The machine
    minimises the squared hinge loss; other words that it takes for insults
    get more weight in further fits.
    """
    marks = insults[: landmarks // 2] + others[: landmarks // 2]
    near = _vectors(marks, marks).astype(np.float64)
    values, axes = np.linalg.eigh((near + near.T) / 2)
    sure = values > 1e-3 * values.max()
    root = axes[:, sure] / np.sqrt(values[sure])
    spoiled = [w[: len(w) // 2] + bytes([97 + sum(w) % 26]) + w[len(w) // 2 :] for w in insults]
    insults = insults + spoiled
    x = _vectors(insults + others, marks) @ root
    x = np.column_stack([x, np.ones(len(x))])
    y = np.concatenate([np.ones(len(insults)), -np.ones(len(others))])
    weight = np.where(y > 0, 0.5 / len(insults), 0.5 / max(1, len(others)))
    w = np.zeros(x.shape[1])
    for _ in range(4):
        w = _newton(x, y, weight, w, steps)
        weight = np.where((y < 0) & (x @ w > -0.5), weight * 8, weight)
    beta = root @ w[:-1]
    (stream,) = list(word_stream([b" ".join(marks)]))
    owner = np.zeros(len(stream.codes), np.int64)
    owner[stream.codes > 0] = np.repeat(np.arange(len(marks)), stream.lengths)
    scaled = beta / _norms(stream.lengths)
    table = np.zeros(1 << (5 * LETTERS), np.float32)
    for at, index, factor in _subsequences(stream):
        np.add.at(table, index, factor * scaled[owner[at]])
    return table


def _newton(x: np.ndarray, y: np.ndarray, weight: np.ndarray, w: np.ndarray, steps: int, decay: float = 1e-4) -> np.ndarray:
    """Minimise weight * max(0, 1 - y x w)^2 + decay |w|^2."""
    for _ in range(steps):
        wrong = y * (x @ w) < 1
        part = x[wrong] * weight[wrong, None]
        after = np.linalg.solve(part.T @ x[wrong] + decay * np.eye(len(w)), part.T @ y[wrong])
        if np.allclose(after, w, atol=1e-7):
            break
        w = after
    return w


def _distinct_words(texts: pd.Series) -> pd.Series:
    """The text's words of two letters or more, each once."""
    found = []
    for text in texts:
        (stream,) = list(word_stream([letters_of(text)]))
        raw = (stream.codes + 96).astype(np.uint8).tobytes()
        found.append(sorted({raw[a : a + n].decode("latin-1") for a, n in zip(stream.words, stream.lengths) if n > 1}))
    return pd.Series(found, dtype=object)


def _fit_on_likely(bad: list[bytes], harmless: DataFrame) -> np.ndarray:
    """The subsequence table learned from insults and harmless words (``word``, ``c``
    documents)."""
    others = _collected(harmless.orderBy(F.xxhash64("word"), "word").limit(OTHER_WORDS))
    first = fit_words(bad, others)

    @F.pandas_udf("double")
    def value(batch: pd.Series) -> pd.Series:
        return pd.Series(highest_values((w.encode("latin-1") for w in batch), first))

    # Of all harmless words, those most like insults teach the final machine most.
    like = _collected(harmless.orderBy(F.desc(value("word") * F.log1p("c")), "word").limit(LIKE_INSULTS))
    return fit_words(bad, list(dict.fromkeys(like + others)))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_label: int = LABELLED_DOCS) -> ToxicityModel | None:
    """Learn from at most ``per_label`` toxic and as many other documents.

    A word of the toxic ones counts as an insult if it occurs in them far more
    often than chance allows (a likelihood ratio test over documents); words of
    the others are its counterparts. Returns None where a label has no
    documents or no word stands out: with one label missing there is nothing to learn,
    and every score is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = labelled_sample(docs, labels, (F.col(label_col) > 0).cast("int"), per_label).checkpoint()
    seen = dict(texts.groupBy("label").count().collect())
    toxic, clean = seen.get(1, 0), seen.get(0, 0)
    if not toxic or not clean:
        return None
    words = F.pandas_udf(_distinct_words, "array<string>")
    counts = (texts.select("label", F.explode(words("text")).alias("word")).groupBy("word")
              .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")).checkpoint())
    share = (F.col("t") + F.col("c")) / (toxic + clean)
    ratio = 2 * (_information(F.col("t"), share * toxic) + _information(F.col("c"), share * clean))
    # What a word reaches that a tenth of the toxic documents have and no other.
    reachable = 2 * max(2, toxic / 10) * math.log((toxic + clean) / toxic)
    # Short words are everywhere, so chance makes more of them stand out.
    short = F.length("word") < LETTERS
    least = F.when(short, 2).otherwise(1) * F.lit(min(STANDS_OUT, reachable) - 1e-9)
    insults = (counts.withColumn("ratio", ratio).where((F.col("ratio") >= least) & (F.col("t") * clean > 8 * F.col("c") * toxic))
               .orderBy(F.desc("ratio"), "word").limit(INSULTS).select("word"))
    harmless = counts.where(~short & F.expr("c > 0 and t <= 3 * c + 3"))
    found = _collected(insults)
    bad, brief = [w for w in found if len(w) >= LETTERS], tuple(w for w in found if len(w) < LETTERS)
    if not found:
        return None
    table = _fit_on_likely(bad, harmless) if bad else np.zeros(1 << (5 * LETTERS), np.float32)
    model = ToxicityModel(table, brief)

    @F.pandas_udf("double")
    def peak(batch: pd.Series) -> pd.Series:
        return pd.Series(model.peaks(batch))

    rows = texts.select("label", peak("text").alias("peak")).toPandas()
    slope, offset = _calibrate(rows["peak"].to_numpy(), rows["label"].to_numpy())
    return replace(model, slope=slope, offset=offset)


def _collected(words: DataFrame) -> list[bytes]:
    """The words of a limited selection."""
    return [r["word"].encode("latin-1") for r in words.collect()]


def _information(count: F.Column, expected: F.Column) -> F.Column:
    return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)


def _calibrate(peak: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, both labels weighing the same."""
    x = np.column_stack([peak, np.ones(len(peak))])
    weight = np.where(label > 0, 0.5 / (label > 0).sum(), 0.5 / (label == 0).sum())
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        w = w - np.linalg.solve(curve, x.T @ (weight * (p - label)) + 1e-4 * w)
    return float(w[0]), float(w[1])


def score(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and the probability ``out`` that a text is toxic.

    Null and empty texts are scored as texts without insults. Without a model
    every score is 0. A column already named ``out`` is replaced.
    """
    if model is None:
        return docs.withColumn(out, F.lit(0.0))

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.probability(model.peaks(texts)))

    # Marked so that a filter on the result does not evaluate it a second time.
    return docs.withColumn(out, toxicity.asNondeterministic()(F.col(text_col)))


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, limit: float = 0.5) -> DataFrame:
    """The documents scored below ``limit``, with their columns."""
    return score(docs, model, out="toxicity of text").where(F.col("toxicity of text") < limit).drop("toxicity of text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    ``held_out`` marks the documents whose labels were not used.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                     (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
