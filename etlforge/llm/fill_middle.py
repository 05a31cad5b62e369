"""Fill-in-the-middle training texts, made by rotating blocks in place.

A text is cut twice at word borders. Marks go in front of the three parts, and
the parts then trade places: two neighbouring blocks are exchanged by reversing
each of them and then both together, which needs no second copy of the text.
The same rotations, run again from the marks, give back the exact text.

Cuts and forms come from a hash of the row's key, so every run makes the same.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.llm.corpus import read_table, utf8

# Shares in percent: texts that are transformed, and those of them that start with the suffix.
TRANSFORMED = 90
SUFFIX_FIRST = 20
PLAIN, PREFIX_FIRST_FORM, SUFFIX_FIRST_FORM = "plain", "psm", "spm"

_LETTER = np.zeros(256, bool)
_LETTER[np.r_[65:91, 97:123]] = True


class Marks(NamedTuple):
    """What stands in front of each part. No mark may hold another's start."""
    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"


def unit_starts(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text start: runs of the letters A to Z in any
    case, and single characters of any other kind."""
    codes = np.frombuffer(text, np.uint8)
    letter = _LETTER[codes]
    start = (codes & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def _exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Exchange the neighbours [start, border) and [border, end) by three reversals."""
    for low, high in ((start, border), (border, end), (start, end)):
        buffer[low:high] = buffer[low:high][::-1]


def arrange(text: bytes, first: int, second: int, suffix_first: bool, marks: Marks = Marks()) -> bytearray:
    """The text cut at two offsets, its parts marked and put in their new order."""
    buffer = bytearray(text)
    buffer[second:second] = marks.suffix
    buffer[first:first] = marks.middle
    buffer[0:0] = marks.prefix
    suffix_at = second + len(marks.middle) + len(marks.prefix)
    _exchange(buffer, 0 if suffix_first else first + len(marks.prefix), suffix_at, len(buffer))
    return buffer


def put_back(output: bytes, form: str, marks: Marks = Marks()) -> bytes:
    """The text that :func:`arrange` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    # The block that was moved to the front starts here and ends there.
    start, border = (0, buffer.find(marks.prefix)) if form == SUFFIX_FIRST_FORM else (
        buffer.find(marks.suffix), buffer.find(marks.middle))
    _exchange(buffer, start, border, len(buffer))
    suffix_at = len(buffer) - (border - start)
    del buffer[suffix_at:suffix_at + len(marks.suffix)]
    middle_at = buffer.find(marks.middle)
    del buffer[middle_at:middle_at + len(marks.middle)]
    del buffer[:len(marks.prefix)]
    return bytes(buffer)


def _draws(key: Column, seed: int) -> Column:
    """Four numbers below 2^32 from a hash of seed and key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)))


def transform(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", out: str = "fim", seed: int = 1,
              transformed: int = TRANSFORMED, suffix_first: int = SUFFIX_FIRST, marks: Marks = Marks()) -> DataFrame:
    """All columns of ``docs`` and a struct ``out``: ``output`` (the new text),
    ``form`` (plain, psm: prefix first, spm: suffix first), ``n_units``,
    ``prefix_chars`` and ``middle_chars`` (null for plain texts).

    Texts stay plain if they are null (then the output is empty), empty or hold
    one of the marks. Equal keys with equal texts get equal results. A column
    already named ``out`` is replaced.
    """

    @F.pandas_udf("output string, form string, n_units long, prefix_chars long, middle_chars long")
    def rearranged(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = []
        for text, (a, b, kind, order) in zip(texts, draws):
            text = utf8(text)
            starts = unit_starts(text)
            n = len(starts)
            if not text or any(m in text for m in marks) or kind % 100 >= transformed:
                rows.append((text.decode(), PLAIN, n, None, None))
                continue
            first, second = (int(starts[k]) if k < n else len(text) for k in sorted((a % (n + 1), b % (n + 1))))
            front = order % 100 < suffix_first
            rows.append((arrange(text, first, second, front, marks).decode(), SUFFIX_FIRST_FORM if front else PREFIX_FIRST_FORM,
                         n, _characters(text[:first]), _characters(text[first:second])))
        table = pd.DataFrame(rows, columns=["output", "form", "n_units", "prefix_chars", "middle_chars"])
        return table.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn(out, rearranged.asNondeterministic()(F.col(text_col), _draws(F.col(key_col), seed)))


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The original text, from a transformed one and its form."""

    @F.pandas_udf("string")
    def original(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([put_back(utf8(o), f, marks).decode() for o, f in zip(outputs, forms)], dtype=object)

    return original(output, form)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, part lengths and digests of every document's transformed and restored text."""
    fim = transform(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return fim.select("doc_id", F.col("fim.n_units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
                      F.sha2("fim.output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))
