"""Delimited text lines to typed rows.

Landing files arrive as tables of lines (``path``, ``line_no``, ``line``). The
functions here validate each line against a declared schema and return typed
rows: one anchored regular expression checks the field count and the form of
the numeric fields, and Spark's CSV parser (``from_csv``, quoting disabled)
types the fields and flags values out of range. Both are JVM expressions, so
the parse runs inside whole-stage code generation and scales with the number
of input partitions.

A well-formed line has exactly as many fields as the schema; an empty field
is null; an integer field holds an optionally negative run of digits within
the type's range; a floating field holds a decimal number; text is kept
exactly as written.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlforge.functions.text import is_decimal_text, is_integer_text

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_RECORD = "_record"
CORRUPT_COLUMN = "_corrupt_record"
_DECIMAL_BODY = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def split_fields(line: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    return F.split(line, re.escape(sep), -1)


def line_pattern(schema: T.StructType, sep: str) -> str:
    """One anchored regular expression for a well-formed line: the exact
    field count, and digits (optional '-') or a decimal number in the
    numeric fields. Ranges are checked by the typed parse."""
    s = re.escape(sep)
    parts = []
    for f in schema.fields:
        if isinstance(f.dataType, _INTEGRAL):
            parts.append("(-?[0-9]+)?")
        elif isinstance(f.dataType, _FRACTIONAL):
            parts.append(f"({_DECIMAL_BODY})?")
        else:
            parts.append(f"[^{s}]*")
    return "^" + s.join(parts) + "$"


def _csv_options(sep: str) -> dict[str, str]:
    # No quoting: a quote or backslash is ordinary text.
    return {"sep": sep, "quote": "\u0000", "escape": "\u0000", "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def parse_record(line: Column, schema: T.StructType, sep: str) -> Column:
    """The line parsed by Spark's CSV parser under ``schema`` plus a corrupt
    record field, set when a value does not fit its type."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    return F.from_csv(line, with_corrupt.simpleString(), _csv_options(sep))


def _with_validation(lines: DataFrame, schema: T.StructType, sep: str,
                     line_col: str) -> DataFrame:
    line = F.col(line_col)
    rec = parse_record(line, schema, sep)
    valid = line.rlike(line_pattern(schema, sep)) & rec.getField(CORRUPT_COLUMN).isNull()
    return lines.withColumn(_RECORD, rec).withColumn("_valid", F.coalesce(valid, F.lit(False)))


def _typed_columns(schema: T.StructType) -> list[Column]:
    return [F.col(_RECORD).getField(f.name).alias(f.name) for f in schema.fields]


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",",
                    mode: str = "DROPMALFORMED", line_col: str = "line",
                    keep: tuple[str, ...] = (), bad_line: str | None = None) -> DataFrame:
    """Parse text lines under a declared schema.

    ``mode`` follows the Spark CSV reader: ``DROPMALFORMED`` drops bad lines,
    ``PERMISSIVE`` keeps them with invalid fields set to null, ``FAILFAST``
    makes the job fail on the first bad line. ``keep`` names input columns
    (such as ``path`` and ``line_no``) to carry in front of the parsed ones. In
    permissive mode ``bad_line`` names a last column with the text of bad lines.

    Each line is checked by one regular expression and parsed once by
    ``from_csv``; both are JVM expressions inside whole-stage code generation.
    """
    mode = mode.upper()
    carried = [F.col(c) for c in keep]
    if mode == "DROPMALFORMED":
        # The line regex is a plain filter; the parse then runs once per line
        # inside a generator that emits the record only when every value fits
        # its type (a filter on the parsed struct would be pushed below the
        # projection and parse each line twice).
        line = F.col(line_col)
        rec = parse_record(line, schema, sep)
        ok = lines.where(line.rlike(line_pattern(schema, sep)))
        return (ok.select(*carried, F.inline(F.filter(F.array(rec),
                                                      lambda r: r[CORRUPT_COLUMN].isNull())))
                  .drop(CORRUPT_COLUMN))
    parsed = _with_validation(lines, schema, sep, line_col)
    valid = F.col("_valid")
    if mode == "FAILFAST":
        where = F.coalesce(F.col("path"), F.lit("")) if "path" in lines.columns else F.lit("")
        failed = F.raise_error(F.concat(
            F.lit("Malformed record in "), where, F.lit(": "), F.col(line_col)))
        return (parsed.where(F.when(valid, F.lit(True)).otherwise(failed))
                      .select(*carried, *_typed_columns(schema)))
    if mode == "PERMISSIVE":
        fields = split_fields(F.col(line_col), sep)
        cols = []
        for i, f in enumerate(schema.fields):
            raw = F.get(fields, i)
            ok = F.lit(True)
            if isinstance(f.dataType, _INTEGRAL):
                ok = raw.rlike("^(-?[0-9]+)?$")
            elif isinstance(f.dataType, _FRACTIONAL):
                ok = raw.rlike(f"^({_DECIMAL_BODY})?$")
            typed = F.when(raw != "", raw.try_cast(f.dataType))
            cols.append(F.when(ok, typed).alias(f.name))
        if bad_line is not None:
            cols.append(F.when(~valid, F.col(line_col)).alias(bad_line))
        return parsed.select(*carried, *cols)
    raise ValueError(f"unknown parse mode: {mode}")


def malformed_lines(lines: DataFrame, schema: T.StructType, sep: str = ",",
                    line_col: str = "line") -> DataFrame:
    """The input lines (all their columns) that do not parse under ``schema``."""
    parsed = _with_validation(lines, schema, sep, line_col)
    return parsed.where(~F.col("_valid")).select(*lines.columns)


def split_positional(lines: DataFrame, names: list[str], sep: str,
                     empty_as_null: bool, line_col: str = "line",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Split lines into text fields named by position, dropping nothing.

    Positions past a line's last field are null; fields past the last name are
    ignored. With ``empty_as_null`` an empty field becomes null, otherwise it
    stays an empty string.
    """
    # Split inside a generator: a filter on the fields would otherwise be pushed
    # below the projection and split each line again for every field it tests.
    split = lines.select(*keep, F.explode(F.array(split_fields(F.col(line_col), sep))).alias("_fields"))
    cols = []
    for i, name in enumerate(names):
        raw = F.get("_fields", i)
        cols.append((F.when(raw != "", raw) if empty_as_null else raw).alias(name))
    return split.select(*keep, *cols)


def infer_delimited(lines: DataFrame, sep: str, line_col: str = "line") -> DataFrame:
    """Split lines into ``_c0.._cN`` and give each column the narrowest type
    (int, bigint, double, else string) that all its non-empty values fit.

    Like the CSV reader's ``inferSchema`` this costs one extra pass: a single
    aggregate computes the per-column type checks, then the typed projection runs.
    """
    fields = split_fields(F.col(line_col), sep)
    width = lines.agg(F.max(F.size(fields))).first()[0] or 0
    names = [f"_c{i}" for i in range(width)]
    split = split_positional(lines, names, sep, empty_as_null=True, line_col=line_col)
    fit_tests = []
    for n in names:
        c = F.col(n)
        missing = c.isNull()
        fit_tests += [
            F.bool_and(missing | is_integer_text(c, T.IntegerType())).alias(n + "_int"),
            F.bool_and(missing | is_integer_text(c, T.LongType())).alias(n + "_long"),
            F.bool_and(missing | (is_decimal_text(c) & c.try_cast("double").isNotNull()))
             .alias(n + "_double"),
            F.count(c).alias(n + "_count"),
        ]
    row = split.agg(*fit_tests).first() if names else None
    typed = []
    for n in names:
        if row[n + "_count"] == 0:
            dtype = T.StringType()
        elif row[n + "_int"]:
            dtype = T.IntegerType()
        elif row[n + "_long"]:
            dtype = T.LongType()
        elif row[n + "_double"]:
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        typed.append(F.col(n).try_cast(dtype).alias(n) if not isinstance(dtype, T.StringType)
                     else F.col(n))
    return split.select(*typed)
