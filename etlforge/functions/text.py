"""Text validation and conversion helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str, dtype: T.DataType) -> Column:
    """True when the text is an optionally negative run of digits that fits
    ``dtype``. Unlike a cast, surrounding spaces and fractions are rejected."""
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & c.try_cast(dtype).isNotNull()


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain or exponent-form decimal number."""
    return _col(c).rlike(DECIMAL_PATTERN)


def whole_number(c: Column | str) -> Column:
    """The text as a ``bigint`` when it is digits only, else null.

    Used for durations stored as text: '', 'n/a' and '12.5' give null instead
    of failing the job.
    """
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def plain_number_text(c: Column | str, dtype: T.DataType) -> Column:
    """A number written as plain decimal text (never exponent notation).

    Integers print in decimal; doubles print the shortest plain decimal that
    reads back to the same value, without a fraction where it is zero.
    """
    c = _col(c)
    if not isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.cast("string")
    # Adding 0.0 turns -0.0 into 0.0.
    text = (c + F.lit(0.0).cast(dtype)).cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    # The point stands exponent + 1 digits after the first one's left side.
    large = F.when(F.length(digits) > exponent + 1, F.concat(F.substring(digits, F.lit(1), exponent + 1), F.lit("."),
                                                             F.substring(digits, exponent + 2, F.length(digits))))
    large = F.coalesce(large, F.rpad(digits, exponent + 1, F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    expanded = F.concat(sign, F.when(exponent < 0, small).otherwise(large))
    return F.when(text.contains("E"), expanded).otherwise(F.regexp_replace(text, r"\.0$", ""))


def glob_to_regex(pattern: str, match_subpaths: bool = False) -> str:
    """Translate a file glob (``*``, ``?``, ``[...]``, ``{a,b}``) to an anchored
    regular expression over '/'-separated paths."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            j = pattern.find("}", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                alts = pattern[i + 1:j].split(",")
                out.append("(" + "|".join(glob_to_regex(a)[1:-1] for a in alts) + ")")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    tail = "(/.*)?" if match_subpaths else ""
    return "^" + "".join(out) + tail + "$"
