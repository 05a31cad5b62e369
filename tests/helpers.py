"""Test helpers: order-insensitive row comparison and landing-line tables."""

import datetime
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(a_rows, b_rows):
    a = sorted((tuple(norm(x) for x in r) for r in a_rows), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in b_rows), key=_key)
    return a == b


def lines_df(spark, lines, path="landing/x/file.csv"):
    """A table of lines as landing files arrive."""
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)],
                                 "path string, line_no bigint, line string")


def initial_plan(df):
    """The physical plan as text, as it is before the query runs."""
    return df._jdf.queryExecution().executedPlan().toString()
