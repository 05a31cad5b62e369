"""Applying a user's Python function to a column.

The function sees one value at a time, in Python's type for the column, while
values cross between the JVM and Python in Arrow batches. Prefer a native
column expression whenever one exists: any Python step leaves whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql import types as T


def apply_python(df: DataFrame, column: str, fn: Callable, return_type: T.DataType | str = "string",
                 out: str | None = None) -> DataFrame:
    """Add (or replace) ``out`` with ``fn`` applied to each value of
    ``column``. A null gives null; ``fn`` never sees it. Each result depends on
    its own value only: an integer stays one, whatever else is in the batch."""
    kind = T.DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    arrow_type = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def _apply(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else fn(v) for v in values.to_pylist()], arrow_type)

    return df.withColumn(out or column, _apply(F.col(column)))
