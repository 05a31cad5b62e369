"""Whole-document JSON: one document per file, holding an array of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PARSED = "_records"


def parsed_array(doc: Column, schema: T.StructType) -> Column:
    """The records of a document that is one JSON array, else null.

    The parser stops at the end of the first value, so text after it would pass
    unseen. The document is therefore read as a field of an object that ends
    with a mark: only a complete document leads to the mark and to exactly the
    two fields.
    """
    framed = F.concat(F.lit('{"doc":'), doc, F.lit(',"end":true}'))
    whole = T.StructType([T.StructField("doc", T.ArrayType(schema)), T.StructField("end", T.BooleanType())])
    read = F.from_json(framed, whole, {"mode": "PERMISSIVE"})
    complete = read["end"] & (F.json_object_keys(framed) == F.array(F.lit("doc"), F.lit("end")))
    return F.when(complete, read["doc"])


def _parsed(docs: DataFrame, schema: T.StructType, doc_col: str) -> DataFrame:
    return docs.withColumn(_PARSED, parsed_array(F.col(doc_col), schema))


def json_records(docs: DataFrame, schema: T.StructType, doc_col: str = "doc",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of every valid JSON array document.

    The schema is declared, so no inference pass runs; fields absent from a
    document are null. Invalid documents give no rows (see
    :func:`invalid_documents`).
    """
    # A filter on the parsed document would parse it twice; null gives no rows anyway.
    return _parsed(docs, schema, doc_col).select(*[F.col(c) for c in keep], F.inline(F.col(_PARSED)))


def invalid_documents(docs: DataFrame, schema: T.StructType, doc_col: str = "doc") -> DataFrame:
    """Documents that are not a valid JSON array of records, with all their
    input columns (such as the file path)."""
    parsed = _parsed(docs, schema, doc_col)
    return parsed.where(F.col(_PARSED).isNull()).select(*docs.columns)


def read_json_documents(spark: SparkSession, paths: str | list[str],
                        schema: T.StructType | None = None,
                        mode: str = "PERMISSIVE") -> DataFrame:
    """Read files that each hold one whole JSON document.

    With no schema, Spark infers one whose columns are the union of the fields
    of all files. A whole-file document cannot be split, so parallelism comes
    from the number of files.
    """
    reader = spark.read.option("multiLine", "true").option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    paths = [paths] if isinstance(paths, str) else list(paths)
    return reader.json(paths)
