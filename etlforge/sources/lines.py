"""Landing files as tables of lines, and selection of files by path."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.functions.text import glob_to_regex


def read_text_files(spark: SparkSession, paths: str | list[str],
                    path_glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Raw text files as a table of lines with the file they came from.

    ``path_glob`` keeps only files whose name matches (``pathGlobFilter``), so
    leftovers such as ``*.csv.tmp`` are never even opened. Line numbers are
    not tracked: text files are split across tasks.
    """
    reader = spark.read
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    paths = [paths] if isinstance(paths, str) else list(paths)
    return reader.text(paths).select(F.col("_metadata.file_path").alias("path"),
                                     F.col("value").alias("line"))


def lines_matching(lines: DataFrame, pattern: str, path_col: str = "path") -> DataFrame:
    """Lines of the files whose whole path matches a glob pattern."""
    return _of_paths(lines, [pattern], path_col, subpaths=False)


def lines_under(lines: DataFrame, paths: list[str], path_col: str = "path") -> DataFrame:
    """Lines of every file in any of the listed folders (globs allowed), read
    as one table."""
    return _of_paths(lines, [p.rstrip("/") for p in paths], path_col, subpaths=True)


def _of_paths(lines: DataFrame, patterns: list[str], path_col: str, subpaths: bool) -> DataFrame:
    """Lines whose path matches any of the globs. What a glob begins with is a
    filter of its own, by which Parquet skips row groups of other files."""
    path = F.col(path_col)
    begins = (path.startswith(re.split(r"[*?\[{]", p, maxsplit=1)[0]) for p in patterns)
    matches = (path.rlike(glob_to_regex(p, match_subpaths=subpaths)) for p in patterns)
    return lines.where(reduce(or_, begins, F.lit(False))).where(reduce(or_, matches, F.lit(False)))


def drop_header_lines(lines: DataFrame, header: str, line_col: str = "line") -> DataFrame:
    """Remove every line equal to the header text, including headers repeated
    inside files (files concatenated with their headers)."""
    return lines.where(F.col(line_col) != F.lit(header))


def read_delimited_files(spark: SparkSession, paths: str | list[str], schema, sep: str = ",",
                         mode: str = "DROPMALFORMED", header: str | None = None,
                         path_glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Delimited text files under a declared schema.

    The files are read as lines and parsed with the same rules as landing
    line tables (see ``etlforge.sources.delimited``), so malformed lines are
    checked on every field, not only the ones a query selects. ``header``
    names a header text to drop wherever it occurs.
    """
    from etlforge.sources.delimited import parse_delimited
    lines = read_text_files(spark, paths, path_glob=path_glob, recursive=recursive)
    if header is not None:
        lines = drop_header_lines(lines, header)
    return parse_delimited(lines, schema, sep, mode, keep=("path",)).drop("path")


def read_parquet_evolving(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parquet files whose columns changed over time, read as one table with
    the union of their columns (missing ones null)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("mergeSchema", "true").parquet(*paths)
