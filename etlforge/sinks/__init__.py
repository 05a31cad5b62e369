"""Writers. Every writer replaces its target by default, so rerunning a job
after a failure leaves the same outputs as one clean run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",",
              header: bool = False, **options) -> None:
    """Delimited text, one file per task. Spaces around values are kept."""
    options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"} | options
    df.write.mode(mode).options(sep=sep, header=str(header).lower(), **options).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """JSON lines, one file per task. Null fields are written, so that a column
    without any value is still there when the files are read."""
    df.write.mode(mode).options(**({"ignoreNullFields": "false"} | options)).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_catalog_table(df: DataFrame, name: str, path: str | None = None,
                        partition_by: list[str] | None = None, mode: str = "overwrite",
                        fmt: str = "parquet", max_rows: int | None = None) -> None:
    """Replace a catalog table, optionally partitioned. With ``path`` the table
    is external, stored in that shared folder. ``max_rows`` bounds the rows of a file."""
    writer = df.write.mode(mode).format(fmt)
    if max_rows:
        writer = writer.option("maxRecordsPerFile", max_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def write_single_file(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite",
                      header: bool = False) -> None:
    """Exactly one delimited file in ``path``.

    All upstream work runs in parallel; only the final write is funnelled
    into one task by a shuffle to a single partition (``repartition(1)``
    rather than ``coalesce(1)``, which would pull the upstream stages into
    that task too). Meant for exports sized for a single consumer.
    """
    write_csv(df.repartition(1), path, mode=mode, sep=sep, header=header)
