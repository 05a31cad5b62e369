"""Relational tables over JDBC, with connection details from configuration.

Settings (session configuration, never code): ``spark.etlforge.jdbc.url``,
``.user``, ``.password``, ``.driver`` and ``.table.<name>`` to rename a
target table. Without a URL the jobs fall back to an embedded Derby
database in the shared output folder, which suits a single machine only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from etlforge.session import output_root

PREFIX = "spark.etlforge.jdbc."


def connection(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """The JDBC URL and connection properties configured for this session."""
    url = spark.conf.get(PREFIX + "url", None)
    if not url:
        folder = output_root(spark)
        if folder.startswith("file:"):
            # Embedded Derby takes a plain local path.
            folder = "/" + folder[len("file:"):].lstrip("/")
        url = f"jdbc:derby:{folder}/jdbc/etlforge;create=true"
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(PREFIX + key, None)
        if value:
            props[key] = value
    return url, props


def table_name(spark: SparkSession, default: str) -> str:
    return spark.conf.get(PREFIX + "table." + default, None) or default


def write_table(spark: SparkSession, df: DataFrame, table: str, mode: str = "overwrite",
                num_partitions: int | None = None) -> None:
    """Replace (or append to) a relational table. ``num_partitions`` bounds the
    number of concurrent connections the write opens."""
    url, props = connection(spark)
    if num_partitions:
        props = dict(props, numPartitions=str(num_partitions))
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_table(spark: SparkSession, table: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read a relational table; with a numeric ``partition_column`` and bounds
    the read is split into ``num_partitions`` parallel range queries."""
    url, props = connection(spark)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)
