"""Access to the landing tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession


def landing_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
