"""The best row of every key, kept in Parquet and improved batch by batch.

A batch adds the rows that are better than what is stored, in a folder of its own;
nothing stored is rewritten. Readers take the best row of each key, so the table
doesn't depend on how rows were grouped, repeated or ordered, and a batch that was cut
off is simply run again. Rows that a batch replaced are stored with it, so that totals
can follow by adding and taking away.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlforge.operators.dedup import keep_first

# Keys of one folder. A batch is compared with the folders that its keys lie in.
KEYS_PER_FOLDER = 1 << 16
SIGN = "sign"


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What batches have written below ``path``, with their number; empty before the first."""
    schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write, or write again, what belongs to one batch."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch={batch}")


class BestRows:
    """A table at ``root`` with the first row in ``order`` of every non-null whole-number
    ``key``. ``schema`` has all columns that ``order`` uses; the order must be total."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, order: list[Column]):
        self.spark, self.root, self.schema, self.key, self.order = spark, root.rstrip("/"), schema, key, order

    def _stored(self) -> DataFrame:
        extra = [T.StructField(SIGN, T.IntegerType()), T.StructField("folder", T.LongType())]
        return read_batches(self.spark, self.root + "/rows", T.StructType(self.schema.fields + extra))

    def _best(self, rows: DataFrame) -> DataFrame:
        """The best row of every key. Rows are dealt out once, by the folder that they are
        written to, and sorted only there."""
        return keep_first(rows.repartition("folder"), ["folder", self.key], self.order)

    def read(self) -> DataFrame:
        """The best row of every key."""
        rows = self._stored().where(F.col(SIGN) == 1).select(*self.schema.fieldNames(), "folder")
        return self._best(rows).drop("folder")

    def add(self, rows: DataFrame, batch: int) -> DataFrame:
        """Take in a batch; returns the rows that became the best (``sign`` 1) and those
        they replaced (-1). Adding a batch again gives the same."""
        folder = F.floor(F.col(self.key) / KEYS_PER_FOLDER).alias("folder")
        changes = new = self._best(rows.select(*self.schema.fieldNames(), folder).where(F.col(self.key).isNotNull())).withColumn(SIGN, F.lit(1))
        known = self._stored().where((F.col("batch") < batch) & (F.col(SIGN) == 1)).drop("batch", SIGN)
        if not known.isEmpty():  # else there is nothing to compare with
            known = self._best(known.join(new.select("folder", self.key), ["folder", self.key], "left_semi"))
            both = known.withColumn(SIGN, F.lit(-1)).unionByName(new).repartition("folder")
            best = F.first(SIGN).over(Window.partitionBy("folder", self.key).orderBy(*self.order, SIGN))
            changes = both.withColumn("_best", best).where("_best = 1").drop("_best")
        write_batch(changes, self.root + "/rows", batch, ("folder",))
        return self._stored().where(F.col("batch") == batch).drop("batch", "folder")


FILES_SCHEMA = T.StructType([T.StructField("path", T.StringType())])


def unapplied(lines: DataFrame, root: str) -> DataFrame:
    """The lines of files that no run has applied to the table at ``root``."""
    applied = read_batches(lines.sparkSession, root + "/files", FILES_SCHEMA).select("path")
    return lines.join(applied, "path", "left_anti")


def merge_files(table: BestRows, lines: DataFrame, parse) -> None:
    """Merge the rows that ``parse`` finds in files not applied yet, all in one pass.

    The files are noted after their rows are written. A run that was cut off is repeated
    by the next one under the same number, so it neither loses nor repeats anything.
    """
    new = unapplied(lines, table.root)
    files = new.select("path").distinct()
    if files.isEmpty():
        return
    last = read_batches(table.spark, table.root + "/files", FILES_SCHEMA).agg(F.max("batch")).first()[0]
    batch = 0 if last is None else last + 1
    table.add(parse(new), batch)
    write_batch(files, table.root + "/files", batch)
