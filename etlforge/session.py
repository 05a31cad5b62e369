"""Job-level settings read from the Spark session.

Jobs never create sessions. Settings that a deployment changes (run time,
output folder, JDBC target) are read from the session configuration so that
the same code runs unchanged on a laptop and on a cluster.
"""

from __future__ import annotations

import contextlib
import functools
import os
import tempfile
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

AS_OF_CONF = "spark.etlforge.asOf"
OUTPUT_DIR_CONF = "spark.etlforge.outputDir"
# Process-level fallbacks for runs whose session carries no settings.
AS_OF_ENV = "ETLFORGE_AS_OF"
CHECKPOINT_ENV = "ETLFORGE_CHECKPOINT_DIR"


def run_as_of(spark: SparkSession, as_of: str | datetime | None = None) -> str:
    """The job's logical run time as ``yyyy-MM-dd HH:mm:ss`` text.

    Resolved once per job so that every output of one run carries the same
    load date and time: the explicit argument, else the ``spark.etlforge.asOf``
    setting, else the ``ETLFORGE_AS_OF`` environment variable, else the
    current wall-clock time.
    """
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_ENV)
    if as_of is None:
        as_of = datetime.now()
    if isinstance(as_of, datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    return str(as_of)


def as_of_timestamp(as_of: str) -> Column:
    """A timestamp literal interpreted in the session time zone."""
    return F.lit(as_of).cast("timestamp")


def output_root(spark: SparkSession) -> str:
    """Shared folder that jobs write their outputs under.

    ``spark.etlforge.outputDir`` when set, else an ``etlforge-output`` folder in
    the cluster's ``spark.checkpoint.dir``. A node-local default is never
    invented: on a cluster every executor must see the same folder.
    """
    out = spark.conf.get(OUTPUT_DIR_CONF, None)
    if out:
        return out.rstrip("/")
    base = checkpoint_base(spark)
    return base + "/etlforge-output"


@functools.cache
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="etlforge-")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir`` (or,
    failing that, the SparkContext's folder or ``ETLFORGE_CHECKPOINT_DIR``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # SparkContext appends an application-specific sub-folder.
            base = current.rstrip("/").rsplit("/", 1)[0]
    if not base:
        base = os.environ.get(CHECKPOINT_ENV)
    if not base and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        # Driver and executors are one process: any folder is shared.
        base = _own_folder()
    if not base:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir or "
            f"{OUTPUT_DIR_CONF} to a location every executor can reach"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared checkpoint folder if it has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_base(spark) + "/rdd")


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str | None]):
    """Apply SQL settings for the duration of a block, then restore them.

    A value of ``None`` leaves that setting unchanged.
    """
    saved = {}
    for key, value in settings.items():
        if value is None:
            continue
        saved[key] = spark.conf.get(key, None)
        spark.conf.set(key, str(value))
    try:
        yield spark
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
