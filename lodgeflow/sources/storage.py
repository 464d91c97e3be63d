"""Where jobs write their tables.

Jobs write under the shared folder that the session names in
``spark.checkpoint.dir``, so that every executor can read what another wrote.
Each run writes under a fresh run folder, so concurrent runs never collide.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SUBDIR = "lodgeflow"


@functools.cache
def _single_machine_folder() -> str:
    return tempfile.mkdtemp(prefix="lodgeflow-")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session.

    A session that runs on this machine alone may leave the setting out and
    gets a folder of its own; on a cluster a missing setting is an error,
    because executors could not read each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.conf.get("spark.master", "")
    if master == "local" or master.startswith("local["):
        return _single_machine_folder()
    raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of a job (created by the first write)."""
    return os.path.join(shared_root(spark), WAREHOUSE_SUBDIR, job, uuid.uuid4().hex)


def write_and_reread(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Write a table as Parquet and read it back, which also cuts the lineage.

    A partitioned table is overwritten partition by partition (dynamic
    overwrite): writing rows of one month replaces that month only and leaves
    the other months as they are.  The table is read with the schema it was
    written with, so an empty one reads back as empty.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
