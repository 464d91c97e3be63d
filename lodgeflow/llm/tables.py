"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.sources.storage import new_run_dir, write_and_reread


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a new table in the session's shared folder.

    A step that reads them twice then computes them once, the plan stays
    short, and work lost with an executor restarts from files.
    """
    return write_and_reread(df, new_run_dir(df.sparkSession, name))


def dealt(df: DataFrame) -> DataFrame:
    """The same rows, to be joined by dealing both sides out by key.

    For a side that grows with the documents: without this, Spark sends it
    whole to every executor while it is small, and the plan changes once it is
    not.
    """
    return df.hint("merge")


def parallelism(spark: SparkSession) -> int:
    """Tasks to deal compute-heavy rows to: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
