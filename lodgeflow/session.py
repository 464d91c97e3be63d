"""Session settings the warehouse jobs are designed for.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns joins against small runtime results into broadcasts, and
splits skewed join partitions (one host holds about a tenth of all rows and
one area about a third).  Shuffle partition counts are sized from the input
so that each reducer handles roughly ``target_partition_bytes``.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

DEFAULT_TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = DEFAULT_TARGET_PARTITION_BYTES,
                           minimum: int = 8) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``; adaptive
    execution coalesces them at run time where the data turns out smaller."""
    return max(minimum, math.ceil(input_bytes / target_partition_bytes))


def warehouse_conf(input_bytes: int | None = None) -> dict[str, str]:
    """Spark settings for the warehouse jobs; ``input_bytes`` sizes the shuffles."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(DEFAULT_TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(DEFAULT_TARGET_PARTITION_BYTES // 2),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }
    if input_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    return conf


def warehouse_session(app_name: str = "lodgeflow", input_bytes: int | None = None,
                      extra: dict[str, str] | None = None) -> SparkSession:
    """A session (or the active one) configured with ``warehouse_conf``."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**warehouse_conf(input_bytes), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
