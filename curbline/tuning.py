"""Session settings that limit the size of a single task or broadcast.

They affect how work is partitioned, never the results of a job.
"""

import math

from pyspark.sql import SparkSession

TASK_ROWS = "spark.curbline.taskRows"
BROADCAST_BYTES = "spark.curbline.broadcastBytes"

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
# During a sort, plate reads take up about ten times their Parquet size.
_SORTABLE_SPLIT_BYTES = 32 * 1024 * 1024


def task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit above which a group, trace or graph is split."""
    return int(spark.conf.get(TASK_ROWS, "200000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(128 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_splits(spark: SparkSession) -> int:
    """Return the split count beyond which further splitting no longer reduces shuffle skew."""
    return 4 * max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and keeps tasks within `task_rows`.

    The result is capped at `get_max_splits`.
    """
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / task_rows(spark))
    )
    return min(num_tasks, get_max_splits(spark))


def get_sort_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep Parquet input splits small enough to sort without spilling."""
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        _SPLIT_BYTES: str(
            min(to_bytes(spark.conf.get(_SPLIT_BYTES)), _SORTABLE_SPLIT_BYTES)
        )
    }
