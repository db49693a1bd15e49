"""Helpers for tuning stage parallelism and running independent Spark actions concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_ACTIONS = 8
_FULL_TASK_FACTOR = 50
_MAX_TASK_FACTOR = 250
_MAX_WAVES = 16
_COPIES_PER_WAVE = 6
_MIN_BYTES_PER_WAVE = 1 << 30


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle on this cluster."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def estimate_task_count(
    spark: SparkSession, n_rows: int, min_rows_per_task: int
) -> int:
    """Estimate the number of tasks for a CPU-bound stage.

    Adaptive query execution sizes stages by bytes and would run these on too few cores.
    ``min_rows_per_task`` is the smallest workload that justifies a task. Available cores are filled first;
    more tasks are added as tasks grow, exceeding the configured parallelism if needed to bound task size.
    """
    n_cores = spark.sparkContext.defaultParallelism
    max_useful_tasks = math.ceil(n_rows / min_rows_per_task)
    soft_limit = max(get_shuffle_parallelism(spark), _MAX_WAVES * n_cores)
    n_waves = math.ceil(max_useful_tasks / _FULL_TASK_FACTOR / n_cores)
    return max(
        1,
        min(max_useful_tasks, n_waves * n_cores, soft_limit),
        math.ceil(max_useful_tasks / _MAX_TASK_FACTOR),
    )


def estimate_wave_count(table_bytes: int, replicated_bytes: float) -> int:
    """Estimate how many waves to shuffle replicated rows in, limiting disk usage to a few times the table size."""
    return max(
        1,
        math.ceil(
            replicated_bytes / max(_COPIES_PER_WAVE * table_bytes, _MIN_BYTES_PER_WAVE)
        ),
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan ahead of expensive processing if it has too few files to use every core.

    A compressed file or a Parquet row group is read by a single task. Input that already has
    enough parallelism is not shuffled.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() > 2 * n_cores or len(scan.inputFiles()) >= n_cores:
        return scan
    return scan.repartition(n_cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
