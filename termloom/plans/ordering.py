"""Row ranking that avoids shuffling a whole table or group into a single partition.

Every ``order`` must be a total ordering, so that row numbers are deterministic across task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.plans.storage import materialize, materialize_with_stats

SortOrder = Sequence[Column | str]


def top_rows(
    frame: DataFrame, order: SortOrder, n: int | None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per group (all rows if ``n`` is ``None``) with a 1-based ``rank``.

    For a small ``n``, Spark limits each partition before the shuffle, so a group of any size sends
    at most ``n`` rows per task. Above the window group limit threshold, :func:`number_rows` is used instead.
    """
    if n is None:
        return number_rows(frame, order, by)
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    if n > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = number_rows(frame, order, by).where(F.col("rank") <= n)
        return numbered.withColumn("rank", F.col("rank").cast("int"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    if not by:
        return frame.orderBy(*order).limit(n).withColumn("rank", rank)
    return frame.withColumn("rank", rank).where(F.col("rank") <= n)


def number_rows(
    frame: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add a bigint column ``rank`` with the 1-based row number within each group.

    Rows are range-partitioned and sorted, so a large group spans many tasks. A row's number is its
    position within the group in its partition, plus the group's row count in earlier partitions.
    """
    partitioned = frame.repartitionByRange(*by, *order).sortWithinPartitions(
        *by, *order
    )
    indexed = materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = indexed.groupBy(*by, "_range").agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    with_offsets = (
        _add_group_offsets(indexed, partition_stats, by)
        if by
        else _add_partition_offsets(indexed, partition_stats)
    )
    return with_offsets.select(*frame.columns, F.expr("_place + _shift + 1 AS rank"))


def _add_group_offsets(
    indexed: DataFrame, partition_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    cumulative_count = F.sum("_size").over(Window.partitionBy(*by).orderBy("_range"))
    offset = (cumulative_count - F.col("_size") - F.col("_first")).alias("_shift")
    offsets = materialize_with_stats(
        partition_stats.select(F.struct(*by, "_range").alias("_span"), offset)
    )
    # Compare structs to make the join null-safe on the group keys.
    return indexed.join(
        offsets.broadcast_if_small(), F.struct(*by, "_range") == F.col("_span")
    )


def _add_partition_offsets(indexed: DataFrame, partition_stats: DataFrame) -> DataFrame:
    """Add offsets for ungrouped rows. There is only one per partition, so they are inlined as an array literal."""
    stats_by_partition = {
        row["_range"]: (row["_size"], row["_first"])
        for row in partition_stats.collect()
    }
    row_counts, first_ids = zip(
        *(
            stats_by_partition.get(i, (0, 0))
            for i in range(max(stats_by_partition, default=0) + 1)
        )
    )
    offsets = (
        f"{n_preceding - first_id}L"
        for n_preceding, first_id in zip(accumulate(row_counts, initial=0), first_ids)
    )
    return indexed.selectExpr("*", f"array({', '.join(offsets)})[_range] AS _shift")
