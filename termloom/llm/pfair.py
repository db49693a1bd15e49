"""Earliest-deadline-first Pfair schedules of arbitrary length, computed in parallel segments.

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, so after any
``t`` slots, each source's block count differs from ``w * t`` by less than one (Baruah et al., "Proportionate
progress", 1996).

No slot is idle, so the *backlog* (the number of queued blocks) always equals the number of released blocks
minus the number of elapsed slots. It can be computed up front; scheduling only determines which blocks stay
queued, namely those with the latest deadlines. At the start of a segment, only the latest block of each
source can be queued, and the minimum backlog since each of these was released determines which ones are.
Segments can therefore be scheduled independently, and together they match the sequential schedule exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.common import total
from termloom.plans.parallel import estimate_task_count
from termloom.plans.storage import materialize_with_stats

_MIN_SLOTS_PER_STRETCH = 256
_MIN_SLOTS_PER_TASK = 20_000
_BLOCK = ["deadline", "number", "block", "release"]


def pfair_schedule(allocations: DataFrame, n_slots: int) -> DataFrame:
    """Schedule the first ``n_slots`` slots for ``allocations(number, tickets)``, with sources numbered from 0.

    A source's weight is its fraction of the ticket total, which must be below 2**62. Arithmetic is exact, and
    ties go to the lower source number. Returns ``slot``, ``deadline``, ``number``, ``block`` and ``release``.
    The cost per slot grows with the number of sources.
    """
    allocations = materialize_with_stats(
        allocations.selectExpr("bigint(number) AS number", "tickets"),
        n_tickets=total("tickets"),
    )
    spark = allocations.frame.sparkSession
    n_sources = max(allocations.n_rows, 1)
    tickets = F.col("tickets")
    n_tickets = F.lit(max(allocations.totals["n_tickets"], 1))
    segment_size = max(_MIN_SLOTS_PER_STRETCH, 2 * n_sources)
    n_partitions = estimate_task_count(spark, n_slots, _MIN_SLOTS_PER_TASK)

    source_segments = spark.range(
        -(-n_slots // segment_size) * n_sources, numPartitions=n_partitions
    ).selectExpr(
        f"id % {n_sources} AS number", f"id div {n_sources} * {segment_size} AS start"
    )
    source_segments = source_segments.withColumn(
        "end", F.least(F.col("start") + segment_size, F.lit(n_slots))
    )
    block_bounds = (
        _multiply_divide(F.col(boundary), tickets, n_tickets, up=True) - 1
        for boundary in ("start", "end")
    )
    blocks = source_segments.join(
        allocations.broadcast_if_small(), "number"
    ).withColumn("block", F.explode(F.sequence(*block_bounds)))
    blocks = blocks.withColumns(
        {
            "release": _multiply_divide(F.col("block"), n_tickets, tickets, up=False),
            "deadline": _multiply_divide(
                F.col("block") + 1, n_tickets, tickets, up=True
            ),
        }
    )

    arrival = F.struct("release", "number", "backlog", F.struct(*_BLOCK).alias("block"))
    segments = (
        _with_backlogs(blocks.drop("tickets"))
        .repartition(n_partitions, "start")
        .groupBy("start", "end")
    )
    dequeue_order = _compute_dequeue_order(F.sort_array(F.collect_list(arrival)))
    n_segment_slots = (F.col("end") - F.col("start")).cast("int")
    scheduled = segments.agg(dequeue_order.alias("served")).select(
        "start", F.posexplode(F.slice("served", -n_segment_slots, n_segment_slots))
    )
    return scheduled.selectExpr("start + pos AS slot", "col.*")


def _multiply_divide(
    value: Column, multiplier: Column, divisor: Column, up: bool
) -> Column:
    """Compute ``value * multiplier / divisor`` without overflow, rounding up if ``up`` and down otherwise."""
    product = value.cast("decimal(18, 0)") * multiplier.cast("decimal(19, 0)")
    return F.call_function("div", product + divisor - 1 if up else product, divisor)


def _with_backlogs(blocks: DataFrame) -> DataFrame:
    """Add the ``backlog`` just before the next release. Carried-over blocks get the minimum since their release."""
    segment_window = Window.partitionBy("start")
    descending_window = segment_window.orderBy(F.desc("release"), F.desc("number"))
    later_rows, current_and_later_rows = (
        descending_window.rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (-1, 0)
    )
    is_in_segment = F.col("release") >= F.col("start")

    n_released = F.sum(F.when(is_in_segment, 1).otherwise(F.col("block") + 1)).over(
        segment_window
    ) - F.count_if(is_in_segment).over(later_rows)
    next_release = F.greatest(
        F.coalesce(F.lag("release").over(descending_window), "end"), "start"
    )
    blocks = blocks.withColumn("backlog", n_released - next_release)
    blocks = blocks.withColumn(
        "least_to_end", F.min("backlog").over(current_and_later_rows)
    )
    earlier_segments = (
        Window.partitionBy("number", "block")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks.withColumn(
        "backlog", F.least("backlog", F.min("least_to_end").over(earlier_segments))
    )


def _compute_dequeue_order(arrivals: Column) -> Column:
    """Return the blocks in dequeue order, draining a priority queue down to the backlog after each arrival."""

    def process_arrival(state: Column, arrival: Column) -> Column:
        queue = F.sort_array(F.array_append(state["queue"], arrival["block"]))
        n_queued = F.size(state["queue"]) + 1
        n_dequeued = F.greatest(n_queued - arrival["backlog"].cast("int"), F.lit(0))
        return F.struct(
            F.concat(state["served"], F.slice(queue, 1, n_dequeued)).alias("served"),
            F.slice(queue, n_dequeued + 1, n_queued).alias("queue"),
        )

    empty_array = F.array().cast(
        f"array<struct<{', '.join(f'{name} bigint' for name in _BLOCK)}>>"
    )
    initial_state = F.struct(empty_array.alias("served"), empty_array.alias("queue"))
    return F.aggregate(
        arrivals, initial_state, process_arrival, lambda state: state["served"]
    )
