"""Distributed list ranking and prefix sums over a linked list.

Ranking uses list contraction. Items are partitioned into blocks, and each run of consecutive items within
a block is ranked and collapsed into a single item. The shorter list is contracted again until one run
remains. Positions are then propagated back down with one join per level. Each level shrinks the list by at
least a third, so the total work is linear in the length of the list.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.rows import store
from termloom.plans.parallel import get_shuffle_parallelism, estimate_task_count
from termloom.plans.storage import materialize_with_stats

BLOCK_SIZE = 500_000

_RUNS = "id bigint, head bigint, offset bigint, next bigint, size bigint"
_MIN_ROWS_PER_TASK = 20_000


def rank_list(
    items: DataFrame, n_items: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``id`` and 0-based ``position`` for the ``n_items`` rows of one linked list ``items(id, next, home)``.

    ``next`` is the successor's id, or null for the tail. ``home`` is a locality key: items that share it start
    in the same block. It does not affect the result, but co-locating neighbours reduces the number of levels.
    A task holds about ``block_size`` items at a time, or one ``home`` group if that is larger.
    """
    n_blocks = max(
        math.ceil(n_items / block_size), get_shuffle_parallelism(items.sparkSession)
    )
    contracted = items.select("id", "next", F.lit(1).cast("long").alias("size"), "home")
    levels = []
    while True:
        blocks = contracted.withColumn(
            "home", F.pmod(F.xxhash64("home"), F.lit(n_blocks))
        ).groupBy("home")
        level = materialize_with_stats(
            blocks.applyInArrow(_contract_block, _RUNS),
            store,
            n_runs=F.count("size"),
            n_links=F.count("next"),
        )
        levels.append(level.frame)
        if n_blocks == 1 or not level.totals["n_links"]:
            break
        # Partition by the smaller of an item's hash and its successor's, which co-locates a third of linked pairs.
        item_hash, successor_hash = (
            F.xxhash64(F.lit(len(levels)), name) for name in ("id", "next")
        )
        heads = level.frame.where("size IS NOT NULL")
        contracted = heads.select(
            "id", "next", "size", F.least(item_hash, successor_hash).alias("home")
        )
        n_blocks = math.ceil(level.totals["n_runs"] / block_size)

    ranked = levels.pop().select("id", F.col("offset").alias("position"))
    for level in reversed(levels):
        head_positions = ranked.selectExpr("id AS head", "position")
        ranked = level.join(head_positions, "head").selectExpr(
            "id", "position + offset AS position"
        )
    return ranked


def prefix_sums(df: DataFrame, n_rows: int, **values: Column) -> DataFrame:
    """Add exclusive prefix sums of ``values`` to a materialized ``df`` with ``position`` in ``[0, n_rows)``."""
    bucket_size = math.ceil(
        max(n_rows, 1)
        / estimate_task_count(df.sparkSession, n_rows, _MIN_ROWS_PER_TASK)
    )
    df = df.withColumn("_stretch", F.expr(f"position div {bucket_size}"))

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    # There is one bucket per task, so the totals are small enough for a global window and a broadcast.
    totals = df.groupBy("_stretch").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_columns = (
        sum_preceding(F.col(name), Window.orderBy("_stretch")).alias(name)
        for name in values
    )
    bucket_offsets = totals.select(
        "_stretch", F.struct(*offset_columns).alias("_carried")
    )
    bucket_window = Window.partitionBy("_stretch").orderBy("position")
    sums = {
        name: F.col("_carried")[name] + sum_preceding(value, bucket_window)
        for name, value in values.items()
    }
    return (
        df.join(F.broadcast(bucket_offsets), "_stretch")
        .withColumns(sums)
        .drop("_stretch", "_carried")
    )


def _contract_block(block: pa.Table) -> pa.Table:
    """Compute each item's run ``head`` and ``offset``. Head rows also hold the run's ``next`` and ``size``."""
    ids = block["id"].combine_chunks()
    next_ids = block["next"].combine_chunks()
    sizes = block["size"].to_numpy()
    successor = pc.index_in(next_ids, ids).fill_null(-1).to_numpy()
    linked = np.flatnonzero(successor >= 0)
    tails = np.flatnonzero(successor < 0)

    head = np.arange(len(ids))
    offset = np.zeros(len(ids), np.int64)
    head[successor[linked]], offset[successor[linked]] = linked, sizes[linked]
    for _ in range(len(ids).bit_length()):
        head, offset = head[head], offset + offset[head]

    tail = np.full(len(ids), -1)
    tail[head[tails]] = tails
    tail = pa.array(tail, mask=tail < 0)
    columns = [
        ids,
        ids.take(head),
        offset,
        next_ids.take(tail),
        pa.array(offset + sizes).take(tail),
    ]
    return pa.table(columns, ["id", "head", "offset", "next", "size"])
