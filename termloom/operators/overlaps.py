"""Top-N set overlap search for query sets that intersect most of the candidate sets.

Joining such sets on their members yields one row per pair per shared member. Instead, both sides are
hash-partitioned into blocks, and each pair of blocks forms a tile. A task computes a tile's overlaps by matrix
multiplication and emits only the top matches, so the full set of pairs is never materialized as rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.common import total
from termloom.plans.frames import get_sql_type
from termloom.plans.ordering import top_rows
from termloom.plans.parallel import run_concurrently, estimate_task_count
from termloom.plans.storage import Measured, materialize_with_stats

MAX_MEMBERS = 100_000

_SETS_PER_BLOCK = 2_048
_MEMBERS_PER_BLOCK = 1_000_000
_MEMBERS_PER_MATMUL = 2_048


def find_top_overlaps(queries: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """For each query set, find up to ``n`` candidate sets with the largest non-empty intersection.

    Both inputs must have distinct ``id``, ``member`` rows, with at most ``MAX_MEMBERS`` per id. Returns ``id``,
    ``other``, ``n_shared`` and ``rank``. The counts are exact, and ties go to the lower id.
    """
    spark = queries.sparkSession
    id_type = get_sql_type(queries, "id")
    query_sets, candidate_sets = run_concurrently(
        spark,
        lambda: _collect_member_sets(queries),
        lambda: _collect_member_sets(candidates),
    )
    n_row_blocks = _count_blocks(query_sets)
    n_column_blocks = _count_blocks(candidate_sets)
    left = query_sets.frame.selectExpr(
        "*",
        _hash_block_sql(n_row_blocks, "row"),
        _all_blocks_sql(n_column_blocks, "column"),
    )
    right = candidate_sets.frame.selectExpr(
        "*",
        _all_blocks_sql(n_row_blocks, "row"),
        _hash_block_sql(n_column_blocks, "column"),
    )

    def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _top_overlaps_in_tile(query_block, candidate_block.sort_by("id"), n)

    n_tasks = estimate_task_count(spark, n_row_blocks * n_column_blocks, 1)
    left, right = (
        side.repartition(n_tasks, "row", "column").groupBy("row", "column")
        for side in (left, right)
    )
    tile_matches = left.cogroup(right).applyInArrow(
        process_tile, f"id {id_type}, other {id_type}, n_shared bigint"
    )
    return top_rows(tile_matches, [F.desc("n_shared"), "other"], n, by=["id"])


def _collect_member_sets(entries: DataFrame) -> Measured:
    sets = entries.groupBy("id").agg(F.collect_list("member").alias("members"))
    return materialize_with_stats(sets, n_members=total(F.size("members")))


def _count_blocks(sets: Measured) -> int:
    return max(
        math.ceil(sets.n_rows / _SETS_PER_BLOCK),
        math.ceil(sets.totals["n_members"] / _MEMBERS_PER_BLOCK),
        1,
    )


def _hash_block_sql(n_blocks: int, alias: str) -> str:
    return f"pmod(xxhash64(id), {n_blocks}) AS {alias}"


def _all_blocks_sql(n_blocks: int, alias: str) -> str:
    return f"explode(sequence(0L, {n_blocks - 1}L)) AS {alias}"


def _top_overlaps_in_tile(queries: pa.Table, candidates: pa.Table, n: int) -> pa.Table:
    counts = _count_shared(
        *(side["members"].combine_chunks() for side in (queries, candidates))
    )
    # Candidates are sorted by id, so their index breaks ties.
    sort_keys = np.arange(len(candidates)) - counts * len(candidates)
    cutoff = np.partition(sort_keys, n - 1)[:, n - 1 : n] if len(candidates) > n else 0
    rows, columns = np.nonzero((sort_keys <= cutoff) & (counts > 0))
    result_arrays = [
        queries["id"].take(rows),
        candidates["id"].take(columns),
        counts[rows, columns],
    ]
    return pa.table(result_arrays, ["id", "other", "n_shared"])


def _count_shared(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every left-right pair, processing members in chunks to bound memory."""
    common_members = left.flatten().unique()
    common_members = common_members.filter(pc.is_in(common_members, right.flatten()))

    def iter_indicator_chunks(sets: pa.ListArray) -> Iterator[np.ndarray]:
        set_indices = sets.value_parent_indices().to_numpy()
        member_indices = (
            pc.index_in(sets.flatten(), common_members).fill_null(-1).to_numpy()
        )
        for start in range(0, len(common_members), _MEMBERS_PER_MATMUL):
            in_chunk = (member_indices >= start) & (
                member_indices < start + _MEMBERS_PER_MATMUL
            )
            indicators = np.zeros(
                (len(sets), min(len(common_members) - start, _MEMBERS_PER_MATMUL)),
                np.float32,
            )
            indicators[set_indices[in_chunk], member_indices[in_chunk] - start] = 1
            yield indicators

    counts = np.zeros((len(left), len(right)), np.float32)
    for left_chunk, right_chunk in zip(
        iter_indicator_chunks(left), iter_indicator_chunks(right)
    ):
        counts += left_chunk @ right_chunk.T
    return counts.astype(np.int64)
