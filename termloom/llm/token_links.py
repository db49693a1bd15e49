"""Token co-occurrence counts between two vocabularies, computed over an aligned corpus.

Every A token in an alignment group is *linked* to every B token in that group. The link counts are used
to transfer embeddings or a teacher model's distribution from one vocabulary to the other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.alignment import Runs
from termloom.llm.arrays import sizes_to_bounds, get_segment_positions
from termloom.llm.rows import store
from termloom.plans.storage import Measured, materialize_with_stats
from termloom.settings import get_broadcast_limit

_ID_BITS = 21
_PAIR_BITS = 2 * _ID_BITS
_LONG_RUN_LENGTH = 64
_PAIRS_PER_FLUSH = 1 << 22
_BYTES_PER_PAIR = 48


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the linked ``(a_id, b_id)`` pairs in the output of :func:`~termloom.llm.alignment.align_tokens`.

    ``n_documents`` is the number of rows containing the link. ``is_best`` flags the most frequent link for
    each A id, including ties. Each task pre-aggregates its documents before the shuffle. Vocabularies of up
    to two million ids are supported.
    """
    partial_counts = aligned.select("alignment").mapInArrow(
        _count_link_batches, "pair bigint, n bigint"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("n_documents"))
    a_id = F.shiftright("pair", _ID_BITS)
    return counts.select(
        a_id.cast("int").alias("a_id"),
        (F.col("pair") % (1 << _ID_BITS)).cast("int").alias("b_id"),
        "n_documents",
        (
            F.col("n_documents") == F.max("n_documents").over(Window.partitionBy(a_id))
        ).alias("is_best"),
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each aligned document by the frequency of its links, using ``counts`` from :func:`count_links`.

    Returns ``row_id``, ``n_links``, ``n_best`` (the number of ``is_best`` links) and ``count_sum`` (the sum of
    ``n_documents`` over all links). Links missing from ``counts`` do not contribute to the last two, and documents
    without tokens get zeros. The most frequent pairs, up to the broadcast limit, use a map-side lookup. Only the
    remaining links are shuffled, and they are too rare to cause skew.
    """
    pair = (F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")).alias(
        "pair"
    )
    counts = materialize_with_stats(
        counts.select(pair, "n_documents", F.col("is_best").cast("long")), store
    )
    is_frequent = F.col("n_documents") >= _min_count_for_broadcast(counts)
    frequent_pairs = counts.frame.where(is_frequent).toArrow()
    has_rare = frequent_pairs.num_rows < counts.n_rows
    lookup = aligned.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_pairs.columns]
    )

    schema = "row_id bigint, n_links bigint, n_best bigint, count_sum bigint, rare array<struct<pair bigint, n bigint>>"
    scores = aligned.select("row_id", "alignment").mapInArrow(
        partial(_score_batches, lookup), schema
    )
    if not has_rare:
        return scores.drop("rare")
    scores = store(scores)
    rare = scores.select("row_id", F.inline("rare")).join(
        counts.frame.where(~is_frequent), "pair"
    )
    rare = rare.selectExpr(
        "row_id",
        "0L AS n_links",
        "n * is_best AS n_best",
        "n * n_documents AS count_sum",
    )
    grouped = scores.drop("rare").unionByName(rare).groupBy("row_id")
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("n_links", "n_best", "count_sum"))
    )


def _min_count_for_broadcast(counts: Measured) -> int:
    """Return the smallest power of two ``n`` such that pairs with ``n_documents >= n`` fit the broadcast limit."""
    capacity = get_broadcast_limit(counts.frame.sparkSession) // _BYTES_PER_PAIR
    if counts.n_rows > capacity:
        histogram = (
            counts.frame.groupBy(F.length(F.bin("n_documents"))).count().collect()
        )
        for n_bits, n_pairs in sorted(histogram, reverse=True):
            if (capacity := capacity - n_pairs) < 0:
                return 1 << n_bits
    return 1


def _extract_links(runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bit-packed id pairs, the link count of each pair, and the offsets of each alignment's pairs."""
    ids = (runs.codes >> 1).astype(np.int64)
    run_bounds = runs.edges
    token_counts = None
    sizes = np.diff(run_bounds)
    if sizes.max(initial=0) > _LONG_RUN_LENGTH:
        # A long run of one character can form a single group with few distinct tokens, so deduplicate before pairing.
        run_idx = np.repeat(np.arange(len(sizes)), sizes)
        unique_keys, token_counts = np.unique(
            run_idx << _ID_BITS | ids, return_counts=True
        )
        ids = unique_keys % (1 << _ID_BITS)
        sizes = np.bincount(unique_keys >> _ID_BITS)
        run_bounds = sizes_to_bounds(sizes)

    n_pairs = sizes[::2] * sizes[1::2]
    group_idx, position = get_segment_positions(n_pairs)
    a_offset, b_offset = np.divmod(position, sizes[1::2][group_idx])
    a_idx = run_bounds[:-1:2][group_idx] + a_offset
    b_idx = run_bounds[1::2][group_idx] + b_offset
    weights = (
        np.ones(len(a_idx), np.int64)
        if token_counts is None
        else token_counts[a_idx] * token_counts[b_idx]
    )
    return (
        ids[a_idx] << _ID_BITS | ids[b_idx],
        weights,
        sizes_to_bounds(n_pairs)[runs.first_groups],
    )


def _count_link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_pairs(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)), ["pair", "n"]
        )

    buffer = []
    for _, runs in (
        chunk for batch in batches for chunk in Runs.in_chunks(batch["alignment"])
    ):
        pairs, _, bounds = _extract_links(runs)
        keys = np.sort(
            np.repeat(np.arange(len(bounds) - 1) << _PAIR_BITS, np.diff(bounds)) | pairs
        )
        buffer.append(keys[np.diff(keys, prepend=-1) != 0] & (1 << _PAIR_BITS) - 1)
        if sum(map(len, buffer)) >= _PAIRS_PER_FLUSH:
            yield count_pairs(buffer)
            buffer = []
    if buffer:
        yield count_pairs(buffer)


def _score_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each row against the broadcast lookup table and collect its unmatched pairs."""
    known_pairs, n_documents, is_best = shared.value
    # Unmatched pairs get index -1, so append a zero sentinel to keep them from contributing to the scores.
    index, n_documents, is_best = (
        pd.Index(known_pairs),
        np.append(n_documents, 0),
        np.append(is_best, 0),
    )
    for batch in batches:
        for chunk, runs in Runs.in_chunks(batch["alignment"]):
            pairs, weights, bounds = _extract_links(runs)
            lookup_idx = index.get_indexer(pairs)
            sums = [
                np.diff(sizes_to_bounds(weights * factor)[bounds])
                for factor in (1, is_best[lookup_idx], n_documents[lookup_idx])
            ]

            unmatched = np.flatnonzero(lookup_idx < 0)
            row_idx = np.searchsorted(bounds, unmatched, "right") - 1
            keys, inverse = np.unique(
                row_idx << _PAIR_BITS | pairs[unmatched], return_inverse=True
            )
            link_counts = np.zeros(len(keys), np.int64)
            np.add.at(link_counts, inverse, weights[unmatched])
            offsets = np.searchsorted(
                keys >> _PAIR_BITS, np.arange(len(bounds))
            ).astype(np.int32)
            rare_pairs = pa.StructArray.from_arrays(
                [keys & (1 << _PAIR_BITS) - 1, link_counts], ["pair", "n"]
            )
            columns = [
                batch["row_id"][chunk],
                *sums,
                pa.ListArray.from_arrays(offsets, rare_pairs),
            ]
            yield pa.record_batch(
                columns, ["row_id", "n_links", "n_best", "count_sum", "rare"]
            )
