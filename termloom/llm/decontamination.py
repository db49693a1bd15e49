"""Detect benchmark contamination in training documents using approximate matching with a pigeonhole filter.

A document is contaminated if it has a span within ``k`` word edits of a benchmark item. If the item is split
into ``k + 1`` pieces, at least one must match exactly. The corpus is therefore scanned only for exact piece
matches, and edit distance is computed only around those hits. No match within the edit budget is missed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import (
    iter_chunk_slices,
    decode_utf8,
    get_segment_positions,
    encode_utf8,
)
from termloom.llm.columns import text_tag
from termloom.llm.edit_distance import find_closest_match
from termloom.llm.rows import filter_kept_documents, store
from termloom.llm.words import TokenizedTexts, WordSplitter, ngram_hashes
from termloom.plans.frames import get_sql_type, union_all
from termloom.plans.storage import materialize_with_stats

_CHUNK_BYTES = 1 << 19
_MAX_PROBE_WORDS = 8
_PREFILTER_BITS = 22


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 1,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find occurrences of ``benchmark(item_id, text)`` items in ``documents(doc_id, text)``.

    Words are case-insensitive runs of letters and digits. An item's edit budget is ``error_rate`` times its
    word count, rounded down, so short items must match exactly. By default every item with at least one word
    is searched for; raise ``min_words`` if short items cause false positives. The benchmark is broadcast in
    blocks of about ``block_bytes``, with one scan of the documents per block and no shuffle.

    Returns ``doc_id``, ``text_tag``, ``item_id``, ``distance``, ``start`` and ``end`` in code points, and the
    item's ``n_words``. Of adjacent or overlapping matches for an item, only the closest is reported, with ties
    going to the first. Null texts never match, and long texts are searched in full. Duplicate documents are
    each reported, while duplicate items are reported once. Other columns are ignored, and either input may
    be empty.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_words at least 1"
        )
    texts = documents.select(
        "doc_id", text_tag().alias("text_tag"), encode_utf8("text").alias("text")
    )
    items = materialize_with_stats(
        benchmark.select("item_id", encode_utf8("text").alias("text")).distinct()
    )
    n_blocks = max(math.ceil(items.n_bytes / block_bytes), 1)
    schema = (
        f"doc_id {get_sql_type(documents, 'doc_id')}, text_tag bigint, item_id {get_sql_type(benchmark, 'item_id')},"
        " distance bigint, start bigint, end bigint, n_words bigint"
    )

    def search_block(block_id: int) -> DataFrame:
        block_items = items.frame.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        words = WordSplitter(drop_punctuation=True)(decode_utf8(block_items["text"]))
        index = PieceIndex.of(words, error_rate, min_words)
        broadcast_index = documents.sparkSession.sparkContext.broadcast(
            (block_items["item_id"].combine_chunks(), *index)
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, *index_fields = broadcast_index.value
            return _scan_for_matches(batches, item_ids, PieceIndex(*index_fields))

        matches = store(texts.mapInArrow(scan_partition, schema))
        broadcast_index.destroy()
        return matches

    return union_all(map(search_block, range(n_blocks)))


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 1,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated``, matched ``item_ids`` and ``min_distance``.

    ``max_words`` is the word count of the longest matched item, which helps identify chance matches.
    """
    join_key = F.struct("doc_id", "text_tag").alias("key")
    match_summary = (
        find_contamination(documents, benchmark, error_rate, min_words)
        .groupBy(join_key)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("min_distance"),
            F.max("n_words").alias("max_words"),
        )
    )
    document_keys = documents.select("doc_id", text_tag().alias("text_tag")).select(
        join_key
    )
    return document_keys.join(match_summary, "key", "left").select(
        "key.doc_id",
        F.col("min_distance").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "min_distance",
        "max_words",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 1,
) -> DataFrame:
    """Drop the documents matched by :func:`find_contamination`, preserving all columns."""
    matches = find_contamination(documents, benchmark, error_rate, min_words)
    return filter_kept_documents(documents, matches.withColumn("kept", F.lit(False)))


class PieceIndex(NamedTuple):
    """Index of benchmark items: word hashes, edit budgets, pieces sorted by hash, and a prefilter (``sieve``)."""

    words: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    lengths: list[int]
    sieve: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(
        cls, items: TokenizedTexts, error_rate: float, min_words: int
    ) -> "PieceIndex":
        """Build the index by splitting each item into ``budget + 1`` pieces. Long pieces are indexed by prefix."""
        word_counts = np.diff(items.bounds)
        budgets = np.floor(np.round(word_counts * error_rate, 9)).astype(np.int64)
        n_pieces = np.where(word_counts >= min_words, budgets + 1, 0)
        item_idx, piece_idx = get_segment_positions(n_pieces)
        offsets = piece_idx * word_counts[item_idx] // n_pieces[item_idx]
        probe_lengths = np.minimum(
            (piece_idx + 1) * word_counts[item_idx] // n_pieces[item_idx] - offsets,
            _MAX_PROBE_WORDS,
        )

        distinct_lengths = np.unique(probe_lengths).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for n in distinct_lengths:
            hashes[probe_lengths == n] = ngram_hashes(items.hashes, n)[
                (items.bounds[item_idx] + offsets)[probe_lengths == n]
            ]
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> (64 - _PREFILTER_BITS)] = True
        order = np.argsort(hashes)
        return cls(
            items.hashes,
            items.bounds,
            budgets,
            distinct_lengths,
            prefilter,
            hashes[order],
            item_idx[order],
            offsets[order],
        )

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield the text index, item index, edit distance, start and end of each verified match."""
        for (text_idx, item_idx), alignments in self._hits(words).items():
            pattern = self.words[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ].tolist()
            max_distance = int(self.budgets[item_idx])
            for low, high in _merge_intervals(
                sorted(alignments), max_distance, len(pattern) + max_distance
            ):
                low = max(low, words.bounds[text_idx])
                high = min(high, words.bounds[text_idx + 1])
                if match := find_closest_match(
                    pattern, words.hashes[low:high].tolist(), max_distance
                ):
                    distance, start, end = match
                    yield text_idx, item_idx, distance, *words.span(
                        text_idx, low + start, low + end - 1
                    )

    def _hits(self, words: TokenizedTexts) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the candidate start positions, in words, implied by its piece hits."""
        hits = defaultdict(set)
        for n in self.lengths:
            ngrams = ngram_hashes(words.hashes, n)
            positions = np.flatnonzero(
                self.sieve.take((ngrams >> (64 - _PREFILTER_BITS)).view(np.int64))
            )
            starts, ends = (
                np.searchsorted(self.hashes, ngrams[positions], side)
                for side in ("left", "right")
            )
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            for text_idx, position, start, end in np.stack(
                [text_indices, positions, starts, ends], 1
            )[ends > starts].tolist():
                for piece_idx in range(start, end):
                    hits[text_idx, int(self.item[piece_idx])].add(
                        position - int(self.offset[piece_idx])
                    )
        return hits


def _merge_intervals(
    positions: list[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield the intervals ``[p - before, p + after)`` around sorted ``positions``, merging any that overlap."""
    first = last = positions[0]
    for position in positions:
        if position - before >= last + after:
            yield first - before, last + after
            first = position
        last = position
    yield first - before, last + after


def _scan_for_matches(
    batches: Iterator[pa.RecordBatch], item_ids: pa.Array, index: PieceIndex
) -> Iterator[pa.RecordBatch]:
    splitter = WordSplitter(drop_punctuation=True)
    for batch in batches:
        matches = [
            (chunk.start + text_idx, *match)
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
            for text_idx, *match in index.matches(
                splitter(decode_utf8(batch["text"][chunk]))
            )
        ]
        row_indices, item_indices, *match_columns = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        key_columns = [
            batch["doc_id"].take(row_indices),
            batch["text_tag"].take(row_indices),
            item_ids.take(item_indices),
        ]
        columns = [
            *key_columns,
            *map(pa.array, match_columns),
            np.diff(index.bounds)[item_indices],
        ]
        yield pa.record_batch(
            columns,
            ["doc_id", "text_tag", "item_id", "distance", "start", "end", "n_words"],
        )
