"""Find and remove repeated substrings with a partitioned, enhanced suffix array.

A corpus-wide suffix array is many times larger than the corpus, and most of its suffixes are not part of
any repeat. Instead, texts are split into short overlapping fragments such that identical substrings produce
fragments with the same anchors (:mod:`termloom.llm.fragments`). Fragments with a unique anchor are filtered
out by hash before their bytes are shuffled, and identical fragments are deduplicated and counted. The rest
are grouped by anchor, and each task scans the suffix array of its groups for maximal repeats
(:mod:`termloom.llm.suffix_array`). Oversized groups, such as one caused by a line that appears in a third
of all documents, are first split again using longer anchors.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.arrays import mix, encode_utf8, rebatch_by_key
from termloom.llm.columns import text_tag
from termloom.llm.fragments import FragmentSplitter
from termloom.llm.rows import store
from termloom.llm.spans import merge_overlapping_spans
from termloom.llm.suffix_array import maximal_repeats
from termloom.llm.whole_repeats import whole_repeats
from termloom.plans.parallel import get_shuffle_parallelism, estimate_task_count
from termloom.plans.storage import Measured, materialize_with_stats

_NO_ID = 2**63 - 1
_TEXT = ["doc", "tag"]
_PLACE = [*_TEXT, "start"]
_FRAGMENT = ["anchor", "content"]
_CUT = "offset bigint, length int, anchor bigint, content bigint, periodic boolean"
# Anchor length as a fraction of the window size, for each successive split.
_ANCHOR_SHARES = (0.32, 0.84, 1)
_SUFFIX_BYTES_PER_SCAN = 5 << 20
_MIN_BYTES_PER_TASK = 128 << 10
_PILOT_SHARE = 1 / 64
_BUSY_ANCHORS_PER_TASK = 16

# Selects which occurrences a scan emits, given each one's fragment index and other columns.
_RepeatSelector = Callable[[np.ndarray, dict[str, np.ndarray]], np.ndarray]


class _RepeatIndex(NamedTuple):
    """Positions of shared fragments, and the repeats in each distinct fragment along with its first position."""

    places: DataFrame
    repeats: DataFrame


def remove_repeats(
    documents: DataFrame, min_length: int = 100, group_size: int = 512
) -> DataFrame:
    """Remove from ``documents(doc_id, text)`` every ``min_length``-byte substring that also occurs earlier.

    Texts are compared as UTF-8 bytes, and matches never span texts. *Earlier* means in a document with a
    smaller integer id or at a smaller offset in the same document. Overlapping matches count, and matching
    uses the original input. ``group_size`` limits the fragments per anchor in a task; it does not affect
    the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the ``start`` and ``end`` of each
    maximal removed span), ``kept_bytes``, and ``kept_text``, in which partially removed characters become
    U+FFFD. Null texts are treated as empty, very long texts are split into overlapping chunks without losing
    matches, and null ids sort last. Different texts with the same id are ordered deterministically, while
    duplicate rows do not count as repeats of each other and get the same result. Other columns are ignored,
    and empty input returns an empty result.
    """
    texts = _prepare_texts(documents)
    index = _build_index(texts, min_length, group_size, _select_outermost)

    # A fragment is shorter than two repeats, so all repeats within it overlap.
    def bounding_span(condition: Column) -> Column:
        start = F.col("offset")
        end = F.col("offset") + F.col("length")
        return F.struct(
            F.min(F.when(condition, start)).alias("start"),
            F.max(F.when(condition, end)).alias("end"),
        )

    fragment_spans = index.repeats.groupBy(
        *_FRAGMENT, F.struct(*_PLACE).alias("first")
    ).agg(
        bounding_span(~F.col("is_earliest")).alias("at_first_place"),
        bounding_span(F.lit(True)).alias("elsewhere"),
    )
    # Spark applies skew join optimisation only if neither side ends in an aggregation.
    fragment_spans = store(fragment_spans)
    span = F.when(
        F.struct(*_PLACE) == F.col("first"), F.col("at_first_place")
    ).otherwise(F.col("elsewhere"))
    spans = index.places.join(fragment_spans, _FRAGMENT).select(
        *_TEXT,
        (F.col("start") + span["start"]).alias("start"),
        (F.col("start") + span["end"]).alias("end"),
    )
    merged_spans = merge_overlapping_spans(spans.where("start IS NOT NULL"), _TEXT)
    removed_spans = store(
        merged_spans.groupBy(*_TEXT).agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
        )
    )

    texts_with_spans = texts.join(removed_spans, _TEXT, "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    deduplicated = texts_with_spans.select(
        "doc_id",
        F.octet_length("bytes").cast("long").alias("n_bytes"),
        "removed",
        _remove_byte_ranges(F.col("bytes"), F.col("removed")).alias("kept_bytes"),
    )
    return deduplicated.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def find_maximal_repeats(
    documents: DataFrame, min_length: int = 100, group_size: int = 512
) -> DataFrame:
    """Find every maximal repeat of at least ``min_length`` bytes, with one row per occurrence.

    A repeat is maximal if extending it by a byte on either side would lose an occurrence. Fragments provide
    candidate start positions, from which repeats are extended through the full texts with no length limit.
    Occurrences may overlap, so a run of n identical bytes or a cluster of n near duplicates produces O(n^2) of them.

    Returns ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start`` in bytes. Duplicate rows
    count as one text; other edge cases are handled as in :func:`remove_repeats`.
    """
    texts = _prepare_texts(documents)
    index = _build_index(texts, min_length, group_size, _select_one_per_offset)
    candidates = store(index.repeats.select(*_FRAGMENT, "offset")).join(
        index.places, _FRAGMENT
    )
    starts = candidates.select(*_TEXT, F.expr("start + offset AS start"))
    doc_id = F.nullif("doc", F.lit(_NO_ID)).alias("doc_id")
    return whole_repeats(starts, texts, min_length).select(
        "repeat_id", "length", "n_occurrences", doc_id, "start"
    )


def _prepare_texts(documents: DataFrame) -> DataFrame:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    return documents.select(
        "doc_id",
        doc.alias("doc"),
        text_tag().alias("tag"),
        encode_utf8("text").alias("bytes"),
    )


def _build_index(
    texts: DataFrame, min_length: int, group_size: int, selector: _RepeatSelector
) -> _RepeatIndex:
    if min_length < 1 or group_size < 1:
        raise ValueError("min_length and group_size must be at least 1")
    min_anchor_size, *next_anchor_sizes = sorted(
        {max(round(fraction * min_length), 1) for fraction in _ANCHOR_SHARES}
    )
    positions = store(
        _find_shared_fragments(
            texts.select(*_TEXT, "bytes"), min_length, min_anchor_size
        )
    )

    fragments_by_text = (
        _deduplicate_fragments(positions.withColumn("copies", F.lit(1)), "length")
        .groupBy(*_TEXT)
        .agg(
            F.collect_list(
                F.struct(*_FRAGMENT, "copies", "periodic", "start", "length")
            ).alias("wanted")
        )
    )

    def attach_bytes(fragment: Column) -> Column:
        fragment_bytes = F.substring(
            "bytes", fragment["start"].cast("int") + 1, fragment["length"]
        )
        return fragment.withField("bytes", fragment_bytes).dropFields("length")

    fragments = (
        texts.select(*_TEXT, "bytes")
        .dropDuplicates(_TEXT)
        .join(fragments_by_text, _TEXT)
    )
    fragments = materialize_with_stats(
        fragments.select(*_TEXT, F.inline(F.transform("wanted", attach_bytes))), store
    )
    return _RepeatIndex(
        positions,
        _find_repeats(fragments, min_length, next_anchor_sizes, group_size, selector),
    )


def _find_shared_fragments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Find fragments with a recurring anchor, using one split of the texts and one shuffle of the hashes."""
    fragments = _salt_hot_fragments(texts, window, anchor_bytes).withColumnRenamed(
        "offset", "start"
    )
    with_counts = fragments.withColumn(
        "n", F.count("*").over(Window.partitionBy("anchor", "lane"))
    )
    return with_counts.where("n > 1 OR periodic OR lane IS NOT NULL").drop("n", "lane")


def _salt_hot_fragments(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return all fragments, salting hot anchors with the input partition id in ``lane``.

    Hot anchors are detected on a sample of the texts. They are already known to recur, so their fragments
    need not be co-located. The sample only affects partitioning, never which fragments are kept.
    """
    sample_counts = (
        _cut(texts.sample(_PILOT_SHARE, seed=0), window, anchor_bytes)
        .groupBy("anchor")
        .count()
    )
    max_hot_anchors = _BUSY_ANCHORS_PER_TASK * get_shuffle_parallelism(
        texts.sparkSession
    )
    hot_anchors = store(
        sample_counts.where("count > 1")
        .orderBy(F.desc("count"), "anchor")
        .limit(max_hot_anchors)
    )
    salt = F.when(F.col("count").isNotNull(), F.spark_partition_id())
    fragments = _cut(texts, window, anchor_bytes).join(
        F.broadcast(hot_anchors), "anchor", "left"
    )
    return fragments.withColumn("lane", salt).drop("count")


def _cut(strings: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split ``bytes`` into one row per fragment, passing the other columns through."""
    passthrough_schema = strings.drop("bytes").schema

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = FragmentSplitter(window, anchor_bytes)
        for batch in batches:
            fragments = splitter(batch["bytes"])
            source_rows = batch.drop_columns("bytes").take(fragments.pop("string"))
            yield pa.record_batch(
                [*source_rows.columns, *fragments.values()],
                [*source_rows.column_names, *fragments],
            )

    return strings.mapInArrow(
        split_batches,
        ", ".join(
            [
                *(f"{f.name} {f.dataType.simpleString()}" for f in passthrough_schema),
                _CUT,
            ]
        ),
    )


def _deduplicate_fragments(fragments: DataFrame, passthrough_col: str) -> DataFrame:
    """Return one row per distinct fragment, with its total ``copies`` and its first position."""
    distinct = fragments.groupBy(*_FRAGMENT, passthrough_col, "periodic").agg(
        F.sum("copies").alias("copies"), F.min(F.struct(*_PLACE)).alias("first")
    )
    return distinct.select(*_FRAGMENT, passthrough_col, "periodic", "copies", "first.*")


def _find_repeats(
    fragments: Measured,
    window: int,
    next_anchor_sizes: Sequence[int],
    group_size: int,
    selector: _RepeatSelector,
) -> DataFrame:
    """Return the ``repeat_id``, ``offset`` and ``length`` of each repeat in the distinct ``fragments``.

    Rows include the fragment's first position, and ``is_earliest`` flags repeats that first occur there.
    The recursion always terminates because an anchor as long as the window has only one fragment.
    """
    rows = fragments.frame
    n_partitions = estimate_task_count(
        fragments.frame.sparkSession, fragments.n_bytes, _MIN_BYTES_PER_TASK
    )
    hot_anchors = materialize_with_stats(
        rows.groupBy("anchor")
        .count()
        .where(F.col("count") > group_size)
        .select("anchor")
    )
    if not hot_anchors.n_rows or not next_anchor_sizes:
        return _scan_fragment_groups(rows, n_partitions, window, selector)
    normal_rows, hot_rows = (
        rows.join(hot_anchors.broadcast_if_small(), "anchor", how)
        for how in ("left_anti", "left_semi")
    )

    anchor_bytes, *next_anchor_sizes = next_anchor_sizes
    subfragments = _cut(
        hot_rows.select(F.struct("*").alias("whole"), "bytes"), window, anchor_bytes
    ).select(
        *_FRAGMENT,
        "periodic",
        F.struct("whole.anchor", "whole.content", "offset").alias("within"),
        F.expr("substring(whole.bytes, int(offset) + 1, length) AS bytes"),
        F.expr("whole.start + offset AS start"),
        *(f"whole.{name}" for name in (*_TEXT, "copies")),
    )
    subfragments = store(subfragments)
    subfragment_repeats = _find_repeats(
        materialize_with_stats(_deduplicate_fragments(subfragments, "bytes"), store),
        window,
        next_anchor_sizes,
        group_size,
        selector,
    )
    subfragment_repeats = subfragment_repeats.withColumn(
        "first", F.struct(*_PLACE)
    ).drop(*_PLACE)
    parent_repeats = subfragments.join(store(subfragment_repeats), _FRAGMENT).select(
        "within.anchor",
        "within.content",
        *_TEXT,
        (F.col("start") - F.col("within.offset")).alias("start"),
        "repeat_id",
        (F.col("within.offset") + F.col("offset")).alias("offset"),
        "length",
        (F.col("is_earliest") & (F.struct(*_PLACE) == F.col("first"))).alias(
            "is_earliest"
        ),
    )
    return _scan_fragment_groups(
        normal_rows, n_partitions, window, selector
    ).unionByName(parent_repeats)


def _scan_fragment_groups(
    fragments: DataFrame, width: int, window: int, selector: _RepeatSelector
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = max(_SUFFIX_BYTES_PER_SCAN // window**2, 1)
        return (
            _find_repeats_in_batch(batch, window, selector)
            for batch in rebatch_by_key(batches, "anchor", batch_size)
        )

    key_schema = ", ".join(f"{name} bigint" for name in (*_FRAGMENT, *_PLACE))
    partitioned = fragments.repartition(width, "anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        scan_partition,
        f"{key_schema}, repeat_id bigint, offset bigint, length bigint, is_earliest boolean",
    )


def _find_repeats_in_batch(
    fragments: pa.RecordBatch, window: int, selector: _RepeatSelector
) -> pa.RecordBatch:
    doc, tag, start, copies = (
        fragments[name].to_numpy() for name in (*_PLACE, "copies")
    )
    _, group_index, group_sizes = np.unique(
        fragments["anchor"], return_inverse=True, return_counts=True
    )
    is_isolated = (group_sizes[group_index] == 1) & ~np.asarray(fragments["periodic"])
    matches = maximal_repeats(
        fragments["bytes"].to_pylist(), copies > 1, window, is_isolated
    )
    repeat_index = np.repeat(np.arange(len(matches.lengths)), np.diff(matches.bounds))

    text_keys, text_rank = np.unique(np.rec.fromarrays([doc, tag]), return_inverse=True)
    position = text_rank[matches.string] << 32 | start[matches.string] + matches.offset
    earliest = np.minimum.reduceat(position, matches.bounds[:-1])
    repeat_id = np.zeros(len(earliest), np.uint64)
    for key_part in (
        text_keys["f0"][earliest >> 32],
        text_keys["f1"][earliest >> 32],
        earliest << 32 | matches.lengths,
    ):
        repeat_id = mix(repeat_id + key_part.view(np.uint64))

    columns = {
        "repeat_id": repeat_id.view(np.int64)[repeat_index],
        "offset": matches.offset,
        "length": matches.lengths[repeat_index],
        "is_earliest": position == earliest[repeat_index],
    }
    selected = selector(matches.string, columns)
    source_rows = fragments.select([*_FRAGMENT, *_PLACE]).take(matches.string[selected])
    selected_values = [values[selected] for values in columns.values()]
    return pa.record_batch(
        [*source_rows.columns, *selected_values], [*source_rows.column_names, *columns]
    )


def _select_one_per_offset(
    fragment: np.ndarray, repeats: dict[str, np.ndarray]
) -> np.ndarray:
    return np.unique(fragment << 32 | repeats["offset"], return_index=True)[1]


def _select_outermost(
    fragment: np.ndarray, repeats: dict[str, np.ndarray]
) -> np.ndarray:
    """Select one leftmost and one rightmost occurrence per ``(fragment, is_earliest)`` group."""
    n = len(fragment)
    group_key = 2 * fragment + repeats["is_earliest"]
    maxima = np.full((2, group_key.max(initial=0) + 1), np.iinfo(np.int64).min)
    for side_maxima, boundary in zip(
        maxima, (-repeats["offset"], repeats["offset"] + repeats["length"])
    ):
        np.maximum.at(side_maxima, group_key, boundary * n + np.arange(n))
    return np.unique(maxima[maxima > np.iinfo(np.int64).min] % max(n, 1))


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring(data, start.cast("int") + 1, (end - start).cast("int")).cast(
            "string"
        )

    starts = F.array_prepend(ranges["end"], F.lit(0).cast("long"))
    ends = F.array_append(ranges["start"], F.octet_length(data).cast("long"))
    return F.array_join(F.zip_with(starts, ends, slice_bytes), "").cast("binary")
