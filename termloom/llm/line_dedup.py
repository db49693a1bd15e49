"""Corpus-wide line deduplication using a single sort of line hashes.

Each line is mapped to a 128-bit hash, its document and its position. The rows are range-partitioned on all
three, so a very frequent line is spread over many tasks. Each task scans its partition in sorted order, sees
a line's first occurrence first, and only buffers the line's first few documents. Buffered occurrences of the
two lines at the partition boundaries are resolved in a small second pass. The result is a compressed bitmap
per document, computed without shuffling any text.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from termloom.functions.common import total
from termloom.llm import bitmaps
from termloom.llm.arrays import sizes_to_bounds, iter_chunk_slices, encode_utf8
from termloom.llm.bloom import join_sparse
from termloom.llm.columns import coalesce_empty
from termloom.llm.rows import packed, store, unpack_rows
from termloom.plans.frames import get_sql_type
from termloom.plans.parallel import estimate_task_count
from termloom.plans.storage import materialize_with_stats

_CHUNK_BYTES = 1 << 22
_MIN_LINES_PER_TASK = 20_000
_HASH = ["high", "low"]
_ORDER = [*_HASH, "doc_id", "doc_tag", "position"]


def compute_line_bitmaps(
    documents: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_chars: int = 1,
) -> DataFrame:
    """Compute a bitmap of the lines to keep for each document in ``documents(doc_id, text)``.

    Texts are split on line feeds. A line's deduplication key is the line with surrounding ASCII whitespace
    stripped and A to Z lowercased. If a key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents, all its lines are dropped, except that ``keep_first`` retains the first one in
    the document with the smallest id. The defaults therefore keep each non-blank line exactly once.

    Returns ``doc_id``, ``doc_tag`` (a hash of id and text), ``n_lines``, ``n_dropped`` and ``keep``, one bit
    per line in the format of :mod:`termloom.llm.bitmaps`. A null or empty text counts as one empty line, and
    texts are never truncated. Rows with the same id and text count as one document and produce one row. Rows
    that share only an id are separate documents, ordered by tag, and null ids sort first. Other columns are
    ignored, and empty input produces an empty result.
    """
    if min_documents < 1 or min_chars < 0:
        raise ValueError("min_documents must be positive and min_chars not negative")
    key_schema = f"doc_id {get_sql_type(documents, 'doc_id')}, doc_tag bigint"
    texts = documents.select(
        "doc_id", _hash_document().alias("doc_tag"), encode_utf8("text").alias("text")
    )
    hash_schema = f"{key_schema}, n_lines bigint, lines array<struct<high bigint, low bigint, position int>>"
    observation = Observation()
    hashed = texts.mapInArrow(partial(_hash_lines, min_chars), hash_schema)
    hashed = store(hashed.observe(observation, total("n_lines").alias("n_lines")))

    occurrences = hashed.select("doc_id", "doc_tag", F.inline("lines")).select(*_ORDER)
    n_partitions = estimate_task_count(
        documents.sparkSession, observation.get["n_lines"], _MIN_LINES_PER_TASK
    )
    scan_schema = (
        f"high bigint, low bigint, {key_schema}, position int, is_settled boolean"
    )

    def scan_partitions(partitioned: DataFrame, has_open_edges: bool) -> DataFrame:
        scan_fn = partial(_scan_occurrences, min_documents, keep_first, has_open_edges)
        return partitioned.sortWithinPartitions(*_ORDER).mapInArrow(
            scan_fn, scan_schema
        )

    first_pass = store(
        scan_partitions(
            occurrences.repartitionByRange(n_partitions, *_ORDER), has_open_edges=True
        )
    )
    boundary_pass = scan_partitions(
        first_pass.where("NOT is_settled").select(*_ORDER).repartition(*_HASH),
        has_open_edges=False,
    )
    dropped = (
        first_pass.where("is_settled")
        .unionByName(boundary_pass)
        .select("doc_id", "doc_tag", "position")
    )

    combined = dropped.unionByName(hashed.drop("lines"), allowMissingColumns=True)
    per_document = combined.groupBy("doc_id", "doc_tag").agg(
        F.max("n_lines").alias("n_lines"),
        F.sort_array(F.collect_set("position")).alias("dropped"),
    )
    compress_udf = F.udf(bitmaps.compress, "binary", useArrow=True)
    n_dropped = F.size("dropped").cast("long").alias("n_dropped")
    return per_document.select(
        "doc_id",
        "doc_tag",
        "n_lines",
        n_dropped,
        compress_udf("n_lines", "dropped").alias("keep"),
    )


def apply_bitmaps(documents: DataFrame, line_bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each document's ``text`` using its bitmap from :func:`compute_line_bitmaps`.

    Returns every row with ``n_lines`` (counted before filtering) and ``n_dropped`` added, replacing any columns
    with those names. Texts without a bitmap are unchanged, and null texts become empty. Only bitmaps that drop
    a line are joined, so no text is shuffled while they are small enough to broadcast. Otherwise, a Bloom
    filter keeps unchanged texts out of the shuffle.
    """
    bitmaps_with_drops = line_bitmaps.where("n_dropped > 0").select(
        F.struct("doc_id", "doc_tag").alias("key"), "n_dropped", "keep"
    )
    keyed = packed(
        documents,
        key=F.struct("doc_id", _hash_document().alias("doc_tag")),
        text=coalesce_empty("text"),
    )
    joined = join_sparse(
        keyed, materialize_with_stats(bitmaps_with_drops), "key", "left"
    )

    text = F.col("text")
    has_bitmap = F.col("keep").isNotNull()
    filtered_text = F.udf(_filter_lines, "binary", useArrow=True)(
        F.when(has_bitmap, text.cast("binary")), "keep"
    )
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return unpack_rows(
        joined,
        text=F.coalesce(filtered_text.cast("string"), text),
        n_lines=n_newlines.cast("long") + 1,
        n_dropped=F.zeroifnull("n_dropped"),
    )


def drop_duplicate_lines(
    documents: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_chars: int = 1,
) -> DataFrame:
    """Remove duplicate lines by running :func:`compute_line_bitmaps` followed by :func:`apply_bitmaps`."""
    return apply_bitmaps(
        documents, compute_line_bitmaps(documents, min_documents, keep_first, min_chars)
    )


def _hash_document() -> Column:
    return F.xxhash64("doc_id", coalesce_empty("text"))


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            digests = bytearray()
            positions = []
            line_counts = []
            key_counts = []
            for text in batch["text"][chunk].to_pylist():
                lines = text.lower().split(b"\n")
                start_offset = len(positions)
                for position, key in enumerate(map(bytes.strip, lines)):
                    if (
                        len(key) >= 4 * min_chars
                        or len(key.decode(errors="replace")) >= min_chars
                    ):
                        digests += hashlib.blake2b(key, digest_size=16).digest()
                        positions.append(position)
                line_counts.append(len(lines))
                key_counts.append(len(positions) - start_offset)

            hash_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            line_structs = pa.StructArray.from_arrays(
                [*hash_halves, pa.array(positions, pa.int32())], [*_HASH, "position"]
            )
            lines = pa.ListArray.from_arrays(
                sizes_to_bounds(key_counts).astype(np.int32), line_structs
            )
            doc_keys = batch[chunk].drop_columns("text")
            yield doc_keys.append_column(
                "n_lines", pa.array(line_counts)
            ).append_column("lines", lines)


def _scan_occurrences(
    min_documents: int,
    keep_first: bool,
    has_open_edges: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan sorted line occurrences and yield those to drop, marked ``is_settled``.

    An occurrence after its line's first ``min_documents`` documents is always dropped. With ``has_open_edges``,
    the first and last lines may span partitions, so their remaining occurrences are yielded as unsettled.
    """
    pending, is_at_boundary = None, has_open_edges
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        rows = rows.filter(_differs_from_previous(rows, *_HASH, "doc_tag", "position"))
        group_ids, is_past_threshold, is_dropped = _flag_duplicate_lines(
            rows, min_documents, keep_first
        )
        is_pending = ~is_past_threshold & (group_ids == group_ids[-1])
        is_unsettled = (
            ~is_past_threshold & ~is_pending & (group_ids == 0) & is_at_boundary
        )
        yield _with_settled_flag(rows, ~is_unsettled).filter(
            is_unsettled | is_dropped & ~is_pending
        )
        pending = rows.filter(is_pending)
        is_at_boundary = is_at_boundary and group_ids[-1] == 0
    if pending is not None:
        last_batch = _with_settled_flag(
            pending, np.full(len(pending), not has_open_edges)
        )
        yield (
            last_batch
            if has_open_edges
            else last_batch.filter(
                _flag_duplicate_lines(pending, min_documents, keep_first)[2]
            )
        )


def _flag_duplicate_lines(
    batch: pa.RecordBatch, min_documents: int, keep_first: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's 0-based hash group, whether it is past ``min_documents`` documents, and whether to drop it."""
    is_first = _differs_from_previous(batch, *_HASH)
    group_ids = np.cumsum(is_first) - 1
    is_new_document = is_first | _differs_from_previous(batch, "doc_tag")
    doc_ranks = np.cumsum(is_new_document)
    is_past_threshold = doc_ranks - doc_ranks[is_first][group_ids] >= min_documents
    is_frequent = np.bincount(group_ids, is_new_document)[group_ids] >= min_documents
    return group_ids, is_past_threshold, is_frequent & ~(is_first & keep_first)


def _differs_from_previous(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    values = np.stack([batch[name].to_numpy() for name in columns])
    return np.concatenate([[True], (values[:, 1:] != values[:, :-1]).any(0)])


def _with_settled_flag(batch: pa.RecordBatch, is_settled: np.ndarray) -> pa.RecordBatch:
    return batch.append_column("is_settled", pa.array(is_settled))


def _filter_lines(text: bytes | None, keep: bytes | None) -> bytes | None:
    if keep is None:
        return None
    lines = text.split(b"\n")
    return b"\n".join(
        line for run in bitmaps.iter_set_bit_runs(keep) for line in lines[run]
    )
