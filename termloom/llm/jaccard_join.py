"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning
(Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search", 2012).

1. Exact duplicates are reduced to one text with a MinHash signature. Texts that share a band are candidates.
2. A candidate pair's signatures are compared a few values at a time. The pair is pruned as soon as the
   posterior probability that it meets the threshold falls below a tolerance.
3. Only texts that still have a candidate are fetched, and their shingle sets are compared exactly.

Text pairs are never materialized as rows. Similar texts are partitioned into *cells* of bounded size, and a
task processes a *tile*: two cells that share a band. Each pair belongs to exactly one tile, and a tile emits
only one row per text. A skewed bucket, caused by near duplicates or a shared passage, would still need a
quadratic number of tiles, so it is split first (:mod:`termloom.llm.cores`).
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import iter_chunk_slices, decode_utf8, encode_utf8
from termloom.llm.columns import text_tag
from termloom.llm.components import connected_components
from termloom.llm.cores import compare_with_centers
from termloom.llm.minhash import (
    Scheme,
    exact_jaccard,
    prune_candidate_pairs,
    hash_shingles,
)
from termloom.llm.rows import join_totals, filter_kept_documents, store
from termloom.llm.words import WordSplitter
from termloom.operators.packed import to_list_array
from termloom.plans.frames import get_sql_type
from termloom.plans.storage import materialize_with_stats

_CHUNK_BYTES = 1 << 19
_SHINGLES_PER_CELL = 250_000


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-5,
    cell_size: int = 256,
) -> DataFrame:
    """Match and cluster ``documents(doc_id, text)`` whose shingle sets have a similarity of at least ``threshold``.

    Words are split on whitespace and compared case-insensitively. There are no false positives. At the
    threshold, the false negative rate is a few times ``tolerance``, and it falls steeply as similarity rises.
    ``cell_size`` is the approximate number of texts per cell; it affects the plan but not the result.

    Returns one row per input row: ``doc_id``, ``class_id`` (the minimum id in its connected component),
    ``n_links`` (the number of other rows it matches, including exact duplicates), ``kept`` (whether it is the
    cluster representative) and ``text_tag``. A text shorter than ``shingle_words`` words is a single shingle,
    and null, empty and blank texts are duplicates of each other. Null ids sort last, and repeated rows are
    duplicates that get the same result. Texts are shingled in full regardless of length. Other columns are
    ignored, and empty input produces an empty result.
    """
    if (
        not 0 < threshold <= 1
        or not 0 < tolerance < 1
        or shingle_words < 1
        or cell_size < 1
    ):
        raise ValueError(
            "threshold and tolerance must lie between 0 and 1, and the sizes be positive"
        )
    scheme = Scheme.reaching(threshold, tolerance)
    rows = documents.select(
        _build_node_key().alias("node"), encode_utf8("text").alias("text")
    )
    sketches = store(_compute_sketches(rows, scheme, shingle_words))
    duplicate_groups = sketches.groupBy("key", "n_shingles", "signature", "buckets")
    texts = store(
        duplicate_groups.agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    )
    entries = store(_shared(texts.select("key", F.explode("buckets").alias("bucket"))))
    texts, cores = texts.drop("buckets"), texts.selectExpr("key", "0L AS core").limit(0)
    if not (skewed_entries := entries.where(F.col("size") > 2 * cell_size)).isEmpty():
        grouped = _group_large_buckets(skewed_entries)
        members = store(
            _attach_texts(grouped.select("key", "group").distinct(), texts, rows)
        )
        split_entries, cores = _split_large_buckets(
            grouped, store(compare_with_centers(members, threshold, shingle_words))
        )
        entries = entries.where(F.col("size") <= 2 * cell_size).unionByName(
            split_entries
        )

    tiles = _build_tiles(
        entries,
        _assign_home_buckets(entries).join(texts, "key").join(cores, "key", "left"),
        cell_size,
    )
    candidates = _attach_texts(store(_prune_tiles(tiles, scheme)), texts, rows)
    edges = store(
        _verify_tiles(candidates, threshold, shingle_words).unionByName(
            _build_core_links(cores, texts)
        )
    )

    match_counts = edges.groupBy("node").agg(F.sum("n_partners").alias("n_partners"))
    clusters = texts.join(match_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    clusters = clusters.selectExpr(
        "key",
        "coalesce(root, node) AS root",
        "copies - 1 + coalesce(n_partners, 0) AS n_links",
    )
    return sketches.join(clusters, "key").selectExpr(
        "node.doc_id",
        "root.doc_id AS class_id",
        "n_links",
        "node = root AS kept",
        "node.text_tag",
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`find_near_duplicates` cluster, preserving all columns."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, threshold, shingle_words)
    )


def _build_node_key() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", text_tag().alias("text_tag")
    )


def _compute_sketches(rows: DataFrame, scheme: Scheme, shingle_words: int) -> DataFrame:
    """Compute each row's MinHash signature, LSH buckets and a deduplication ``key`` shared by rows with the same words."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordSplitter(drop_punctuation=False)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                shingles, bounds = hash_shingles(
                    tokenize(decode_utf8(batch["text"][chunk])), shingle_words
                )
                keys = [
                    hashlib.blake2b(shingles[start:end], digest_size=16).digest()
                    for start, end in pairwise(bounds)
                ]
                signatures, buckets = scheme.sketch(shingles, bounds)
                columns = [
                    batch["node"][chunk],
                    keys,
                    np.diff(bounds),
                    list(map(bytes, signatures)),
                    to_list_array(buckets),
                ]
                yield pa.record_batch(
                    columns, ["node", "key", "n_shingles", "signature", "buckets"]
                )

    return rows.mapInArrow(
        sketch_batches,
        f"node {get_sql_type(rows, 'node')}, key binary, n_shingles bigint, signature binary, buckets array<bigint>",
    )


def _shared(entries: DataFrame) -> DataFrame:
    """Filter ``entries(key, bucket)`` to buckets with more than one text and add the bucket ``size``."""
    return join_totals(
        entries,
        entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"),
        "bucket",
    )


def _assign_home_buckets(entries: DataFrame) -> DataFrame:
    """Select each text's largest bucket as its ``home``."""
    return entries.groupBy("key").agg(F.max(F.struct("size", "bucket")).alias("home"))


def _group_large_buckets(skewed_entries: DataFrame) -> DataFrame:
    """Assign a shared ``group`` to buckets of similar texts by following the most common home bucket for two hops."""
    home_counts = (
        skewed_entries.join(_assign_home_buckets(skewed_entries), "key")
        .groupBy("bucket", "home")
        .count()
    )
    parents = home_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "home"))["home"]["bucket"].alias("lead")
    )
    groups = parents.join(parents.toDF("lead", "group"), "lead")
    return store(skewed_entries.join(groups, "bucket"))


def _split_large_buckets(
    grouped: DataFrame, comparisons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return replacement entries for the large buckets, and the ``core`` of each text that belongs to one."""
    retained = grouped.join(
        comparisons.where("NOT is_outsider"), ["key", "group"], "left_semi"
    ).select("key", "bucket")
    prefixes = comparisons.selectExpr(
        "key", "explode(transform(prefix, shingle -> xxhash64(group, shingle)))"
    )
    cores = (
        comparisons.where("is_core").groupBy("key").agg(F.min("group").alias("core"))
    )
    return store(_shared(retained.union(prefixes))), cores


def _build_tiles(entries: DataFrame, members: DataFrame, cell_size: int) -> DataFrame:
    """Pair cells that share a bucket, and each cell with itself, skipping pairs within the same core.

    Texts are partitioned into cells by core, or else by home bucket, so each group spans only a few cells.
    """
    members = members.withColumn(
        "home", F.expr("IF(core IS NULL, home.bucket, xxhash64(core))")
    )
    cost = F.greatest(F.col("n_shingles"), F.lit(_SHINGLES_PER_CELL // cell_size))
    cell_counts = members.groupBy("home").agg(
        F.ceil(F.sum(cost) / _SHINGLES_PER_CELL).alias("n_parts")
    )
    cell = F.xxhash64("home", F.pmod(F.xxhash64("key"), "n_parts"))
    assignments = join_totals(members, cell_counts, "home").withColumn("cell", cell)
    assignments = store(
        assignments.selectExpr(
            "key", "cell", "signature", "IF(core IS NULL, cell, home) AS unit"
        )
    )

    bucket_units = entries.join(assignments, "key").select("bucket", "unit").distinct()
    unit_pairs = (
        bucket_units.toDF("bucket", "one")
        .join(bucket_units.toDF("bucket", "other"), "bucket")
        .where("one < other")
    )
    cells = assignments.groupBy("unit", "cell").agg(
        F.collect_list(F.struct("key", "cell", "signature")).alias("members")
    )
    pairs = unit_pairs.select("one", "other").distinct()
    pairs = pairs.join(cells.toDF("one", "low", "left"), "one").join(
        cells.toDF("other", "high", "right"), "other"
    )
    self_pairs = cells.where("unit = cell").selectExpr(
        "cell AS low", "cell AS high", "members"
    )
    return self_pairs.union(
        pairs.select("low", "high", F.concat("left", "right"))
    ).repartition("low", "high")


def _iter_tile_sides(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's slice of the flattened members, and the left and right indices within that slice."""
    cells = batch["members"].flatten().field("cell").to_numpy()
    ends = np.cumsum(batch["members"].value_lengths().to_numpy()).tolist()
    for span, low, high in zip(
        map(slice, [0, *ends], ends),
        batch["low"].to_pylist(),
        batch["high"].to_pylist(),
    ):
        yield span, np.flatnonzero(cells[span] == low), np.flatnonzero(
            cells[span] == high
        )


def _prune_tiles(tiles: DataFrame, scheme: Scheme) -> DataFrame:
    """Return the members of each tile that still have a candidate match in it after pruning."""
    cutoffs = scheme.hurdles()

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            keep_mask = np.zeros(len(members), bool)
            for span, left, right in _iter_tile_sides(batch):
                signature_bytes = b"".join(members.field("signature")[span].to_pylist())
                signatures = np.frombuffer(signature_bytes, np.uint8).reshape(
                    -1, scheme.n_values
                )
                i, j = np.nonzero(
                    scheme.share_a_band(signatures[left], signatures[right])
                )
                candidates = np.stack([left[i], right[j]], 1)[left[i] < right[j]]
                keep_mask[
                    span.start + prune_candidate_pairs(signatures, candidates, cutoffs)
                ] = True
            tile_keys = batch.select(["low", "high"]).take(
                batch["members"].value_parent_indices()
            )
            columns = [*tile_keys.columns, members.field("cell"), members.field("key")]
            yield pa.record_batch(columns, ["low", "high", "cell", "key"]).filter(
                keep_mask
            )

    return tiles.mapInArrow(
        prune_batches, "low bigint, high bigint, cell bigint, key binary"
    )


def _attach_texts(df: DataFrame, texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``node``, ``copies`` and ``text`` for each ``key``. Requires one additional scan of ``rows``."""
    lookup = materialize_with_stats(
        texts.select("key", "node", "copies").join(df.select("key").distinct(), "key")
    )
    return df.join(
        rows.join(lookup.broadcast_if_small(), "node").dropDuplicates(["key"]), "key"
    )


def _build_core_links(cores: DataFrame, texts: DataFrame) -> DataFrame:
    """Link each text to its core's minimum node, counting the rows of the core's other texts as matches."""
    members = cores.join(texts, "key")
    core_totals = members.groupBy("core").agg(
        F.min("node").alias("other"), F.sum("copies").alias("n_rows")
    )
    return join_totals(members, core_totals, "core").selectExpr(
        "node", "other", "n_rows - copies AS n_partners"
    )


def _verify_tiles(
    candidates: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Verify candidates using exact Jaccard similarity.

    For each matched text in a tile, return its matching row count and the minimum connected node as ``other``.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordSplitter(drop_punctuation=False)
        for batch in batches:
            members = batch["members"].flatten()
            nodes = members.field("node")
            row_counts = members.field("copies").to_numpy()
            match_counts, roots = np.zeros((2, len(members)), np.int64)
            for span, left, right in _iter_tile_sides(batch):
                similarity = exact_jaccard(
                    *hash_shingles(
                        tokenize(decode_utf8(members.field("text")[span])),
                        shingle_words,
                    )
                )
                adjacency = np.zeros(similarity.shape, bool)
                adjacency[np.ix_(left, right)] = (
                    similarity[np.ix_(left, right)] >= threshold
                )
                adjacency |= adjacency.T
                np.fill_diagonal(adjacency, False)
                match_counts[span], roots[span] = adjacency @ row_counts[
                    span
                ], span.start + _label_components(adjacency)
            yield pa.record_batch(
                [nodes, nodes.take(roots), match_counts],
                ["node", "other", "n_partners"],
            ).filter(match_counts > 0)

    members = F.sort_array(
        F.collect_list(F.struct("node", "cell", "copies", "text"))
    ).alias("members")
    tiles = candidates.groupBy("low", "high").agg(members)
    node_type = get_sql_type(candidates, "node")
    return tiles.mapInArrow(
        verify_batches, f"node {node_type}, other {node_type}, n_partners bigint"
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
