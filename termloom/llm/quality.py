"""Score document quality with a conditional random field (CRF) over lines.

Each line is labelled good or bad from its own features and those of its neighbours. A document's score is
the expected fraction of its characters in good lines: the forward-backward marginals, weighted by
line length. Scoring takes one pass over the texts and needs no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm import crf
from termloom.llm.arrays import (
    sizes_to_bounds,
    iter_chunk_slices,
    decode_utf8,
    get_segment_positions,
    encode_utf8,
)
from termloom.llm.crf import LinearChainCRF
from termloom.llm.line_features import (
    N_LINE_FEATURES,
    LineFeatureExtractor,
    LineBatch,
    add_neighbor_features,
)
from termloom.plans.storage import materialize

QUALITY_THRESHOLD = 0.3

_CHUNK_BYTES = 1 << 21
_LINE_BYTES = 4 * N_LINE_FEATURES
_SPLICED_SHARE = 2 / 3
_MEAN_CHAIN_LINES = 8


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 60_000,
    max_lines_per_document: int = 200,
    penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit the line model to ``documents(doc_id, text)`` that have ``labels(doc_id, quality)`` of 0 or 1.

    Training uses at most ``max_documents`` documents and ``max_lines`` lines, sampled by a hash of the id.
    Long documents contribute ``max_lines_per_document`` consecutive lines, starting at an offset derived from
    the same hash. Lines inherit their document's label. Most are spliced into synthetic sequences before
    neighbour features are added, so the model sees good lines among bad ones and vice versa. ``penalty`` is
    the L2 regularisation strength.

    Null ids and labels are ignored. Conflicting labels are resolved by majority vote, and ties are dropped.
    With no training data, the model scores every line 0.5.
    """
    votes = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
    )
    valid_votes = votes.where("vote != 0.5").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_votes.select(
        "doc_id",
        F.round("vote").cast("int").alias("label"),
        F.xxhash64("doc_id").alias("draw"),
    )
    sampled_labels = materialize(sampled_labels.orderBy("draw").limit(max_documents))

    texts = documents.select("doc_id", encode_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    extract_features = partial(
        _sample_line_features, min(max_lines_per_document, max_lines)
    )
    doc_features = texts.mapInArrow(
        extract_features, "draw bigint, label int, features binary"
    )
    n_lines = F.octet_length("features") / _LINE_BYTES
    sort_keys = ["draw", F.xxhash64("features")]
    sample = doc_features.orderBy(*sort_keys).limit(max_documents)
    cumulative_lines = F.sum(n_lines).over(
        Window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = (
        sample.select("label", "features", cumulative_lines.alias("so_far"))
        .where(f"so_far <= {max_lines}")
        .collect()
    )

    line_features = np.frombuffer(
        b"".join(row.features for row in rows), np.float32
    ).reshape(-1, N_LINE_FEATURES)
    line_counts = np.array([len(row.features) // _LINE_BYTES for row in rows], np.int64)
    return _fit_line_model(
        line_features,
        np.array([row.label for row in rows], np.int64),
        line_counts,
        penalty,
    )


def score_quality(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``score`` and ``line_scores`` to ``documents(text)``, overwriting any columns with those names.

    ``line_scores`` holds the probability that each non-blank line is good. A null, empty or blank text has
    no lines and scores 0. Each text is a single CRF chain, regardless of length. Scores depend only on the
    text, so duplicate rows get the same score. Empty input returns an empty result.
    """
    scores = _build_score_column(model)
    return documents.withColumns(
        {"score": scores["score"], "line_scores": scores["line_scores"]}
    )


def drop_low_quality(
    documents: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``documents`` that score at least ``threshold``, preserving all columns."""
    return documents.where(_build_score_column(model)["score"] >= threshold)


def _fit_line_model(
    line_features: np.ndarray,
    labels: np.ndarray,
    line_counts: np.ndarray,
    penalty: float,
) -> LinearChainCRF:
    """Fit the CRF to per-document ``labels``, keeping some documents intact and shuffling the lines of the rest."""
    rng = np.random.default_rng(0)
    doc_index, line_index = get_segment_positions(line_counts)
    is_spliced = (rng.random(len(line_counts)) < _SPLICED_SHARE)[doc_index]
    intact = np.flatnonzero(~is_spliced)
    spliced = rng.permutation(np.flatnonzero(is_spliced))
    order = np.concatenate([intact, spliced])

    is_chain_start = np.concatenate(
        [
            line_index[intact] == 0,
            rng.random(len(spliced)) < 1 / _MEAN_CHAIN_LINES,
            [True],
        ]
    )
    is_chain_start[len(intact)] = True
    bounds = np.flatnonzero(is_chain_start)
    return crf.fit(
        add_neighbor_features(line_features[order], bounds).astype(np.float64),
        labels[doc_index[order]],
        bounds,
        penalty,
    )


def _iter_line_features(
    texts: pa.Array, extractor: LineFeatureExtractor
) -> Iterator[LineBatch]:
    return (
        extractor(decode_utf8(texts[chunk]))
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
    )


def _sample_line_features(
    n_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def sample_lines(line_features: np.ndarray, doc_hash: int) -> bytes:
        start = doc_hash % max(len(line_features) - n_lines + 1, 1)
        return line_features[start : start + n_lines].tobytes()

    extractor = LineFeatureExtractor()
    for batch in batches:
        features_by_chunk = (
            np.split(lines.own_features, lines.bounds[1:-1])
            for lines in _iter_line_features(batch["text"], extractor)
        )
        features = list(
            map(
                sample_lines,
                chain.from_iterable(features_by_chunk),
                batch["draw"].to_pylist(),
            )
        )
        yield batch.select(["draw", "label"]).append_column(
            "features", pa.array(features, pa.binary())
        )


def _build_score_column(model: LinearChainCRF) -> Column:
    def score_batch(lines: LineBatch) -> pa.Array:
        good_probs = model.marginals(
            add_neighbor_features(lines.own_features, lines.bounds), lines.bounds
        )
        line_counts = np.diff(lines.bounds)
        doc_index = np.repeat(np.arange(len(line_counts)), line_counts)
        good_chars, total_chars = (
            np.bincount(doc_index, weight * lines.lengths, len(line_counts))
            for weight in (good_probs, 1)
        )
        line_scores = pa.ListArray.from_arrays(
            sizes_to_bounds(line_counts).astype(np.int32), good_probs.round(9)
        )
        return pa.StructArray.from_arrays(
            [(good_chars / np.maximum(total_chars, 1)).round(9), line_scores],
            ["score", "line_scores"],
        )

    @F.arrow_udf("score double, line_scores array<double>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = LineFeatureExtractor()
        for texts in batches:
            yield pa.concat_arrays(
                [score_batch(lines) for lines in _iter_line_features(texts, extractor)]
            )

    return score_texts(encode_utf8("text"))
