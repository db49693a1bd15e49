"""Split buckets that are too large for pairwise comparison, without missing any similar pair.

An oversized bucket forms around shingles shared by most of its texts, called its *center* ``C``. Results are
exact for any center; a good one reduces the number of comparisons. At Jaccard threshold ``t``:

* Near-duplicates form a *core*. If a text is missing ``r`` center shingles and has ``x`` non-center shingles,
  its distance is ``r + t * x``. Two texts share at least ``|C| - r - r'`` of at most ``|C| + x + x'``
  shingles, so any two texts within ``(1 - t) * |C| / 2`` of the center meet the threshold.
* Texts that only share a passage are *outsiders*: the fraction of their shingles in the center is below ``t``.
  Any match for an outsider must share a non-center shingle with it. At most ``1 - t`` of either text's shingles
  are unshared, so in hash order the first shared one falls in a short ``prefix`` of both. These pairs can
  therefore be found by prefix filtering instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import iter_chunk_slices, decode_utf8
from termloom.llm.minhash import hash_shingles
from termloom.llm.words import WordSplitter
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_rows

_CENTER_SAMPLE_SIZE = 7
_CHUNK_BYTES = 1 << 19
_ROUNDING_TOLERANCE = 1e-6


def compare_with_centers(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute ``prefix``, ``is_core`` and ``is_outsider`` for each row of ``texts(key, group, text)``.

    A group's center is the set of shingles that occur in the majority of a small sample of its texts.
    """

    def iter_shingle_sets(
        splitter: WordSplitter, encoded_texts: pa.Array
    ) -> Iterator[np.ndarray]:
        for chunk in iter_chunk_slices(encoded_texts, _CHUNK_BYTES):
            shingles, bounds = hash_shingles(
                splitter(decode_utf8(encoded_texts[chunk])), shingle_words
            )
            yield from map(np.unique, np.split(shingles.view(np.int64), bounds[1:-1]))

    def compute_centers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(drop_punctuation=False)
        for batch in batches:
            for row, sample in enumerate(batch["voters"]):
                shingles, counts = np.unique_counts(
                    np.concatenate([*iter_shingle_sets(splitter, sample.values)])
                )
                center = shingles[2 * counts > len(sample)].tobytes()
                yield pa.record_batch(
                    {"group": batch["group"][row : row + 1], "centre": [center]}
                )

    def classify_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(drop_punctuation=False)
        for batch in batches:
            centers = (
                np.frombuffer(center.as_buffer(), np.int64)
                for center in batch["centre"]
            )
            classifications = (
                _classify_against_center(*pair, threshold)
                for pair in zip(iter_shingle_sets(splitter, batch["text"]), centers)
            )
            columns = [
                batch["key"],
                batch["group"],
                *map(pa.array, zip(*classifications)),
            ]
            yield pa.record_batch(
                columns, ["key", "group", "prefix", "is_core", "is_outsider"]
            )

    grouped_samples = top_rows(
        texts, ["key"], _CENTER_SAMPLE_SIZE, by=["group"]
    ).groupBy("group")
    centers = grouped_samples.agg(F.collect_list("text").alias("voters")).mapInArrow(
        compute_centers, "group bigint, centre binary"
    )
    return join_lookup(texts, centers, "group").mapInArrow(
        classify_texts,
        "key binary, group bigint, prefix array<bigint>, is_core boolean, is_outsider boolean",
    )


def _classify_against_center(
    shingles: np.ndarray, center: np.ndarray, threshold: float
) -> tuple[np.ndarray, bool, bool]:
    extra_shingles = np.sort(np.setdiff1d(shingles, center, assume_unique=True))
    n_shared = len(shingles) - len(extra_shingles)
    distance = len(center) - n_shared + threshold * len(extra_shingles)
    return (
        extra_shingles[
            : int((1 - threshold) * len(shingles) + _ROUNDING_TOLERANCE) + 1
        ],
        2 * distance < (1 - threshold) * len(center) - _ROUNDING_TOLERANCE,
        n_shared < threshold * len(shingles) - _ROUNDING_TOLERANCE,
    )
