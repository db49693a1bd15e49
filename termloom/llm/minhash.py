"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np

from termloom.llm.arrays import sizes_to_bounds, mix
from termloom.llm.words import TokenizedTexts, ngram_hashes

_VALUES_PER_STEP = 32
_RANDOM_MATCH_PROBABILITY = 1 / 256
_BAND_HIT_RATE = 0.25
_FEWEST_ROWS, _MOST_ROWS = 4, 8
_GRID_SIZE = 4000
_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Scheme:
    """LSH banding scheme with ``n_bands`` bands of ``n_rows`` values, each a MinHash reduced to one byte."""

    threshold: float
    tolerance: float
    n_bands: int
    n_rows: int

    @classmethod
    def reaching(cls, threshold: float, tolerance: float) -> "Scheme":
        """Build a scheme with enough bands to keep the false negative rate at ``threshold`` within ``tolerance``."""
        candidate_row_counts = [
            n
            for n in range(_FEWEST_ROWS, _MOST_ROWS + 1)
            if threshold**n >= _BAND_HIT_RATE
        ]
        n_rows = max(candidate_row_counts, default=_FEWEST_ROWS)
        band_miss_rate = max(1 - threshold**n_rows, tolerance)
        return cls(
            threshold,
            tolerance,
            math.ceil(math.log(tolerance) / math.log(band_miss_rate)),
            n_rows,
        )

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.n_rows

    def sketch(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's signature and per-band LSH buckets. Buckets use the untruncated hash values."""
        multipliers = (
            mix(np.arange(1, self.n_values + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        hashes = (mix(shingles) >> 32).astype(np.uint32)
        permuted = np.empty_like(hashes)
        min_hashes = np.empty((self.n_values, len(bounds) - 1), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), bounds[:-1], out=row
            )
        full_hashes = mix(
            np.ascontiguousarray(min_hashes.T)
            | np.arange(self.n_values, dtype=np.uint64) << 32
        )
        return full_hashes.astype(np.uint8), full_hashes.reshape(
            -1, self.n_bands, self.n_rows
        ).sum(2).view(np.int64)

    def chance_of_reaching(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that a pair's similarity meets the threshold, under a uniform prior."""
        similarity = (np.arange(_GRID_SIZE) + 0.5) / _GRID_SIZE
        match_prob = similarity + (1 - similarity) * _RANDOM_MATCH_PROBABILITY
        log_likelihood = n_matches * np.log(match_prob) + (
            n_compared - n_matches
        ) * np.log1p(-match_prob)
        posterior = np.exp(log_likelihood - log_likelihood.max())
        return (
            posterior[similarity >= self.threshold - 1 / _GRID_SIZE].sum()
            / posterior.sum()
        )

    def hurdles(self) -> list[tuple[slice, int]]:
        """Return each pruning step's signature slice and the cumulative matches a pair needs to pass it."""
        steps = []
        for start in range(0, self.n_values, _VALUES_PER_STEP):
            end = min(start + _VALUES_PER_STEP, self.n_values)
            passing_counts = (
                n
                for n in range(end)
                if self.chance_of_reaching(n, end) >= self.tolerance
            )
            steps.append((slice(start, end), next(passing_counts, end)))
        return steps

    def share_a_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the left and right signatures that match in at least one full band."""
        return (self._bands(left)[:, None] == self._bands(right)).any(2)

    def _bands(self, signatures: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(signatures), self.n_bands, _MOST_ROWS), np.uint8)
        padded[:, :, : self.n_rows] = signatures.reshape(-1, self.n_bands, self.n_rows)
        return padded.view(np.uint64)[:, :, 0]


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, steps: list[tuple[slice, int]]
) -> np.ndarray:
    """Return the row ``pairs`` that pass every pruning step. Pairs that fail a step are not compared further."""
    n_matches = np.zeros(len(pairs), np.int64)
    for columns, min_matches in steps:
        n_matches += (
            signatures[pairs[:, 0], columns] == signatures[pairs[:, 1], columns]
        ).sum(1)
        pairs = pairs[n_matches >= min_matches]
        n_matches = n_matches[n_matches >= min_matches]
    return pairs


def hash_shingles(words: TokenizedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and each text's bounds. A text with fewer than ``n`` words yields one shingle."""
    sizes = np.diff(words.bounds)
    padded = np.insert(
        words.hashes, np.repeat(words.bounds[1:], np.maximum(n - sizes, 0)), 0
    )
    sizes = np.maximum(sizes, n)
    cross_text_indices = sizes_to_bounds(sizes)[1:-1, None] - np.arange(1, n)
    return np.delete(
        ngram_hashes(padded, n), cross_text_indices.ravel()
    ), sizes_to_bounds(sizes - n + 1)


def exact_jaccard(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute pairwise Jaccard similarity with an incidence matrix product. Intended for a few hundred texts."""
    n_texts = len(bounds) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = np.repeat(np.arange(n_texts), np.diff(bounds))[order]
    is_new_shingle = np.append(True, shingles[1:] != shingles[:-1])
    is_distinct = is_new_shingle | np.append(True, text_ids[1:] != text_ids[:-1])
    is_new_shingle = is_new_shingle[is_distinct]
    text_ids = text_ids[is_distinct]
    set_sizes = np.bincount(text_ids, minlength=n_texts)

    is_shared = ~(is_new_shingle & np.append(is_new_shingle[1:], True))
    columns = np.cumsum(is_new_shingle[is_shared]) - 1
    text_ids = text_ids[is_shared]
    intersections = np.zeros((n_texts, n_texts))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros((n_texts, columns[chunk][-1] - start + 1), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)
