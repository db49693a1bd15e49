"""Language-independent numeric features for lines of text."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from termloom.llm.arrays import (
    N_CODE_POINTS,
    all_characters,
    sizes_to_bounds,
    code_points,
    mix,
)
from termloom.llm.words import WordSplitter

_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION = range(6)
# Punctuation that appears between and after words in ordinary prose.
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»。，、"
_SHORT_WORD_LENGTH = 3
_HIGH_REPETITION_RATIO = 0.3
_N_BASE_FEATURES = 15
N_LINE_FEATURES = 2 * _N_BASE_FEATURES


class LineBatch(NamedTuple):
    """Line features and lengths for a batch of texts. Text ``i`` spans rows ``bounds[i]:bounds[i + 1]``."""

    own_features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def split_lines(text: str) -> list[str]:
    """Split a text into stripped, non-blank lines."""
    return [line for line in map(str.strip, text.split("\n")) if line]


def add_neighbor_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Concatenate each line's features with those of the previous and next lines in the same text."""
    has_previous = np.ones(len(features) + 1, bool)
    has_previous[bounds] = False
    return np.hstack(
        [
            features,
            np.roll(features, 1, 0) * has_previous[:-1, None],
            np.roll(features, -1, 0) * has_previous[1:, None],
        ]
    )


class LineFeatureExtractor:
    """Extracts per-line features from a batch of texts."""

    def __init__(self):
        characters = all_characters()
        self._kinds = np.full(N_CODE_POINTS, _SYMBOL, np.uint8)
        self._kinds[np.strings.isalpha(characters)] = _LETTER
        self._kinds[np.strings.isupper(characters)] = _CAPITAL
        self._kinds[np.strings.isdigit(characters)] = _DIGIT
        self._kinds[np.strings.isspace(characters)] = _SPACE
        self._kinds[code_points(_PROSE_PUNCTUATION)] = _PUNCTUATION
        self._split = WordSplitter(drop_punctuation=True)

    def __call__(self, texts: Sequence[str]) -> LineBatch:
        lines_by_text = [split_lines(text) for text in texts]
        lines = [line for text_lines in lines_by_text for line in text_lines]
        bounds = sizes_to_bounds([len(text_lines) for text_lines in lines_by_text])
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        if not lines:
            return LineBatch(
                np.zeros((0, N_LINE_FEATURES), np.float32), lengths, bounds
            )

        is_duplicate = [
            first_index != index
            for text_lines in lines_by_text
            for index, first_index in _iter_first_occurrences(text_lines)
        ]
        base_features = np.stack(
            [
                np.ones(len(lines)),
                is_duplicate,
                *self._character_traits(lines, lengths),
                *self._word_traits(lines),
            ],
            1,
        )
        # Add interactions with log length: the same uppercase ratio is a stronger signal in a longer line.
        features = np.hstack(
            [base_features, base_features * np.log10(lengths)[:, None]]
        )
        return LineBatch(features.astype(np.float32), lengths, bounds)

    def _character_traits(
        self, lines: list[str], lengths: np.ndarray
    ) -> list[np.ndarray]:
        char_classes = self._kinds.take(code_points("".join(lines)))
        bounds = sizes_to_bounds(lengths)
        ratios = [
            np.add.reduceat(
                (char_classes == char_class).view(np.uint8), bounds[:-1], dtype=np.int32
            )
            / lengths
            for char_class in (_SYMBOL, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION)
        ]
        return [
            *ratios,
            char_classes[bounds[:-1]] == _CAPITAL,
            char_classes[bounds[1:] - 1] == _PUNCTUATION,
        ]

    def _word_traits(self, lines: list[str]) -> list[np.ndarray]:
        words = self._split(lines)
        word_counts = np.diff(words.bounds)
        line_ids = np.repeat(np.arange(len(lines)), word_counts)
        word_lengths = words.ends - words.starts

        def mean_per_word(
            line_indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(line_indices, weights, len(lines)) / np.maximum(
                word_counts, 1
            )

        def duplicate_ratio(hashes: np.ndarray, line_indices: np.ndarray) -> np.ndarray:
            keys = np.sort(line_indices.astype(np.uint64) << 32 | hashes >> 32)
            return mean_per_word(line_indices[1:][keys[1:] == keys[:-1]])

        is_same_line = line_ids[1:] == line_ids[:-1]
        bigram_hashes = mix(words.hashes[:-1] + (words.hashes[1:] << 1))
        adjacent_repeat_ratio = mean_per_word(
            line_ids[1:][is_same_line & (words.hashes[1:] == words.hashes[:-1])]
        )
        return [
            np.log1p(mean_per_word(line_ids, word_lengths)),
            mean_per_word(line_ids[word_lengths <= _SHORT_WORD_LENGTH]),
            adjacent_repeat_ratio,
            # Clip the ratio: every word appearing twice in a row is as bad as ten times.
            np.minimum(adjacent_repeat_ratio / _HIGH_REPETITION_RATIO, 1) ** 2,
            duplicate_ratio(words.hashes, line_ids),
            duplicate_ratio(bigram_hashes[is_same_line], line_ids[1:][is_same_line]),
        ]


def _iter_first_occurrences(lines: list[str]):
    seen: dict[str, int] = {}
    return ((index, seen.setdefault(line, index)) for index, line in enumerate(lines))
