"""Vectorized word tokenization for batches of texts, with each word represented by a 64-bit hash."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from termloom.llm.arrays import (
    BASE,
    N_CODE_POINTS,
    RollingHash,
    all_characters,
    sizes_to_bounds,
    code_points,
    mix,
)

# Scripts that are written without spaces: Thai and Lao, Japanese kana, and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)
_CHARS_PER_CHUNK = 1 << 17
# Polynomial hashes modulo 2**64 collide on certain long words regardless of the base, so long words use BLAKE2b.
_MAX_ROLLING_HASH_WORD_LENGTH = 32
_WHITESPACE_PATTERN = re.compile(r"\s")


class TokenizedTexts(NamedTuple):
    """Flattened words from a batch of texts. Text ``i`` occupies the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    def span(self, text_idx: int, first: int, last: int) -> tuple[int, int]:
        """Return the start and end code point offsets of words ``first`` through ``last`` within their text."""
        return int(self.starts[first] - self.origins[text_idx]), int(
            self.ends[last] - self.origins[text_idx]
        )


class WordSplitter:
    """Case-insensitive word tokenizer. In scripts without spaces, each character is treated as a word.

    Splits on whitespace and, if ``drop_punctuation`` is set, on any non-alphanumeric character.
    """

    def __init__(self, drop_punctuation: bool):
        characters = all_characters()
        self._folded = np.arange(1, N_CODE_POINTS + 1, dtype=np.uint32)
        uppercase_codes = np.flatnonzero(np.strings.isupper(characters))
        self._folded[uppercase_codes] = [
            ord(chr(code).lower()[0]) + 1 for code in uppercase_codes.tolist()
        ]
        self._folded[
            (
                ~np.strings.isalnum(characters)
                if drop_punctuation
                else np.strings.isspace(characters)
            )
        ] = 0
        self._stands_alone = np.zeros(N_CODE_POINTS, bool)
        for start, end in _UNSPACED_SCRIPT_RANGES:
            self._stands_alone[start:end] = True
        self._rolling = RollingHash()

    def __call__(self, texts: Sequence[str]) -> TokenizedTexts:
        joined = "\n".join(texts) + "\n"
        hashes, starts, ends = map(np.concatenate, zip(*self._split_stretches(joined)))
        text_offsets = sizes_to_bounds([len(text) + 1 for text in texts])
        return TokenizedTexts(
            hashes, np.searchsorted(starts, text_offsets), starts, ends, text_offsets
        )

    def _split_stretches(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` in chunks that end at whitespace, to limit the size of temporary arrays."""
        chunk_start = 0
        while chunk_start < len(text):
            chunk_end = _WHITESPACE_PATTERN.search(
                text, min(chunk_start + _CHARS_PER_CHUNK, len(text) - 1)
            ).end()
            codes = code_points(text[chunk_start:chunk_end])
            folded = self._folded.take(codes)
            in_word = folded != 0
            continues_word = np.zeros(len(codes) + 1, bool)
            continues_word[1:-1] = in_word[1:] & in_word[:-1]
            if codes.max() >= _UNSPACED_SCRIPT_RANGES[0][0]:
                is_unspaced = self._stands_alone.take(codes)
                continues_word[1:-1] &= ~(is_unspaced[1:] | is_unspaced[:-1])
            starts = np.flatnonzero(in_word & ~continues_word[:-1])
            ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
            self._rolling.load(folded)
            hashes = mix(self._rolling.between(starts, ends))
            for word_idx in np.flatnonzero(
                ends - starts > _MAX_ROLLING_HASH_WORD_LENGTH
            ).tolist():
                word_bytes = folded[starts[word_idx] : ends[word_idx]].tobytes()
                hashes[word_idx] = int.from_bytes(
                    hashlib.blake2b(word_bytes, digest_size=8).digest()
                )
            yield hashes, starts + chunk_start, ends + chunk_start
            chunk_start = chunk_end


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each window of ``n`` consecutive words."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= np.uint64(BASE)
        ngrams += hashes[offset : offset + count]
    return ngrams
