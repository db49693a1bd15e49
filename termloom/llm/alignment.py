"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Tokens with overlapping byte ranges belong to one *group*, so groups end at boundaries shared by both
tokenizers. Every token points to the rightmost token it overlaps. Pointer doubling resolves each token to the
last token of its group in a logarithmic number of vectorised steps, and that token labels the group.

An ``alignment`` lists a text's groups in order, each as its A tokens followed by its B tokens. A token is
encoded as the 32-bit little-endian integer ``2 * id`` for A and ``2 * id + 1`` for B, so a transition from
B to A marks a group boundary.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import (
    sizes_to_bounds,
    iter_chunk_slices,
    decode_utf8,
    encode_utf8,
)
from termloom.llm.vocabularies import Encoder, TokenizerFile
from termloom.plans.frames import get_sql_type
from termloom.plans.storage import store_columns

_CODE_DTYPE = np.dtype("<u4")
_TEXT_CHUNK_BYTES = 1 << 19
_CODE_CHUNK_BYTES = 1 << 20
_WORDS_PER_CALL = 4_096
_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_CACHE_ENTRY = 130
_WORD_SEPARATOR_PATTERN = re.compile(r" (?<=\S )(?=\S)")
_CROSS_WORD_PATTERN = re.compile(r"\S ")


def align_tokens(documents: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """Tokenize ``documents(doc_id, text)`` with both tokenizers, align the tokens and store the result.

    Each text is encoded with a leading space and without truncation. Returns ``row_id`` (a unique key),
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``alignment``, which :func:`token_groups` unpacks. Texts
    that are null, empty or do not round-trip byte for byte through both tokenizers have no tokens. Every row
    is treated as a separate document, regardless of its id. Other columns are ignored, and empty input gives
    an empty result. No shuffle is required.
    """
    broadcast_files = documents.sparkSession.sparkContext.broadcast(
        [(file.suffix, file.content) for file in (a, b)]
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(
                *(TokenizerFile(*file).open() for file in broadcast_files.value)
            )
            for chunk in iter_chunk_slices(batch["text"], _TEXT_CHUNK_BYTES):
                alignments = pa.array(
                    aligner(decode_utf8(batch["text"][chunk])), pa.binary()
                )
                columns = [
                    batch["doc_id"][chunk],
                    *Runs.of(alignments).counts(),
                    alignments,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_a", "n_b", "n_groups", "alignment"]
                )

    texts = documents.select(
        "doc_id", encode_utf8(F.try_validate_utf8("text")).alias("text")
    )
    schema = f"doc_id {get_sql_type(documents, 'doc_id')}, n_a bigint, n_b bigint, n_groups bigint, alignment binary"
    aligned = texts.mapInArrow(align, schema).select(
        F.monotonically_increasing_id().alias("row_id"), "*"
    )
    return store_columns(aligned, compression="zstd")


def token_groups(alignment: Column | str) -> Column:
    """Unpack an alignment into an array of groups, each a struct of ``a`` and ``b`` token ids."""

    @F.arrow_udf("array<struct<a array<int>, b array<int>>>")
    def unpack(alignments: pa.Array) -> pa.Array:
        runs = Runs.of(alignments)
        ids = pa.ListArray.from_arrays(
            runs.edges.astype(np.int32), (runs.codes >> 1).astype(np.int32)
        )
        groups = pa.StructArray.from_arrays(
            [ids.take(np.arange(side, len(ids), 2)) for side in (0, 1)], ["a", "b"]
        )
        return pa.ListArray.from_arrays(runs.first_groups.astype(np.int32), groups)

    return unpack(alignment)


def groups_digest(alignment: Column | str) -> Column:
    """Return the SHA-256 hex digest of an alignment formatted as ``a1,a2|b1;a3|b2,b3``; empty if it has no tokens."""

    @F.arrow_udf("string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for alignments in batches:
            serialized = (
                text
                for _, runs in Runs.in_chunks(alignments)
                for text in runs.listings()
            )
            yield pa.array(
                [
                    hashlib.sha256(text).hexdigest() if text else ""
                    for text in serialized
                ],
                pa.string(),
            )

    return digest(alignment)


def label_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Given token end offsets, label all A tokens, then all B tokens, with the index of their group's last A token."""
    a_to_b = np.searchsorted(b_ends, a_ends)
    # Tokens with the same end offset point to each other. Break the cycle by making the A token the root.
    is_root = b_ends[a_to_b] == a_ends
    a_pointers = np.where(is_root, np.arange(len(a_ends)), len(a_ends) + a_to_b)
    pointers = np.concatenate([a_pointers, np.searchsorted(a_ends, b_ends)])
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers


class Aligner:
    """Computes token alignments for texts.

    If no token in either vocabulary spans a word boundary, no group does either. In that case, texts are
    aligned word by word, and repeated words are served from a size-bounded cache.
    """

    def __init__(self, a: Encoder, b: Encoder):
        self._encoders = a, b
        self._lengths = [
            np.fromiter(map(len, encoder.tokens), np.int64)
            for encoder in self._encoders
        ]
        tokens_with_spaces = (
            token.decode(errors="replace")
            for token in chain(a.tokens, b.tokens)
            if b" " in token[1:]
        )
        self._split = (
            (lambda text: [text])
            if any(map(_CROSS_WORD_PATTERN.search, tokens_with_spaces))
            else _WORD_SEPARATOR_PATTERN.split
        )
        self._known: dict[str, bytes] = {}
        self._n_bytes = 0

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        if self._n_bytes > _MAX_CACHE_BYTES:
            self._known, self._n_bytes = {}, 0
        words_by_text = [self._split(text) if text else [] for text in texts]
        for words in batched(
            set(chain.from_iterable(words_by_text)).difference(self._known),
            _WORDS_PER_CALL,
        ):
            aligned = self._align(words)
            self._known.update(zip(words, aligned))
            self._n_bytes += (
                sum(map(len, words))
                + sum(map(len, aligned))
                + _BYTES_PER_CACHE_ENTRY * len(words)
            )
        alignments_by_text = (
            list(map(self._known.__getitem__, words)) for words in words_by_text
        )
        return [
            b"".join(word_alignments) if all(word_alignments) else b""
            for word_alignments in alignments_by_text
        ]

    def _align(self, words: Sequence[str]) -> list[bytes]:
        """Return each word's alignment, or empty bytes if the word does not round-trip through both tokenizers."""
        encoded = [encoder.encode(words) for encoder in self._encoders]
        expected_bytes = [f" {word}".encode() for word in words]
        is_lossless = np.ones(len(words), bool)
        for encoder, ids_by_word in zip(self._encoders, encoded):
            decode_token = encoder.tokens.__getitem__
            is_lossless &= [
                b"".join(map(decode_token, ids)) == word
                for ids, word in zip(ids_by_word, expected_bytes)
            ]

        token_counts = [
            np.fromiter(map(len, ids_by_word), np.int64) for ids_by_word in encoded
        ]
        a_ids, b_ids = (
            np.fromiter(chain.from_iterable(ids_by_word), np.int64)[
                np.repeat(is_lossless, n_tokens)
            ]
            for ids_by_word, n_tokens in zip(encoded, token_counts)
        )
        labels = label_groups(
            np.cumsum(self._lengths[0][a_ids]), np.cumsum(self._lengths[1][b_ids])
        )
        codes = (
            np.concatenate([2 * a_ids, 2 * b_ids + 1])[
                np.argsort(labels, kind="stable")
            ]
            .astype(_CODE_DTYPE)
            .tobytes()
        )
        bounds = sizes_to_bounds(
            sum(token_counts) * is_lossless * _CODE_DTYPE.itemsize
        ).tolist()
        return [codes[start:end] for start, end in pairwise(bounds)]


class Runs(NamedTuple):
    """Flattened token codes for a batch of alignments. Alignment ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    The A tokens of group ``g`` start at ``edges[2 * g]`` and its B tokens start at ``edges[2 * g + 1]``.
    """

    codes: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, alignments: pa.Array) -> "Runs":
        """Unpack alignments, treating nulls as empty."""
        packed = alignments.fill_null(b"").to_pylist()
        codes = np.frombuffer(b"".join(packed), _CODE_DTYPE)
        sides = np.concatenate([[1], codes & 1, [0]], dtype=np.int8, casting="unsafe")
        edges = np.flatnonzero(sides[1:] != sides[:-1])
        return cls(
            codes,
            sizes_to_bounds(list(map(len, packed))) // _CODE_DTYPE.itemsize,
            edges,
        )

    @classmethod
    def in_chunks(cls, alignments: pa.Array) -> Iterator[tuple[slice, "Runs"]]:
        """Unpack alignments one chunk at a time."""
        alignments = alignments.fill_null(b"")
        return (
            (chunk, cls.of(alignments[chunk]))
            for chunk in iter_chunk_slices(alignments, _CODE_CHUNK_BYTES)
        )

    @property
    def first_groups(self) -> np.ndarray:
        """The index of each alignment's first group, followed by the total group count."""
        return np.searchsorted(self.edges, self.bounds) // 2

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of A tokens, B tokens and groups in each alignment."""
        group_offsets = self.first_groups
        n_a = np.diff(sizes_to_bounds(np.diff(self.edges)[::2])[group_offsets])
        return n_a, np.diff(self.bounds) - n_a, np.diff(group_offsets)

    def listings(self) -> Iterator[bytes]:
        """Yield each alignment as text by writing token ids to fixed-width fields and stripping the padding."""
        ids = self.codes >> 1
        unique_ids = np.flatnonzero(np.bincount(ids, minlength=1))
        id_strings = np.zeros(ids.max(initial=0) + 1, "S8")
        id_strings[unique_ids] = unique_ids.astype("S7")
        fields = id_strings.view(np.uint64)[ids].view(np.uint8).reshape(-1, 8)
        fields[:, -1] = ord(",")
        fields[self.edges[1::2] - 1, -1] = ord("|")
        fields[self.edges[2::2] - 1, -1] = ord(";")
        for start, end in pairwise(self.bounds.tolist()):
            yield fields[start:end].tobytes().translate(None, b"\0")[:-1]
