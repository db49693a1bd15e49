import base64
import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termloom.llm import queries
from termloom.llm.alignment import Aligner, align_tokens, label_groups, token_groups
from termloom.llm.token_links import count_links, score_links
from termloom.llm.vocabularies import Encoder, TokenizerFile
from termloom.settings import BROADCAST_LIMIT
from tests.llm.support import DOCUMENTS_SCHEMA, prose, read_rows
from tests.support import configured, rows

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "▁",
    "\0",
    "�",
    "﻿",
    "᠎",
]
EDGE_CASE_FRAGMENTS += [
    "the",
    "a",
    ".",
    "'s",
    "'",
    "12",
    "é",
    "漢",
    "🙂",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def files():
    return [TokenizerFile.read(name) for name in queries.TOKENIZER_FILES]


@pytest.fixture(scope="module")
def groups_of():
    """Return a reference aligner that encodes the full text and groups tokens at shared byte offsets."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    a_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    ranks = map(
        bytes.split, (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    a_bytes = {int(rank): base64.b64decode(token) for token, rank in ranks}
    b_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    b_bytes = {
        i: (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in enumerate(
            b_tokenizer.id_to_piece(list(range(len(b_tokenizer))))
        )
    }

    def group_tokens(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        encodings = (
            a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
            a_bytes,
        ), (b_tokenizer.encode(text), b_bytes)
        if any(
            b"".join(map(token_bytes.get, ids)) != f" {text}".encode()
            for ids, token_bytes in encodings
        ):
            return []
        end_offsets = [
            list(accumulate(len(token_bytes[i]) for i in ids))
            for ids, token_bytes in encodings
        ]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups = [([], []) for _ in shared_boundaries]
        for side, (ids, _) in enumerate(encodings):
            group_index = 0
            for token, end in zip(ids, end_offsets[side]):
                groups[group_index][side].append(token)
                group_index += end in shared_boundaries
        return groups

    return group_tokens


def brute_force_alignment(documents, groups_of) -> list[tuple]:
    """Compute the expected rows of ``tokenizer_alignment`` in plain Python."""
    groups_by_doc = {doc_id: groups_of(text) for doc_id, text in documents}
    links = {
        doc_id: [link for group in groups for link in product(*group)]
        for doc_id, groups in groups_by_doc.items()
    }
    counts = Counter(link for doc_links in links.values() for link in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    def build_row(doc_id: int) -> tuple:
        groups = groups_by_doc[doc_id]
        doc_links = links[doc_id]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        return (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(doc_links),
            sum(counts[link] == max_counts[link[0]] for link in doc_links),
            sum(counts[link] for link in doc_links),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )

    return sorted(map(build_row, groups_by_doc))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"], indirect=True)
def test_query_matches_brute_force(spark, folder, groups_of):
    documents = read_rows(folder, "documents", "doc_id", "text")
    assert rows(
        queries.tokenizer_alignment(spark, str(folder))
    ) == brute_force_alignment(documents, groups_of)


def test_per_word_alignment_matches_full_text_encoding(table, files, groups_of):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(6000)
    ]
    aligned = align_tokens(table(DOCUMENTS_SCHEMA, enumerate(texts)), *files)
    actual = rows(aligned.select("doc_id", token_groups("alignment")))
    assert [list(map(tuple, groups)) for _, groups in actual] == list(
        map(groups_of, texts)
    )


@pytest.mark.parametrize("limit", [0, 3_000])
def test_score_links_falls_back_to_join_above_broadcast_limit(
    spark, table, files, groups_of, limit
):
    rng = random.Random(2)
    documents = [(i, prose(rng, 40)) for i in range(40)] + [
        (40, None),
        (41, "x" + "=" * 900),
        (42, "0" * 700),
    ]
    aligned = align_tokens(table(DOCUMENTS_SCHEMA, documents), *files)
    with configured(spark, {BROADCAST_LIMIT: str(limit)}):
        scored = aligned.join(score_links(aligned, count_links(aligned)), "row_id")
        actual = rows(
            scored, "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
        )
    assert actual == [row[:-1] for row in brute_force_alignment(documents, groups_of)]


def test_large_group_is_counted_without_enumerating_links(table):
    group = (
        np.repeat([2 * 7, 2 * 8, 2 * 5 + 1], [100_000, 1, 200_000])
        .astype("<u4")
        .tobytes()
    )
    aligned = table(
        "row_id bigint, alignment binary", [(1, group), (2, group[-4 * 200_002 :])]
    )
    counts = count_links(aligned)
    assert rows(counts) == [(7, 5, 2, True), (8, 5, 2, True)]
    n_links = 100_001 * 200_000
    assert rows(score_links(aligned, counts)) == [
        (1, n_links, n_links, 2 * n_links),
        (2, 400_000, 400_000, 800_000),
    ]


@given(st.sets(st.integers(1, 299)), st.sets(st.integers(1, 299)))
@settings(deadline=None)
def test_pointer_jumping_labels_tokens_with_next_shared_boundary(
    a_boundaries, b_boundaries
):
    a_ends = sorted({*a_boundaries, 300})
    b_ends = sorted({*b_boundaries, 300})
    shared_boundaries = set(a_ends) & set(b_ends)
    expected = [
        a_ends.index(min(offset for offset in shared_boundaries if offset >= end))
        for end in a_ends + b_ends
    ]
    assert label_groups(np.array(a_ends), np.array(b_ends)).tolist() == expected


def test_encodes_full_text_when_vocabulary_has_multiword_tokens():
    phrase_encoder = Encoder(
        lambda texts: [[0] if text == "a b" else [] for text in texts], [b" a b"]
    )
    word_encoder = Encoder(lambda texts: [[0, 1] for _ in texts], [b" a", b" b"])
    assert Aligner(phrase_encoder, word_encoder)(["a b"]) == [
        np.array([0, 1, 3], "<u4").tobytes()
    ]


def test_handles_edge_case_rows(table, files):
    texts = [
        (None, "so"),
        (1, None),
        (2, ""),
        (3, "a▁b"),
        (4, "so so"),
        (4, "so so"),
        (5, "so " * 400_000),
    ]
    documents = table(
        f"{DOCUMENTS_SCHEMA}, row_id int, alignment int",
        [(*row, 0, 0) for row in texts],
    )
    invalid_utf8 = documents.limit(1).withColumns(
        {"doc_id": F.lit(6), "text": F.lit(b"so \xff").cast("string")}
    )
    aligned = align_tokens(documents.union(invalid_utf8), *files)
    scored = aligned.join(score_links(aligned, count_links(aligned)), "row_id")
    assert rows(scored, "doc_id", "n_groups", "n_links", "count_sum") == [
        (None, 1, 1, 4),
        *((doc_id, 0, 0, 0) for doc_id in (1, 2, 3)),
        (4, 2, 2, 8),
        (4, 2, 2, 8),
        (5, 400_001, 400_001, 1_600_001),
        (6, 0, 0, 0),
    ]
    empty_df = align_tokens(documents.limit(0), *files)
    assert score_links(empty_df, count_links(empty_df)).count() == 0
