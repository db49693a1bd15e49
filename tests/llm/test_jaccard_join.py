import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from termloom.llm import jaccard_join, queries
from termloom.llm.components import connected_components
from termloom.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from termloom.llm.minhash import Scheme, prune_candidate_pairs
from tests.llm.support import DOCUMENTS_SCHEMA, edited, read_rows, words
from tests.support import rows


def brute_force_jaccard_join(
    documents: list[tuple[int, str]],
) -> list[tuple[int, int, int]]:
    shingles, neighbors = {}, defaultdict(set)
    for doc_id, text in documents:
        tokens = text.lower().split()
        shingles[doc_id] = {
            hash(tuple(tokens[start : start + 5]))
            for start in range(max(len(tokens) - 4, 1))
        }
    for a, b in combinations(shingles, 2):
        if 5 * min(len(shingles[a]), len(shingles[b])) >= 4 * max(
            len(shingles[a]), len(shingles[b])
        ):
            if 9 * len(shingles[a] & shingles[b]) >= 4 * (
                len(shingles[a]) + len(shingles[b])
            ):
                neighbors[a].add(b)
                neighbors[b].add(a)
    component_ids = {}
    for min_id in sorted(shingles):
        queue = [min_id]
        for doc_id in queue:
            if doc_id not in component_ids:
                component_ids[doc_id] = min_id
                queue += neighbors[doc_id]
    return [
        (doc_id, component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in sorted(shingles)
    ]


def test_query_matches_brute_force(spark, data_dir):
    folder = data_dir / "sf0.01"
    actual = rows(
        queries.near_copy_classes(spark, str(folder)), "doc_id", "class_id", "n_links"
    )
    assert actual == brute_force_jaccard_join(
        read_rows(folder, "documents", "doc_id", "text")
    )


@pytest.mark.usefixtures("nothing_fits")
def test_splitting_large_group_across_cells_preserves_all_edges(table):
    rng = random.Random(4)
    original = words(rng, 120)
    chain = [words(rng, 80)]
    boundary_text = [f"w{n}" for n in range(14)]
    while len(chain) < 40:
        chain.append(edited(rng, chain[-1], 1))
    texts = [edited(rng, original, rng.randint(0, 4)) for _ in range(300)] + chain
    texts += [boundary_text, boundary_text[:12], boundary_text[3:]]
    rng.shuffle(texts)
    documents = list(enumerate(map(" ".join, texts)))
    actual = find_near_duplicates(table(DOCUMENTS_SCHEMA, documents), cell_size=16)
    assert rows(actual, "doc_id", "class_id", "n_links") == brute_force_jaccard_join(
        documents
    )


@pytest.fixture
def n_pairs(monkeypatch) -> list[int]:
    """Record an upper bound on the candidate pair count across all tiles for each `_prune_tiles` call."""
    counts = []
    prune_tiles = jaccard_join._prune_tiles

    def prune_tiles_spy(tiles, scheme):
        counts.append(
            tiles.selectExpr("sum(pow(size(members), 2) / 2)").first()[0] or 0
        )
        return prune_tiles(tiles, scheme)

    monkeypatch.setattr(jaccard_join, "_prune_tiles", prune_tiles_spy)
    return counts


def test_dense_cluster_core_skips_pairwise_comparison(table, n_pairs):
    original = words(random.Random(6), 200)
    documents = [
        (n, " ".join([*original[: n % 200], str(n), *original[n % 200 + 1 :]]))
        for n in range(5000)
    ]
    actual = find_near_duplicates(table(DOCUMENTS_SCHEMA, documents), cell_size=16)
    assert set(rows(actual, "class_id", "n_links")) == {(0, 4999)} and n_pairs == [0]


def test_compares_near_duplicates_but_skips_texts_sharing_only_a_passage(
    table, n_pairs
):
    rng = random.Random(7)
    passage = words(rng, 80)
    texts = [passage + words(rng, n if n < 30 else 25) for n in range(1200)]
    texts += [edited(rng, text, 2) for text in texts[10:70]]
    documents = list(enumerate(map(" ".join, texts)))
    actual = find_near_duplicates(table(DOCUMENTS_SCHEMA, documents), cell_size=16)
    assert rows(actual, "doc_id", "class_id", "n_links") == brute_force_jaccard_join(
        documents
    )
    assert n_pairs[0] < math.comb(len(texts), 2) / 20


def test_pruning_drops_dissimilar_pairs_early_and_keeps_pairs_at_threshold():
    scheme = Scheme.reaching(0.8, 1e-5)
    rng = np.random.default_rng(0)
    assert (1 - 0.8**scheme.n_rows) ** scheme.n_bands < 1e-5
    beta_tail = sum(math.comb(33, n) * 0.8**n * 0.2 ** (33 - n) for n in range(25))
    assert scheme.chance_of_reaching(24, 32) == pytest.approx(beta_tail, abs=0.01)

    def measure_retention(n_common: int, n_steps: int | None = None) -> float:
        n_exclusive = (100 - n_common) // 2
        unions = rng.integers(0, 2**63, (2000, 100)).astype(np.uint64)
        shingles = np.hstack(
            [unions[:, n_exclusive:], unions[:, :-n_exclusive]]
        ).ravel()
        signatures, _ = scheme.sketch(shingles, np.arange(4001) * (100 - n_exclusive))
        return (
            len(
                prune_candidate_pairs(
                    signatures,
                    np.arange(4000).reshape(-1, 2),
                    scheme.hurdles()[:n_steps],
                )
            )
            / 2000
        )

    assert (
        measure_retention(80) == 1
        and measure_retention(50) < 0.01
        and measure_retention(20, n_steps=1) < 0.01
    )


def test_connected_components_of_shuffled_path_and_star_graphs(table):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((200, n) for n in range(100, 110)), (300, 300)]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 110), 200]
    ]
    assert rows(connected_components(table("node int, other int", edges))) == expected


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(table):
    long_text = " ".join(words(random.Random(5), 300_000))
    input_rows = [
        (None, "Two words"),
        (1, None),
        (2, " \n"),
        (3, "two\tWORDS"),
        (3, "two"),
    ]
    input_rows += [(4, long_text), (4, long_text), (5, long_text + " x")]
    documents = table(
        f"{DOCUMENTS_SCHEMA}, key string, kept int",
        [(*row, "own", 0) for row in input_rows],
    )
    assert rows(find_near_duplicates(documents).drop("text_tag")) == [
        (None, 3, 1, False),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 3, 0, True),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
    ]
    expected = [(1, None), (3, "two"), (3, "two\tWORDS"), (4, long_text)]
    assert rows(drop_near_duplicates(documents)) == [
        (*row, "own", 0) for row in expected
    ]


def test_empty_table(table):
    assert find_near_duplicates(table(DOCUMENTS_SCHEMA, [])).count() == 0


def test_distinguishes_long_words_with_polynomial_hash_collisions(table):
    # The Thue-Morse word and its complement.
    documents = [
        (flip, "".join("ab"[(n.bit_count() + flip) % 2] for n in range(1024)))
        for flip in (0, 1)
    ]
    assert rows(
        find_near_duplicates(table(DOCUMENTS_SCHEMA, documents)), "doc_id", "class_id"
    ) == [(0, 0), (1, 1)]
