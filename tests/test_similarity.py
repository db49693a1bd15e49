import math
import random
from itertools import combinations

import pytest

from termloom.functions.distances import COSINE, EUCLIDEAN
from termloom.operators import similarity
from termloom.operators.similarity import pair_distances, find_similar_pairs
from tests import brute_force
from tests.support import STOP_WORDS, make_index, rows, make_topic_texts, make_vectors

TEXTS = make_topic_texts(150)
VECTORS = brute_force.unit_vectors(TEXTS, STOP_WORDS)


@pytest.fixture(scope="module")
def vectors(spark):
    return make_index(spark, TEXTS).vectors()


def expected_similar_pairs(threshold, vectors=VECTORS):
    cosines = (
        (a, b, brute_force.dot(vectors[a], vectors[b]))
        for a, b in combinations(sorted(vectors), 2)
    )
    return [
        (a, b, pytest.approx(cosine))
        for a, b, cosine in cosines
        if round(cosine, 9) >= threshold
    ]


def test_pair_distances_match_brute_force(vectors, table, any_size):
    known = [("d000", f"d{i:03}") for i in range(40)]
    known += [
        ("d003", "d000"),
        ("d000", "copy1"),
        ("zero", "zero"),
        ("zero", "long"),
        ("longer", "d001"),
    ]
    unknown = [("d000", None), (None, None), ("missing", "d000")]
    pair_rows = [(pair_id, *pair) for pair_id, pair in enumerate(known + unknown)]
    pairs = table("id int, left_doc string, right_doc string", pair_rows)
    expected = [
        (
            pytest.approx(brute_force.cost(COSINE, VECTORS[a], VECTORS[b])),
            pytest.approx(
                math.sqrt(brute_force.cost(EUCLIDEAN, VECTORS[a], VECTORS[b]))
            ),
        )
        for a, b in known
    ]
    assert [row[3:] for row in rows(pair_distances(vectors, pairs))] == expected + [
        (None, None)
    ] * 3


def test_pair_distances_for_unnormalized_vectors(spark, table):
    pairs = table("left_doc bigint, right_doc bigint", [(0, 1)])
    distances = pair_distances(make_vectors(spark, [[3, 4], [3]]), pairs)
    assert rows(distances) == [(0, 1, pytest.approx(0.4), pytest.approx(4))]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_similar_pairs_match_brute_force(vectors, threshold):
    assert rows(find_similar_pairs(vectors, threshold)) == expected_similar_pairs(
        threshold
    )


def test_similar_pairs_match_brute_force_for_large_tables_and_documents(
    spark, nothing_fits, monkeypatch
):
    monkeypatch.setattr(similarity, "_MAX_TERMS_PER_TASK", 300)
    assert rows(
        find_similar_pairs(make_index(spark, TEXTS).vectors(), 0.6)
    ) == expected_similar_pairs(0.6)


def make_similar_text_pairs(n_pairs: int) -> list[tuple[str, str]]:
    """Generate text pairs with cosine similarity near 0.55. The small vocabulary makes every bucket large."""
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(400)]
    samples = (rng.sample(vocabulary, 58) for _ in range(n_pairs))
    return [
        (f"{n}{side}", " ".join(words))
        for n, w in enumerate(samples)
        for side, words in (("a", w[:40]), ("b", w[18:]))
    ]


def test_sketches_prune_candidate_pairs_before_dot_products(vectors, monkeypatch):
    pair_counts = []
    original_dot_products = similarity.dot_products

    def dot_products_spy(doc_vectors, pairs):
        pair_counts.append(pairs.count())
        return original_dot_products(doc_vectors, pairs)

    monkeypatch.setattr(similarity, "dot_products", dot_products_spy)
    assert rows(find_similar_pairs(vectors, 0.6)) == expected_similar_pairs(0.6)
    monkeypatch.setattr(similarity, "_most_shared", lambda *_: "1")
    find_similar_pairs(vectors, 0.6)
    n_with_sketches, n_without_sketches = pair_counts
    assert n_with_sketches < n_without_sketches


def test_signature_selection_does_not_shuffle_sketches(
    vectors, nothing_fits, monkeypatch
):
    shuffled_columns = []
    original_join_lookup = similarity.join_lookup

    def join_lookup_spy(facts, lookup, on, *args, **kwargs):
        if on == "signature":
            shuffled_columns.extend(facts.columns)
        return original_join_lookup(facts, lookup, on, *args, **kwargs)

    monkeypatch.setattr(similarity, "join_lookup", join_lookup_spy)
    assert rows(find_similar_pairs(vectors, 0.6)) == expected_similar_pairs(0.6)
    assert shuffled_columns and "sketch" not in shuffled_columns
