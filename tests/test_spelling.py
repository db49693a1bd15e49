import random

import pytest

from termloom.operators.terms import StopList
from termloom.search.spelling import fuzzy_match_terms, suggest_spellings
from tests.support import make_index, rows, make_stop_words_df


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(target):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def test_suggestions_are_ranked_by_edit_distance_then_frequency_then_term(
    spark, table, any_size
):
    index = make_index(spark, [("a", "cart card care guitar then"), ("b", "care car")])
    queries = [
        (1, "Car Car guitar The"),
        (2, "giutar guita\N{GUITAR} nothing"),
        (3, None),
    ]
    queries_df = table("query_id bigint, query_text string", queries)
    assert rows(
        suggest_spellings(index, queries_df, StopList(make_stop_words_df(spark)), n=3)
    ) == [
        (1, "Car", 1, "car", 0, 1),
        (1, "Car", 2, "care", 1, 2),
        (1, "Car", 3, "card", 1, 1),
        (2, "giutar", 1, "guitar", 2, 1),
        (2, "guita\N{GUITAR}", 1, "guitar", 1, 1),
    ]


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_fuzzy_matching_agrees_with_brute_force_across_term_lengths(table, max_edits):
    rng = random.Random(3)

    def apply_random_edits(word: str) -> str:
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", *"abé\N{GUITAR}"])
                + word[position + rng.randint(0, 1) :]
            )
        return word

    terms = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 16))) for _ in range(120)}
    )
    tokens = {apply_random_edits(term) for term in terms * 2} - {""}
    distances = (
        (token, term, edit_distance(token, term)) for token in tokens for term in terms
    )
    actual = fuzzy_match_terms(
        table("token string", zip(tokens)), table("term string", zip(terms)), max_edits
    )
    assert rows(actual, "token", "term", "edits") == sorted(
        row for row in distances if row[2] <= max_edits
    )
