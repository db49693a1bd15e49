import random
from collections import Counter

import pytest

from termloom.operators import terms
from termloom.operators.terms import StopList
from termloom.search.phrases import find_phrases, store_positions
from termloom.sources.postings import PositionFiles
from tests.support import rows, make_stop_words_df


@pytest.fixture
def search(spark, table, tmp_path):
    def run_search(files, queries, n=None):
        stop_list = StopList(make_stop_words_df(spark))
        path = str(tmp_path / "positions")
        store_positions(table("file_path string, text string", files), stop_list, path)
        queries_df = table("query_id bigint, query_text string", enumerate(queries))
        return rows(
            find_phrases(PositionFiles.open(spark, path), queries_df, stop_list, n)
        )

    return run_search


@pytest.mark.parametrize("longest_inline_list", [100, 0])
def test_phrase_matches_skip_filtered_tokens_allow_overlap_and_stay_within_files(
    search, monkeypatch, longest_inline_list
):
    monkeypatch.setattr(terms, "MAX_INLINE_STOP_WORDS", longest_inline_list)
    files = [
        ("x/a", "Strings of (the) -- guitar.\nStrings"),
        ("y/a", "guitar strings, GUITAR"),
        ("b", "la la la la guitar strings"),
        ("c", "la la la strings"),
        ("empty", ""),
        ("missing", None),
    ]
    queries = [
        "strings and Guitar",
        "la la",
        "la",
        "guitar unknown",
        "the",
        None,
        "strings la",
        "guitar strings",
    ]
    assert search(files, queries) == [
        (0, 1, "a", 2),
        (1, 1, "b", 3),
        (1, 2, "c", 2),
        (2, 1, "b", 4),
        (2, 2, "c", 3),
        (7, 1, "a", 2),
        (7, 2, "b", 1),
    ]


def test_top_documents_match_brute_force(search, any_size):
    rng = random.Random(5)
    files = [
        (f"{i}/d{i % 25:02}", rng.choices("xyz", [6, 3, 1], k=rng.randrange(40)))
        for i in range(40)
    ]
    files.append(("long", ["x", "y"] * 20_000))
    queries = [rng.choices("xyz", k=rng.randint(1, 6)) for _ in range(30)]
    expected = []
    for query_id, phrase in enumerate(queries):
        ngrams = (
            (path, words[i : i + len(phrase)])
            for path, words in files
            for i in range(len(words))
        )
        counts = Counter(
            path.rpartition("/")[2] for path, words in ngrams if words == phrase
        )
        top_hits = sorted(counts.items(), key=lambda hit: (-hit[1], hit[0]))[:7]
        expected += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    assert (
        search(
            [(path, " ".join(words)) for path, words in files],
            map(" ".join, queries),
            n=7,
        )
        == expected
    )


def test_empty_corpus_returns_no_matches(search):
    assert search([], ["guitar"]) == []
