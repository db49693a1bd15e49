import random

import pytest

from termloom.operators.terms import StopList
from termloom.search.snippets import with_snippets
from tests.support import rows, make_stop_words_df

FILES_SCHEMA = "file_path string, doc_id string, text string"
HITS_SCHEMA = "query_id bigint, doc_id string"
KEYWORDS_SCHEMA = "query_id bigint, term string"

# Maps each raw token to its normalized term, or None for stop words.
TERM_BY_TOKEN = {
    "Red": "red",
    "(red)": "red",
    "blue": "blue",
    "1,000.5": "10005",
    "don't": None,
    "dont": "dont",
    "the": None,
}


def brute_force_best_passage(
    files: dict[str, list[tuple[str, str]]], keywords: set[str], width: int
) -> tuple | None:
    """Find a document's best passage by exhaustive search. Each file is a list of (token, trailing separator) pairs."""
    candidates = []
    for path, token_pairs in files.items():
        for start in range(max(len(token_pairs) - width + 1, 1)):
            passage = token_pairs[start : start + width]
            matches = {
                start + i: TERM_BY_TOKEN[token]
                for i, (token, _) in enumerate(passage)
                if TERM_BY_TOKEN.get(token) in keywords
            }
            text = "".join([part for pair in passage for part in pair][:-1])
            n_keywords = len(set(matches.values()))
            candidates.append(
                (
                    -n_keywords,
                    -len(matches),
                    path,
                    start,
                    n_keywords,
                    text,
                    list(matches),
                )
            )
    return min(candidates)[2:] if min(candidates)[0] else None


@pytest.mark.parametrize("width", [1, 6])
def test_best_passage_matches_brute_force(spark, table, any_size, width):
    rng = random.Random(width)
    tokens = [*TERM_BY_TOKEN, *["other"] * 12]
    separators = [" ", ", ", ".\r\n", " 　 ", " ..."]
    documents = {
        f"d{n}": {
            f"{folder}/d{n}": [
                (rng.choice(tokens), rng.choice(separators))
                for _ in range(rng.randrange(30))
            ]
            for folder in "abc"[: rng.randint(1, 3)]
        }
        for n in range(60)
    }
    queries = {1: {"red"}, 2: {"red", "blue", "10005"}, 3: {"dont", "unknown"}}
    files = [
        (path, doc, " " + "".join(map("".join, doc_files[path])))
        for doc, doc_files in documents.items()
        for path in doc_files
    ]
    actual = with_snippets(
        table(HITS_SCHEMA, [(query, doc) for query in queries for doc in documents]),
        table(
            KEYWORDS_SCHEMA,
            [
                (query, term)
                for query, terms in queries.items()
                for term in [*terms, *terms]
            ],
        ),
        table(FILES_SCHEMA, files),
        StopList(make_stop_words_df(spark)),
        width,
    )
    expected = {
        (q, doc): brute_force_best_passage(doc_files, terms, width)
        for q, terms in queries.items()
        for doc, doc_files in documents.items()
    }
    assert rows(actual) == sorted(
        (*hit, *passage) for hit, passage in expected.items() if passage
    )


def test_snippet_extraction_scales_to_long_texts_and_separators(spark, table):
    separator = " " * 300_000
    files = table(
        FILES_SCHEMA,
        [
            ("f", "f", "word " * 200_000 + f"red{separator}blue{separator}"),
            ("g", "g", None),
        ],
    )
    hits = table(HITS_SCHEMA, [(1, "f"), (1, "g"), (1, "gone")])
    keywords = table(KEYWORDS_SCHEMA, [(1, "red"), (1, "blue")])
    actual = with_snippets(
        hits, keywords, files, StopList(make_stop_words_df(spark)), width=3
    )
    assert rows(actual) == [
        (1, "f", "f", 199_999, 2, f"word red{separator}blue", [200_000, 200_001])
    ]
