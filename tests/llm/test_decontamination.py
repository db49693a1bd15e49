import random
import re

from hypothesis import given
from hypothesis import strategies as st

from termloom.llm import queries
from termloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from termloom.llm.edit_distance import find_closest_match
from tests.llm.support import DOCUMENTS_SCHEMA, edited, read_rows, words
from tests.support import rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text, anywhere: bool = True) -> int:
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distance, start, end = find_closest_match(pattern, text, len(pattern))
    assert (
        distance
        == reference_edit_distance(pattern, text)
        == reference_edit_distance(pattern, text[start:end], anywhere=False)
    )
    assert find_closest_match(pattern, text, distance - 1) is None


def test_finds_exactly_the_matches_within_error_rate(table):
    rng = random.Random(2)
    items = [rng.choices("abcdef", k=rng.randint(5, 30)) for _ in range(12)]
    texts = [
        rng.choices("abcdef", k=rng.randint(0, 15))
        + edited(rng, item := rng.choice(items), rng.randint(0, len(item) // 2))
        + rng.choices("abcdef", k=rng.randint(0, 15))
        for _ in range(150)
    ]
    distances = [
        (d, i, reference_edit_distance(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    matches = find_contamination(
        table(DOCUMENTS_SCHEMA, enumerate(map(" ".join, texts))),
        table(BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
        error_rate=0.25,
        block_bytes=400,
    )
    expected = [
        (d, i, distance)
        for d, i, distance in distances
        if distance <= len(items[i]) // 4
    ]
    assert rows(matches.groupBy("doc_id", "item_id").min("distance")) == expected


def test_query_flags_only_documents_containing_benchmark_items(spark, data_dir):
    folder = data_dir / "sf0.01"

    def read_normalized(table_name: str, id_col: str) -> list[tuple[int, str]]:
        return [
            (n, " ".join(re.findall(r"\w+", text.lower())))
            for n, text in read_rows(folder, table_name, id_col, "text")
        ]

    items = read_normalized("benchmark", "item_id")
    expected = sorted(
        (doc_id, [n for n, item in items if item in text])
        for doc_id, text in read_normalized("documents", "doc_id")
    )
    assert (
        rows(queries.benchmark_leaks(spark, str(folder)), "doc_id", "item_ids")
        == expected
    )


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(table):
    quote = "WHICH river, flows\npast thé old mill"
    filler = "😀 filler " * 100_000
    input_rows = [(None, quote), (1, None), (2, ""), (3, filler + quote + "?")]
    input_rows += [(4, "他问哪条河流过老磨坊呢"), (4, "clean")]
    documents = table(
        f"{DOCUMENTS_SCHEMA}, item_id string, kept int",
        [(*row, "own", 1) for row in input_rows + input_rows[-2:]],
    )
    question = (7, "Which river flows past the old mill?")
    items_without_words = [(8, None), (9, ""), (10, "?!")]
    benchmark = table(
        BENCHMARK_SCHEMA,
        [question, question, (None, "哪条河流过老磨坊？"), *items_without_words],
    )
    assert rows(
        find_contamination(documents, benchmark).drop("text_tag", "n_words")
    ) == [
        (None, 7, 1, 0, len(quote)),
        (3, 7, 1, len(filler), len(filler + quote)),
        (4, None, 0, 2, 10),
        (4, None, 0, 2, 10),
    ]
    clean_rows = [(1, None), (2, ""), (4, "clean"), (4, "clean")]
    assert rows(drop_contaminated(documents, benchmark)) == [
        (*row, "own", 1) for row in clean_rows
    ]


def test_short_items_match_unless_excluded_by_min_words(table):
    items = [
        "Guernica",
        "painted Guernica",
        "Who painted Guernica",
        "Who painted Guernica, 1937?",
    ]
    documents = table(
        DOCUMENTS_SCHEMA,
        [
            (1, "Quiz: who painted Guernica, 1937? Go."),
            (2, "Who drew Guernica?"),
            (3, "Who?"),
        ],
    )
    benchmark = table(BENCHMARK_SCHEMA, enumerate(items, 1))
    actual = rows(
        flag_contaminated(documents, benchmark), "doc_id", "item_ids", "max_words"
    )
    assert actual == [(1, [1, 2, 3, 4], 4), (2, [1], 1), (3, [], None)]
    assert rows(drop_contaminated(documents, benchmark, min_words=2), "doc_id") == [
        (2,),
        (3,),
    ]


def test_query_matches_reference_edit_distance_on_edited_items(spark, table, tmp_path):
    rng = random.Random(7)
    items = [words(rng, n) for n in (3, 9, 20, 41)]
    quotes = [edited(rng, item, n % len(item)) for item in items for n in range(12)]
    texts = [words(rng, 9) + quote + words(rng, 9) for quote in quotes]
    for name, schema, word_lists in (
        ("documents", DOCUMENTS_SCHEMA, texts),
        ("benchmark", BENCHMARK_SCHEMA, items),
    ):
        table(schema, enumerate(map(" ".join, word_lists))).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    expected_ids = (
        [
            i
            for i, item in enumerate(items)
            if reference_edit_distance(item, text) <= len(item) // 5
        ]
        for text in texts
    )
    assert rows(
        queries.benchmark_leaks(spark, str(tmp_path)), "doc_id", "item_ids"
    ) == list(enumerate(expected_ids))


def test_either_table_may_be_empty(table):
    assert (
        flag_contaminated(
            table(DOCUMENTS_SCHEMA, []), table(BENCHMARK_SCHEMA, [(1, "a b c d e")])
        ).count()
        == 0
    )
    assert rows(
        flag_contaminated(
            table(DOCUMENTS_SCHEMA, [(1, "a")]), table(BENCHMARK_SCHEMA, [])
        )
    ) == [(1, False, [], None, None)]
