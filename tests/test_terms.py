import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.functions.text import tokens_of
from termloom.operators import terms
from termloom.operators.index import summarize_index
from termloom.operators.terms import StopList, analyze, audit_tokens, profile_corpus
from tests import brute_force
from tests.support import (
    SAMPLE_FILES,
    STOP_WORDS,
    make_index,
    get_physical_plan,
    rows,
    make_stop_words_df,
)

DOCUMENTS_SCHEMA = "doc_id string, text string"

# Letters with special lowercase mappings, digits from three scripts, and assorted whitespace and non-whitespace.
EDGE_CASE_CHARACTERS = (
    "aZ19,.'-( \t\r\n\x0b\x1c\x1f\x85\xa0éß\N{EM SPACE}\N{LINE SEPARATOR}\N{ZERO WIDTH SPACE}"
    "\N{ZERO WIDTH NO-BREAK SPACE}\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
    "\N{ARABIC-INDIC DIGIT THREE}\N{MATHEMATICAL BOLD DIGIT ONE}\N{SUPERSCRIPT TWO}\N{GUITAR}"
)


def expected_postings(texts, stop_words):
    return sorted(
        (*key, tf) for key, tf in brute_force.postings(texts, stop_words).items()
    )


def test_tokenizer_splits_on_commas_and_periods_except_between_digits(table):
    cases = {
        "Hello, world.": ["Hello", "world"],
        "1,000.50 1.2.3": ["1,000.50", "1.2.3"],
        "a.1 1.a 1..2": ["a", "1", "1", "a", "1", "2"],
        "U.S.A.": ["U", "S", "A"],
        "don't a;b/c --": ["don't", "a;b/c", "--"],
        " , ": [],
    }
    texts = table("text string", [[text] for text in cases])
    assert dict(texts.select("text", tokens_of("text")).collect()) == cases


@settings(max_examples=4, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_postings_match_brute_force_on_edge_case_text(spark, table, rng):
    texts = [
        (f"d{i // 2}", "".join(rng.choices(EDGE_CASE_CHARACTERS, k=300)))
        for i in range(100)
    ]
    stop_words = ["a", "k", "i", "Z", " 1", "a'", ""]
    postings, _ = analyze(
        table(DOCUMENTS_SCHEMA, [*texts, ("none", None)]),
        make_stop_words_df(spark, stop_words),
    )
    assert rows(postings) == expected_postings(texts, stop_words)


def test_term_counting_uses_one_shuffle_and_no_python_udfs(spark, table):
    postings, n_texts = analyze(
        table(DOCUMENTS_SCHEMA, SAMPLE_FILES), make_stop_words_df(spark)
    )
    assert n_texts == 7
    assert get_physical_plan(postings).count("Exchange") == 1
    assert "Python" not in get_physical_plan(postings)


@pytest.mark.parametrize("parquet_from", [0, 10_000])
def test_skewed_document_is_split_and_merged(spark, table, monkeypatch, parquet_from):
    monkeypatch.setattr(terms, "_MIN_TEXTS_FOR_PARQUET", parquet_from)
    texts = [
        ("index.txt" if i < 600 else f"d{i}", f"shared word{i // 7} Shared")
        for i in range(1800)
    ]
    documents = table(DOCUMENTS_SCHEMA, texts)
    assert profile_corpus(documents).large_documents == ["index.txt"]
    for store in (False, True):
        postings, _ = analyze(documents, make_stop_words_df(spark), store=store)
        assert rows(postings) == expected_postings(texts, STOP_WORDS)


def test_min_tasks_sets_partition_count_for_small_corpus(spark, table):
    postings, _ = analyze(
        table(DOCUMENTS_SCHEMA, SAMPLE_FILES), make_stop_words_df(spark), min_tasks=5
    )
    assert postings.rdd.getNumPartitions() == 5
    assert rows(postings) == expected_postings(SAMPLE_FILES, STOP_WORDS)


@pytest.mark.parametrize("inline_limit", [100, 2])
def test_stop_word_filtering_matches_with_and_without_inlining(
    spark, table, monkeypatch, inline_limit
):
    monkeypatch.setattr(terms, "MAX_INLINE_STOP_WORDS", inline_limit)
    texts = [("d", "The don't (the) (don't) -- E-mail E-mail")]
    assert rows(
        audit_tokens(
            table(DOCUMENTS_SCHEMA, texts), StopList(make_stop_words_df(spark))
        )
    ) == [
        ("(don't)", "kept", "dont", 1),
        ("(the)", "stop_after", None, 1),
        ("--", "empty", None, 1),
        ("E-mail", "kept", "email", 2),
        ("The", "stop_before", None, 1),
        ("don't", "stop_before", None, 1),
    ]
    postings, _ = analyze(table(DOCUMENTS_SCHEMA, texts), make_stop_words_df(spark))
    assert rows(postings) == expected_postings(texts, STOP_WORDS)


def test_empty_stop_list_keeps_every_word(spark, table):
    postings, _ = analyze(
        table(DOCUMENTS_SCHEMA, SAMPLE_FILES), make_stop_words_df(spark, [])
    )
    assert rows(postings) == expected_postings(SAMPLE_FILES, [])


def test_empty_corpus_summary_is_all_zeros(spark, table):
    assert rows(
        summarize_index(table(DOCUMENTS_SCHEMA, []), make_index(spark, []))
    ) == [(0,) * 8]
