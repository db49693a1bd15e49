import math
import random

import pytest

from termloom.functions.distances import COSINE
from termloom.queries.search import BATCH_SEARCH_SQL, approx_batch_search
from termloom.queries.sql import SAVED_SEARCH
from termloom.search import quality, single, variants
from termloom.search.batch import PreparedKeywordSearch
from tests import brute_force
from tests.compare import run_sql
from tests.support import SAMPLE_FILES, STOP_WORDS, make_index, rows, make_topic_texts

QUERIES_SCHEMA = "query_id bigint, query_text string"


@pytest.fixture(scope="module")
def index(spark):
    return make_index(spark, SAMPLE_FILES)


@pytest.fixture
def query(table):
    return lambda *lines: table("query_line string", [[line] for line in lines])


def scores(df) -> list[float]:
    return [score for _, score in rows(df, "doc_id", "score")]


@pytest.mark.parametrize(
    ("scheme", "expected"),
    [
        ("tfidf", [0.881519, 0.689761, 0, 0.156576, 0, 0.156576]),
        ("df", [0.960360, 0.722317, 0, 0.213543, 0, 0.213543]),
        ("df_floor", [0.707107, 0.5, 0, 0, 0, 0]),
    ],
)
def test_scores_for_each_weighting_scheme(index, query, scheme, expected):
    actual = single.score_documents(
        index, query("spark, data Guitar", "", "missing spark"), scheme
    )
    assert scores(actual) == pytest.approx(expected, abs=1e-6)


def test_unknown_weighting_scheme_raises(index):
    with pytest.raises(ValueError, match="bm25"):
        index.vectors("bm25")


def test_capitalized_query_matches_only_when_normalized(index, query):
    assert scores(single.score_documents(index, query("(Guitar)"))) == [0] * 6
    assert (
        sum(
            map(
                bool,
                scores(
                    single.score_documents(index, query("(Guitar)"), normalize=True)
                ),
            )
        )
        == 3
    )


def test_document_with_only_zero_weight_terms_scores_zero(spark, query):
    single_doc_index = make_index(spark, SAMPLE_FILES[:1])
    assert rows(single.top_documents(single_doc_index, query("spark"))) == [
        (1, "f1.txt", 0.0)
    ]
    assert rows(single_doc_index.vectors().entries) == [
        ("f1.txt", "data", 0.0),
        ("f1.txt", "spark", 0.0),
    ]


def test_top_n_is_padded_with_zero_scores_in_doc_id_order(spark, table, any_size):
    queries = table(
        QUERIES_SCHEMA, [(1, "strings"), (2, None), (3, "caf spark"), (3, "spark")]
    )
    hits = PreparedKeywordSearch(make_index(spark, SAMPLE_FILES), queries).hits(n=3)
    assert [
        doc_id[:2] for _, _, doc_id in rows(hits, "query_id", "rank", "doc_id")
    ] == [
        *("f4", "f6", "f1"),
        *("f1", "f2", "f3"),
        *("f1", "f5", "f2"),
    ]


def test_contributions_sum_to_score(index, table):
    prepared = PreparedKeywordSearch(
        index, table(QUERIES_SCHEMA, [(1, "spark data cluster")])
    )
    totals = prepared.breakdown().groupBy("doc_id").sum("contribution")
    assert dict(totals.collect()) == pytest.approx(
        dict(rows(prepared.scores(), "doc_id", "score"))
    )


def test_relevance_feedback_retrieves_documents_without_keyword(index, table, any_size):
    prepared = PreparedKeywordSearch(
        index, table(QUERIES_SCHEMA, [(1, "caf"), (2, "missing")])
    )
    hits = variants.search_with_feedback(prepared, n=3).collect()
    assert sorted((hit.query_id, hit.doc_id) for hit in hits if hit.score > 0) == [
        (1, "f4.txt"),
        (1, "f5.txt"),
        (1, "f6.txt"),
    ]
    assert len(hits) == 3


def test_relevance_feedback_with_common_term_pruning_matches_brute_force(spark, table):
    texts = make_topic_texts(120)
    keywords = ["t0w1", "t1w3", "common4", "solitary", "long7"]
    vectors = brute_force.unit_vectors(texts, STOP_WORDS)

    def get_top_hits(query_vector):
        cosines = {
            doc_id: 1 - brute_force.cost(COSINE, query_vector, vector)
            for doc_id, vector in vectors.items()
        }
        return sorted(cosines.items(), key=lambda hit: (-round(hit[1], 9), hit[0]))[:5]

    expected = []
    for query_id, keyword in enumerate(keywords):
        expanded = brute_force.mean(
            [
                vectors[doc_id]
                for doc_id, score in get_top_hits({keyword: 1})
                if score > 0
            ]
        )
        expanded[keyword] += 1
        for rank, (doc_id, score) in enumerate(get_top_hits(expanded), 1):
            expected.append((query_id, rank, doc_id, pytest.approx(score)))
    prepared = PreparedKeywordSearch(
        make_index(spark, texts), table(QUERIES_SCHEMA, enumerate(keywords))
    )
    assert rows(variants.search_with_feedback(prepared, n=5)) == expected


def test_similar_documents_include_duplicate_but_exclude_source(spark, table):
    vectors = make_index(
        spark, [*SAMPLE_FILES, ("f0.txt", SAMPLE_FILES[4][1])]
    ).vectors()
    similar = variants.find_similar_documents(
        vectors, table("doc_id string", [["f5.txt"]]), n=1
    )
    assert rows(similar) == [("f5.txt", 1, "f0.txt", pytest.approx(1))]


def test_ndcg_accounts_for_unretrieved_relevant_documents(table):
    hits = table(
        "query_id bigint, rank int, doc_id string",
        [(1, 1, "a"), (1, 2, "b"), (2, 1, "a")],
    )
    grades = [
        (1, "a", -1),
        (1, "b", 1),
        (1, "b", 2),
        (1, "b", None),
        (1, "gone", 3),
        (2, "a", 0),
    ]
    metrics = quality.evaluate_hits(
        hits, table("query_id bigint, doc_id string, grade int", grades)
    )
    assert rows(metrics) == [
        (1, 1, pytest.approx(2 / math.log2(3) / (3 + 2 / math.log2(3))))
    ]


def test_approximate_search_keeps_hits_that_depend_on_all_keywords(
    spark, table, any_size
):
    keywords = "aa bb cc dd ee"
    texts = [keywords] * 10 + keywords.split() * 300 + [f"other{n}" for n in range(40)]
    index = make_index(spark, [(f"d{n:04}", t) for n, t in enumerate(texts)])
    queries = [(1, keywords), (2, None)]
    actual = rows(variants.search_approximate(index, table(QUERIES_SCHEMA, queries)))
    assert actual == [(1, n + 1, f"d{n:04}", pytest.approx(1)) for n in range(10)]


def test_term_products_sum_to_score(index, query):
    lines = query("spark data cluster")
    sums = single.compute_term_products(index, lines).groupBy("doc_id").sum("product")
    assert dict(sums.collect()) == pytest.approx(
        dict(single.score_documents(index, lines).collect())
    )


def test_approximate_search_reaches_90_percent_recall_with_exact_scores(
    spark, data_dir
):
    folder = data_dir / "sf0.01"
    approx_hits = approx_batch_search(spark, folder).toPandas()
    exact_scores = run_sql(
        f"WITH {SAVED_SEARCH} SELECT query_id, doc_id, score AS true FROM scores",
        folder,
    )
    joined = approx_hits.merge(exact_scores.to_pandas())
    assert joined["score"].tolist() == pytest.approx(joined["true"].tolist())
    exact_hits = run_sql(BATCH_SEARCH_SQL, folder).to_pandas().query("score > 0")
    assert len(approx_hits.merge(exact_hits, on=["query_id", "doc_id"])) >= 0.9 * len(
        exact_hits
    )


def test_approximate_search_finds_keywords_occurring_only_in_long_documents(
    spark, table, any_size
):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(3_000)]
    texts = [rng.sample(vocabulary, rng.choice([3, 20, 20, 60])) for _ in range(1_500)]
    texts += [[*rng.sample(vocabulary, 400), "appendix"] for _ in range(250)]
    texts += [["notes", "w1"]] * 4 + [
        [*rng.sample(vocabulary, 300), "notes"] for _ in range(220)
    ]
    index = make_index(
        spark, [(f"d{n:04}", " ".join(words)) for n, words in enumerate(texts)]
    )
    queries = table(
        QUERIES_SCHEMA,
        enumerate(["appendix", "notes", "appendix notes", "appendix w7 w8", "w9"]),
    )
    exact = [
        (*key, pytest.approx(score))
        for *key, score in rows(PreparedKeywordSearch(index, queries).hits())
    ]
    assert rows(variants.search_approximate(index, queries)) == exact
