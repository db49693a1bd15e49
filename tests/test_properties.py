"""Property-based tests of invariants on generated corpora."""

import math
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from termloom.clustering.kmeans import kmeans
from termloom.clustering.runs import Run
from termloom.functions.distances import EUCLIDEAN
from termloom.functions.weights import SCHEMES
from termloom.operators.index import build_index
from termloom.operators.vectors import document_norms
from termloom.plans.storage import materialize_with_stats
from termloom.search.single import top_documents_by_scheme
from tests.compare import assert_same_rows
from tests.support import (
    NO_COALESCE_CONF,
    configured,
    make_index,
    rows,
    make_stop_words_df,
    make_topic_texts,
)

WORDS = st.lists(
    st.sampled_from(["the", "ab", "Ab,", "cd", "1.5", "e-f", "gh", "ij", "--"]),
    max_size=8,
)
TEXTS = st.lists(
    st.tuples(st.sampled_from("abcdefgh"), WORDS.map(" ".join)), min_size=5, max_size=12
)
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=3, deadline=None, database=None, derandomize=True
)


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(yield_then_fail, df.schema)


@FAST_HYPOTHESIS_SETTINGS
@given(TEXTS, st.sampled_from(SCHEMES))
def test_vectors_have_unit_or_zero_norm(spark, texts, scheme):
    norms = rows(
        document_norms(make_index(spark, texts).vectors(scheme).entries), "norm"
    )
    assert all(norm == 0 or math.isclose(norm, 1) for (norm,) in norms)


@FAST_HYPOTHESIS_SETTINGS
@given(TEXTS, WORDS)
def test_df_scheme_scores_are_bounded_and_invariant_to_repetition(
    spark, table, texts, words
):
    def search_with_repeats(n_repeats):
        index = make_index(
            spark, [(doc_id, f"{text} " * n_repeats) for doc_id, text in texts]
        )
        query = table("query_line string", [[word] for word in words * n_repeats])
        return top_documents_by_scheme(index, query, ["df", "df_floor"]).toArrow()

    baseline = search_with_repeats(1)
    assert all(0 <= score <= 1 + 1e-12 for score in baseline["score"].to_pylist())
    assert_same_rows(search_with_repeats(3), baseline)


def test_euclidean_cost_is_non_increasing(spark):
    vectors = make_index(spark, make_topic_texts(200, n_topics=6)).vectors()
    costs = [
        cost
        for _, cost in rows(
            kmeans(vectors, [Run(EUCLIDEAN, 7)]).trace(), "iteration", "cost"
        )
    ]
    assert len(costs) > 2 and all(
        later <= earlier for earlier, later in pairwise(costs)
    )


def test_clustering_is_invariant_to_partitioning_and_task_retries(spark, table):
    def compute_kmeans_history(documents):
        vectors = build_index(documents, make_stop_words_df(spark)).vectors()
        return kmeans(vectors, [Run(EUCLIDEAN, 4)], keep_history=True).history.toArrow()

    documents = table("doc_id string, text string", make_topic_texts(60))
    with configured(spark, NO_COALESCE_CONF):
        history_with_retries = compute_kmeans_history(
            fail_first_task_attempt(documents.repartition(3))
        )
    assert_same_rows(
        history_with_retries, compute_kmeans_history(documents.coalesce(1))
    )


def test_task_retries_do_not_double_count_rows(spark):
    materialized = materialize_with_stats(
        fail_first_task_attempt(spark.range(100_000, numPartitions=2))
    )
    assert materialized.n_rows == materialized.frame.count() == 100_000
