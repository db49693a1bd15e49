from datetime import date, datetime

import pytest

from termloom.operators.incremental import IndexStore, ReviewerCountStore
from termloom.operators.index import compute_term_statistics
from termloom.sources import batches
from termloom.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    ZERO_SIZE_LIMITS_CONF,
    STOP_WORDS,
    configured,
    rows,
    make_stop_words_df,
)


def fail_before_commit_marker(monkeypatch, batch_id):
    """Make the job fail after writing a batch's tables but before writing its commit marker."""
    original_publish = batches.publish

    def failing_publish(uri, chunks):
        if uri.endswith(f"/{batch_id}.json"):
            raise InterruptedError
        original_publish(uri, chunks)

    monkeypatch.setattr(batches, "publish", failing_publish)


def test_reviewer_count_merge_resumes_after_failure_and_is_idempotent(
    spark, table, tmp_path, monkeypatch
):
    review_rows = [
        ("A", "u", 1),
        ("A", "u", 2),
        ("A", "u", 4),
        ("A", "v", 6),
        ("B", "u", 5),
    ]
    review_rows += [("A", None, 8), ("A", "w", 12)]
    reviews = table(
        "asin string, reviewer_id string, received_at timestamp_ntz",
        [
            (asin, reviewer_id, datetime(2024, month, 1))
            for asin, reviewer_id, month in review_rows
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit_marker(patch, 1)
        ReviewerCountStore(spark, str(tmp_path)).merge(reviews)

    store = ReviewerCountStore(spark, str(tmp_path))
    assert rows(store.counts()) == [("A", 1)]
    store.merge(reviews, before=date(2024, 10, 1))
    assert rows(store.counts()) == [("A", 2), ("B", 1)]
    store.merge(reviews)
    store.merge(reviews)
    assert rows(store.history()) == [
        (date(2024, 1, 1), "A", 1, 1),
        (date(2024, 4, 1), "A", 1, 2),
        (date(2024, 4, 1), "B", 1, 1),
        (date(2024, 10, 1), "A", 1, 3),
    ]


def test_remerging_partial_quarter_counts_all_reviewers(spark, table, tmp_path):
    reviews = [("A", "u", datetime(2024, 1, 5)), ("A", "v", datetime(2024, 2, 5))]
    store = ReviewerCountStore(spark, str(tmp_path))
    for snapshot in (reviews[:1], reviews):
        store.merge(
            table(
                "asin string, reviewer_id string, received_at timestamp_ntz", snapshot
            )
        )
    assert rows(store.history()) == [(date(2024, 1, 1), "A", 2, 2)]


def test_incremental_index_refresh_matches_full_rebuild(
    spark, table, tmp_path, monkeypatch
):
    def make_changes(*records):
        return table(
            SCHEMAS["corpus_changes"],
            [(*row, datetime(2025, 1, day)) for *row, day in records],
        )

    files = [
        ("a/x", "one two"),
        ("b/x", "two three"),
        ("gone", "four"),
        ("blanked", "five"),
        ("back", "six"),
    ]
    first_batch = make_changes(
        (1, "a/x", "put", "loses the tie", 5),
        (2, "a/x", "put", "two seven", 5),
        (3, "gone", "delete", None, 5),
        (4, "never there", "delete", None, 5),
        (5, "back", "delete", None, 5),
    )
    second_batch = make_changes(
        (6, "gone", "put", "too old to bring it back", 4),
        (7, "blanked", "put", None, 6),
        (8, "back", "DELETE", "not a deletion", 6),
        (9, "c/new", "put", "eight", 1),
        (9, "c/new", "put", "eight", 1),
    )
    store = IndexStore(spark, str(tmp_path))
    store.create(table(SCHEMAS["corpus_files"], files), make_stop_words_df(spark))
    store.refresh(first_batch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit_marker(patch, 2)
        store.refresh(second_batch)

    restarted = IndexStore(spark, str(tmp_path))
    restarted.refresh(second_batch)
    written_paths = sorted(tmp_path.rglob("*"))
    restarted.refresh(first_batch.union(second_batch))
    assert sorted(tmp_path.rglob("*")) == written_paths

    texts = [
        ("x", "two seven"),
        ("x", "two three"),
        ("back", "not a deletion"),
        ("new", "eight"),
    ]
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    index = restarted.open()
    assert max(get_job_ids()) == last_job_id
    assert rows(index.terms.frame) == rows(compute_term_statistics(index.postings))
    assert index.n_files == 5
    actual = {(doc_id, term): tf for doc_id, term, tf in rows(index.postings)}
    assert actual == brute_force.postings(texts, STOP_WORDS)

    restarted.compact()
    compacted = IndexStore(spark, str(tmp_path))
    compacted.refresh(second_batch)
    assert (
        batches.BatchLog(spark, str(tmp_path))
        .read("postings")
        .where("term = 'four'")
        .isEmpty()
    )
    with configured(spark, ZERO_SIZE_LIMITS_CONF):
        assert rows(compacted.open().postings) == rows(index.postings)
    assert compacted.open().n_files == 5

    compacted.refresh(make_changes((10, "d/new", "put", "eight nine", 7)))
    assert rows(compacted.open().terms.frame.where("term IN ('eight', 'nine')")) == [
        ("eight", 1, 2),
        ("nine", 1, 1),
    ]
