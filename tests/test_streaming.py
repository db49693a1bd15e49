"""Test each streaming job over several input batches, with restarts between them and one batch replayed."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from termloom.clustering.kmeans import kmeans
from termloom.clustering.model import StoredModel
from termloom.clustering.runs import Run
from termloom.functions.distances import COSINE
from termloom.operators.index import with_idf
from termloom.sources.tables import SCHEMAS, stream_table
from termloom.streaming.arrivals import (
    ClusterAssignmentStream,
    OnlineKMeansStream,
    QueryAlertStream,
)
from termloom.streaming.corpus import CorpusSyncStream, TermStatisticsStream
from termloom.streaming.reviews import DailyReviewersStream
from tests.compare import assert_same_rows
from tests.support import SAMPLE_FILES, make_index, rows, make_stop_words_df

NOON = datetime(2025, 1, 10, 12)
TWO_TOPIC_TEXTS = [
    ("a", "drum bass"),
    ("b", "leaf root"),
    ("c", "drum bass"),
    ("d", "leaf root"),
]
RUN = Run(COSINE, 2)


def crash_before_checkpoint_commit(job, stream):
    """Fail after the batch is written but before Spark commits it to the checkpoint, forcing a replay."""

    def raise_interrupted():
        raise InterruptedError

    job.publish = raise_interrupted
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream)


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Provide a helper that feeds each input batch to a new job instance and returns the last instance."""

    def run_batches(make_job, table_name, *batches):
        job_dir = str(tmp_path / "job")
        for batch_index, batch in enumerate(batches):
            batch_df = table(SCHEMAS[table_name], batch).coalesce(1)
            batch_df.write.mode("append").parquet(f"{tmp_path}/{table_name}.parquet")
            job = make_job(job_dir)
            stream = stream_table(spark, str(tmp_path), table_name)
            if batch_index == 0:
                crash_before_checkpoint_commit(job, stream)
            else:
                job.catch_up(stream)
        return job

    return run_batches


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Return a saved k-means model where cluster 0 is about music and cluster 1 is about plants."""
    index = make_index(spark, TWO_TOPIC_TEXTS)
    stored_model = StoredModel(spark, str(tmp_path_factory.mktemp("model")))
    return stored_model.save(
        kmeans(index.vectors(), [RUN]), index, make_stop_words_df(spark)
    )


def put(change_id, text, path=None, hours=0):
    return (
        change_id,
        path or f"new/{change_id}",
        "put",
        text,
        NOON + timedelta(hours=hours),
    )


def delete(change_id, path, hours=0):
    return change_id, path, "delete", None, NOON + timedelta(hours=hours)


def test_daily_counts_include_old_events_but_exclude_late_arrivals(spark, deliver):
    def make_review(review_id, reviewer_id, days_ago=0, delay=timedelta(0)):
        review_time = NOON - timedelta(days=days_ago)
        return (
            review_id,
            "A",
            reviewer_id,
            5.0,
            "text",
            review_time,
            review_time + delay,
        )

    week = timedelta(days=7)
    job = deliver(
        lambda job_dir: DailyReviewersStream(spark, job_dir),
        "reviews",
        [
            make_review(1, "u"),
            make_review(1, "u"),
            make_review(2, None),
            make_review(3, "v", delay=week + timedelta.resolution),
        ],
        [
            make_review(1, "u"),
            make_review(4, "u", delay=week),
            make_review(5, "w", delay=-week),
        ],
        [make_review(6, "u", days_ago=366)],
    )
    assert rows(job.counts()) == [
        (date(2024, 1, 10), "A", 1, 1),
        (date(2025, 1, 10), "A", 2, 3),
    ]
    assert rows(job.too_late(), "review_id", "review_text") == [(3, "text")]


def test_files_with_same_name_merge_into_one_document_across_batches(spark, deliver):
    batches = [
        [("a/x", "one two"), ("a/y", "two")],
        [("b/x", "two three three"), ("b/empty", "")],
        [("c/x", "one three four"), ("c/z", "the four")],
    ]
    stop_words = make_stop_words_df(spark)
    job = deliver(
        lambda job_dir: TermStatisticsStream(spark, job_dir, stop_words),
        "corpus_files",
        *batches,
    )
    index = make_index(
        spark, [(path[2:], text) for batch in batches for path, text in batch]
    )
    assert_same_rows(job.statistics(), with_idf(index.terms.frame, index.n_files))


def test_corpus_sync_keeps_latest_change_regardless_of_arrival_order(
    spark, table, deliver
):
    files = table(
        SCHEMAS["corpus_files"],
        [("a/kept", "kept"), ("gone", "old"), ("edited", "old")],
    )
    job = deliver(
        lambda job_dir: CorpusSyncStream(spark, job_dir, files),
        "corpus_changes",
        [
            delete(1, "gone", hours=2),
            put(5, "winner", "edited"),
            delete(2, "unknown"),
            delete(3, "back"),
        ],
        [
            put(6, "too old", "gone", hours=1),
            put(4, "loser", "edited"),
            put(7, None, "back", hours=1),
        ],
    )
    assert rows(job.files()) == [
        ("a/kept", "kept", "kept", None),
        ("back", "back", "", 7),
        ("edited", "edited", "winner", 5),
    ]


def test_emits_one_alert_per_match_above_threshold(spark, table, deliver):
    index = make_index(spark, SAMPLE_FILES)
    queries = table(
        SCHEMAS["saved_queries"], [(1, "spark"), (2, "guitar strings"), (3, None)]
    )
    job = deliver(
        lambda job_dir: QueryAlertStream(
            spark, job_dir, index, make_stop_words_df(spark), queries, threshold=0.7
        ),
        "corpus_changes",
        [
            put(1, "Spark unheard"),
            put(1, "Spark unheard"),
            put(2, None),
            put(3, "guitar cluster"),
        ],
        [delete(5, "new/1")],
        [put(1, "Spark unheard"), put(4, "strings")],
    )
    assert rows(job.alerts()) == [
        (1, 1, "new/1", pytest.approx(1)),
        (4, 2, "new/4", pytest.approx(0.5**0.5)),
    ]


def test_assigns_new_documents_to_stored_model_clusters(spark, model, deliver):
    job = deliver(
        lambda job_dir: ClusterAssignmentStream(spark, job_dir, model, RUN),
        "corpus_changes",
        [put(1, "root leaf unheard"), put(2, "unheard")],
        [put(1, "root leaf unheard"), put(3, "drum leaf")],
    )
    assert rows(job.assignments()) == [
        (1, "new/1", 1, 0),
        (3, "new/3", 0, pytest.approx(0.5)),
    ]


def test_model_raises_for_unknown_run(model):
    with pytest.raises(ValueError, match="has no"):
        model.centroids(Run(COSINE, 3))


def test_online_kmeans_adds_new_terms_and_decays_old_weights(spark, model, deliver):
    job = deliver(
        lambda job_dir: OnlineKMeansStream(
            spark, job_dir, model, RUN, half_life=timedelta(hours=1)
        ),
        "corpus_changes",
        [put(1, "leaf moss"), put(2, "leaf", hours=1)],
        [put(1, "leaf moss"), put(3, "moss", hours=2)],
        [put(3, "moss", hours=2)],
    )
    assert rows(job.assignments(), "batch", "change_id", "cluster") == [
        (0, 1, 1),
        (0, 2, 1),
        (1, 3, 1),
    ]
    # The training documents and change 1 have decayed by two half-lives, change 2 by one. Duplicates are ignored.
    assert job.masses() == [0.5, 2.25]
    assert dict(rows(job.centroids(), "term", "weight")) == pytest.approx(
        {
            "bass": 0.5**0.5,
            "drum": 0.5**0.5,
            "root": 0.5**0.5 / 2 / 2.25,
            "leaf": (0.5**0.5 / 2 + 0.2**0.5 / 4 + 1 / 2) / 2.25,
            "moss": (0.8**0.5 / 4 + 1) / 2.25,
        }
    )
