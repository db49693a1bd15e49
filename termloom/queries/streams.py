"""Queries that run each streaming job until all files of its source table are processed."""

from pyspark.sql import DataFrame, SparkSession

from termloom.clustering.kmeans import kmeans
from termloom.clustering.model import StoredModel
from termloom.operators.records import validate_metadata
from termloom.plans.parallel import spread
from termloom.plans.storage import new_scratch_path
from termloom.queries import sql
from termloom.queries.inputs import corpus_index, tables
from termloom.queries.kmeans import COSINE_RUN
from termloom.queries.products import PRODUCT_REPORT
from termloom.queries.text import TERM_STATISTICS_SQL
from termloom.sources.tables import read_table, stream_table
from termloom.streaming.arrivals import ClusterAssignmentStream, QueryAlertStream
from termloom.streaming.corpus import CorpusSyncStream, TermStatisticsStream
from termloom.streaming.reviews import DailyReviewersStream, TopProductsStream

# corpus, stops, terms -> arrivals
_INCOMING_DOCUMENTS = f"""
writes AS (SELECT DISTINCT change_id, file_path, file_text FROM corpus_changes WHERE change_kind != 'delete'),
new_postings AS (
    WITH texts AS (SELECT change_id AS doc_id, file_text AS text FROM writes), {sql.POSTINGS} FROM postings
),
arrivals AS (
    SELECT change_id, file_path, term,
           coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY change_id)), 0), 0) AS weight
    FROM writes JOIN (
        SELECT doc_id AS change_id, term, (1 + log10(tf)) * log10(n / df) AS raw
        FROM new_postings JOIN terms USING (term), corpus
    ) USING (change_id)
)"""


def train_corpus_model(spark: SparkSession, sf_dir: str) -> StoredModel:
    """Train a cosine k-means model with eight clusters on the corpus and save it."""
    index = corpus_index(spark, sf_dir)
    model = StoredModel(spark, new_scratch_path(spark, "model"))
    return model.save(
        kmeans(index.vectors(), [COSINE_RUN]),
        index,
        read_table(spark, sf_dir, "stop_words"),
    )


def stream_top_products_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the top-ten product report incrementally from a stream of review lines."""
    metadata = validate_metadata(spread(read_table(spark, sf_dir, "metadata_lines")))
    job = TopProductsStream(spark, new_scratch_path(spark, "top-products"), metadata)
    job.catch_up(stream_table(spark, sf_dir, "review_lines"))
    return job.report()


STREAM_TOP_PRODUCTS_REPORT_SQL = (
    f"WITH {sql.RAW_REVIEWS}, {sql.RANKING}, {PRODUCT_REPORT} FROM report"
)


def stream_daily_reviewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct reviewers per product and day in the stream, dropping reviews over a week late."""
    job = DailyReviewersStream(spark, new_scratch_path(spark, "daily-reviewers"))
    job.catch_up(stream_table(spark, sf_dir, "reviews"))
    return job.counts()


STREAM_DAILY_REVIEWERS_SQL = f"""WITH {sql.TYPED_REVIEWS}
SELECT review_time::DATE AS review_day, asin, count(DISTINCT reviewer_id) AS n_reviewers,
       count(DISTINCT review_id) AS n_reviews
FROM rated WHERE received_at <= review_time + INTERVAL 168 HOURS GROUP BY ALL"""


def stream_term_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute term statistics incrementally from a stream of document files."""
    stop_words = read_table(spark, sf_dir, "stop_words")
    job = TermStatisticsStream(
        spark, new_scratch_path(spark, "term-statistics"), stop_words
    )
    job.catch_up(stream_table(spark, sf_dir, "corpus_files"))
    return job.statistics()


STREAM_TERM_STATISTICS_SQL = TERM_STATISTICS_SQL


def stream_corpus_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a stream of out-of-order upserts and deletes to the stored document table and return it."""
    job = CorpusSyncStream(
        spark,
        new_scratch_path(spark, "corpus"),
        read_table(spark, sf_dir, "corpus_files"),
    )
    job.catch_up(stream_table(spark, sf_dir, "corpus_changes"))
    return job.files()


STREAM_CORPUS_SYNC_SQL = f"""WITH {sql.CHANGED_FILES}
SELECT file_path, string_split(file_path, '/')[-1] AS doc_id, file_text, change_id FROM files"""


def stream_query_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert for each incoming document that meets the similarity threshold for a saved query."""
    stop_words, queries = tables(spark, sf_dir, "stop_words", "saved_queries")
    index = corpus_index(spark, sf_dir)
    job = QueryAlertStream(
        spark, new_scratch_path(spark, "alerts"), index, stop_words, queries
    )
    job.catch_up(stream_table(spark, sf_dir, "corpus_changes"))
    return job.alerts()


STREAM_QUERY_ALERTS_SQL = f"""WITH {sql.SAVED_SEARCH}, {_INCOMING_DOCUMENTS}
SELECT change_id, query_id, file_path, sum(weight * query_weight) AS score
FROM arrivals JOIN matched USING (term) GROUP BY ALL HAVING round(score, 9) >= 0.15"""


def stream_cluster_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each incoming document to the nearest cluster of a trained model."""
    model = train_corpus_model(spark, sf_dir)
    job = ClusterAssignmentStream(
        spark, new_scratch_path(spark, "assignments"), model, COSINE_RUN
    )
    job.catch_up(stream_table(spark, sf_dir, "corpus_changes"))
    return job.assignments()


STREAM_CLUSTER_ASSIGNMENT_SQL = f"""WITH RECURSIVE {sql.CORPUS_VECTORS}, {sql.COSINE_KMEANS}, {_INCOMING_DOCUMENTS},
directions AS (
    SELECT cluster, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY cluster)) AS direction
    FROM last_means
),
costs AS (
    SELECT change_id, file_path, cluster, 1 - coalesce(sum(weight * direction), 0) AS cost
    FROM (FROM arrivals, (SELECT cluster FROM seeds)) LEFT JOIN directions USING (cluster, term) GROUP BY ALL
)
SELECT change_id, file_path, cluster, {sql.clamp_distance_noise("cost")} AS distance FROM costs
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY round(cost, 9), cluster) = 1"""
