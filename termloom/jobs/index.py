"""Jobs to create, refresh and search a persisted index, for a corpus that is searched more often than it changes."""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.weights import validate_scheme
from termloom.operators.incremental import IndexStore
from termloom.plans.storage import materialize
from termloom.search.single import top_documents, with_report_line
from termloom.sources.filesystem import require_path_absent
from termloom.sources.lines import read_query, read_stop_words
from termloom.sources.reports import write_report
from termloom.sources.tables import SCHEMAS


def create_index(spark: SparkSession, table: str, stop_list: str, store: str) -> None:
    """Index a table of ``file_path`` and ``file_text`` into ``store``, unless an index already exists there."""
    files_df = spark.read.schema(SCHEMAS["corpus_files"]).parquet(table)
    IndexStore(spark, store).create(files_df, read_stop_words(spark, stop_list))


def refresh_index(
    spark: SparkSession, changes: str, store: str, *, compact: bool = False
) -> None:
    """Apply a table of file upserts and deletes to the index in ``store``.

    The job is idempotent: changes that were already applied have no effect, so an interrupted run can be retried.
    """
    index_store = IndexStore(spark, store)
    index_store.refresh(spark.read.schema(SCHEMAS["corpus_changes"]).parquet(changes))
    if compact:
        index_store.compact()


def search_index(
    spark: SparkSession,
    query_file: str,
    store: str,
    output: str,
    *,
    n: int = 10,
    scheme: str = "tfidf",
    normalize: bool = False,
) -> DataFrame:
    """Search the index in ``store`` and write the ``n`` most relevant documents to ``output``.

    Fails if ``output`` exists. Returns ``rank``, ``doc_id``, ``score`` and the ``report_line`` that
    was written.
    """
    validate_scheme(scheme)
    require_path_absent(spark, output)
    query = read_query(spark, query_file)
    hits_df = top_documents(
        IndexStore(spark, store).open(), query, n, scheme, normalize
    )
    report_df = materialize(with_report_line(hits_df))
    write_report(report_df, output)
    return report_df
