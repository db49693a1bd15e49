"""Input tables and indexes shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.index import Index, build_index, index_products
from termloom.operators.terms import StopList
from termloom.operators.vectors import Vectors
from termloom.search.batch import PreparedKeywordSearch
from termloom.sources.corpus import as_documents
from termloom.sources.tables import read_table


def tables(spark: SparkSession, sf_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the named tables from ``sf_dir``."""
    return [read_table(spark, sf_dir, name) for name in table_names]


def corpus_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``corpus_files`` as ``file_path``, ``doc_id``, ``text``."""
    return as_documents(read_table(spark, sf_dir, "corpus_files"))


def stop_list(spark: SparkSession, sf_dir: str) -> StopList:
    """Load ``stop_words`` as a :class:`StopList` for filtering tokens."""
    return StopList(read_table(spark, sf_dir, "stop_words"))


def corpus_index(spark: SparkSession, sf_dir: str) -> Index:
    """Build the index for ``corpus_files``."""
    return build_index(
        corpus_documents(spark, sf_dir), read_table(spark, sf_dir, "stop_words")
    )


def corpus_vectors(spark: SparkSession, sf_dir: str) -> Vectors:
    """Build L2-normalized TF-IDF vectors for ``corpus_files``."""
    return corpus_index(spark, sf_dir).vectors()


def product_index(spark: SparkSession, sf_dir: str) -> Index:
    """Index products by the text of their ``reviews``."""
    return index_products(*tables(spark, sf_dir, "reviews", "stop_words"))


def prepare_saved_search(
    spark: SparkSession, sf_dir: str, normalize: bool = False
) -> PreparedKeywordSearch:
    """Prepare a keyword search for ``saved_queries`` against the corpus index."""
    queries = read_table(spark, sf_dir, "saved_queries")
    return PreparedKeywordSearch(
        corpus_index(spark, sf_dir), queries, normalize=normalize
    )
