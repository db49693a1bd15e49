"""Term weights, document vectors and stored indexes."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.incremental import IndexStore
from termloom.operators.vectors import document_norms as norms_of
from termloom.operators.vectors import keywords, build_posting_blocks, to_vector_rows
from termloom.plans.storage import new_scratch_path
from termloom.queries import sql
from termloom.queries.inputs import corpus_index, corpus_vectors, product_index, tables
from termloom.queries.sql import (
    CHANGED_VECTORS,
    CORPUS_VECTORS,
    CORPUS_WEIGHTS,
    PRODUCT_VECTORS,
)
from termloom.sources.postings import PostingFiles
from termloom.sources.tables import read_table, write_table

_KEYWORD_RANK = "(row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term))::INT"


def join_term_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each posting with the document frequency of its term."""
    return corpus_index(spark, sf_dir).frequencies


JOIN_TERM_STATS_SQL = f"WITH {CORPUS_WEIGHTS} SELECT doc_id, term, tf, df FROM weights"


def tfidf_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each posting."""
    return corpus_index(spark, sf_dir).weights("tfidf")


TFIDF_WEIGHTS_SQL = (
    f"WITH {CORPUS_WEIGHTS} SELECT doc_id, term, w_tfidf AS weight FROM weights"
)


def df_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each posting's weight using document frequency in place of term frequency."""
    return corpus_index(spark, sf_dir).weights("df")


DF_WEIGHTS_SQL = (
    f"WITH {CORPUS_WEIGHTS} SELECT doc_id, term, w_df AS weight FROM weights"
)


def df_floor_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the document frequency weights using floor division for N / df."""
    return corpus_index(spark, sf_dir).weights("df_floor")


DF_FLOOR_WEIGHTS_SQL = (
    f"WITH {CORPUS_WEIGHTS} SELECT doc_id, term, w_df_floor AS weight FROM weights"
)


def term_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each posting's weight under all three weighting schemes."""
    return corpus_index(spark, sf_dir).all_weights()


TERM_WEIGHTS_SQL = f"WITH {CORPUS_WEIGHTS} FROM weights"


def document_norms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the L2 norm of each document's TF-IDF vector."""
    return norms_of(tfidf_weights(spark, sf_dir)).select("doc_id", "norm")


DOCUMENT_NORMS_SQL = f"WITH {CORPUS_VECTORS} FROM docs"


def unit_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the L2-normalised TF-IDF matrix used for search and clustering."""
    return corpus_vectors(spark, sf_dir).entries


UNIT_VECTORS_SQL = f"WITH {CORPUS_VECTORS} FROM vectors"


def normalize_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the normalised ``df_floor`` matrix. Documents with only common terms remain zero vectors."""
    return corpus_index(spark, sf_dir).vectors("df_floor").entries


NORMALIZE_VECTORS_SQL = (
    f"WITH {CORPUS_WEIGHTS}, {sql.unit_vectors('df_floor')} FROM vectors"
)


def document_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a table with one sparse vector per document."""
    return write_table(
        to_vector_rows(corpus_vectors(spark, sf_dir)),
        new_scratch_path(spark, "vectors"),
    )


DOCUMENT_VECTORS_SQL = f"""WITH {CORPUS_VECTORS}
SELECT doc_id, norm, list(term ORDER BY term) AS terms, list(weight ORDER BY term) AS weights
FROM vectors JOIN docs USING (doc_id) GROUP BY doc_id, norm"""


def inverted_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return an inverted index of each term's documents and weights, in sorted blocks of 1,000."""
    index = corpus_index(spark, sf_dir)
    posting_files = PostingFiles.sized_for(
        new_scratch_path(spark, "inverted-index"), index.n_postings
    )
    return posting_files.write(build_posting_blocks(index.vectors()))


INVERTED_INDEX_SQL = f"""WITH {CORPUS_VECTORS},
blocks AS (
    SELECT *, ((row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 1000)::INT AS block FROM vectors
)
SELECT term, block, df, list(doc_id ORDER BY doc_id) AS doc_ids, list(weight ORDER BY doc_id) AS weights
FROM blocks JOIN terms USING (term) GROUP BY term, block, df"""


def document_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms in each document."""
    return keywords(corpus_vectors(spark, sf_dir))


DOCUMENT_KEYWORDS_SQL = f"""WITH {CORPUS_VECTORS}
SELECT doc_id, {_KEYWORD_RANK} AS rank, term, weight FROM vectors QUALIFY rank <= 10"""


def product_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms in each product's reviews."""
    return keywords(product_index(spark, sf_dir).vectors()).withColumnRenamed(
        "doc_id", "asin"
    )


PRODUCT_KEYWORDS_SQL = f"""WITH {PRODUCT_VECTORS}
SELECT doc_id AS asin, {_KEYWORD_RANK} AS rank, term, weight FROM vectors QUALIFY rank <= 10"""


def index_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a stored index, merge in file inserts, updates and deletes, and return its normalised weights."""
    store = IndexStore(spark, new_scratch_path(spark, "index"))
    store.create(*tables(spark, sf_dir, "corpus_files", "stop_words"))
    store.refresh(read_table(spark, sf_dir, "corpus_changes"))
    return store.open().unit_weights()


INDEX_REFRESH_SQL = f"""WITH {CHANGED_VECTORS}
SELECT doc_id, term, tf, df, weight FROM weights JOIN vectors USING (doc_id, term)"""
