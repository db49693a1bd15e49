"""Queries for each stage of the text pipeline, from raw text to term statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import terms
from termloom.operators.index import compute_term_statistics, summarize_index, with_idf
from termloom.plans.parallel import spread
from termloom.queries.inputs import corpus_documents, corpus_index, stop_list
from termloom.queries.sql import CORPUS_WEIGHTS
from termloom.sources.tables import read_table


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(corpus_documents(spark, sf_dir).select("doc_id", "text"))


def _build_postings(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, int]:
    return terms.analyze(
        corpus_documents(spark, sf_dir), read_table(spark, sf_dir, "stop_words")
    )


def document_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each file path to its document id."""
    return corpus_documents(spark, sf_dir).select("file_path", "doc_id")


DOCUMENT_IDS_SQL = (
    "SELECT file_path, string_split(file_path, '/')[-1] AS doc_id FROM corpus_files"
)


def corpus_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the files in the corpus, the N in inverse document frequency."""
    return corpus_documents(spark, sf_dir).agg(F.count("*").alias("n_files"))


CORPUS_SIZE_SQL = "SELECT count(*) AS n_files FROM corpus_files"


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each document into raw tokens."""
    return terms.tokenize(_load_texts(spark, sf_dir))


TOKENIZE_SQL = f"WITH {CORPUS_WEIGHTS} FROM tokens"


def lowercase_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert every token to lowercase."""
    return terms.lowercase(tokenize(spark, sf_dir))


LOWERCASE_TOKENS_SQL = (
    f"WITH {CORPUS_WEIGHTS} SELECT doc_id, lower AS token FROM lowered"
)


def filter_stopwords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove stop words from the lowercased tokens."""
    return stop_list(spark, sf_dir).remove(lowercase_tokens(spark, sf_dir))


FILTER_STOPWORDS_SQL = f"""WITH {CORPUS_WEIGHTS}
SELECT doc_id, lower AS token FROM lowered WHERE lower NOT IN (FROM stops)"""


def strip_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip everything except ASCII letters and digits from the tokens left after stop word removal."""
    return terms.strip(filter_stopwords(spark, sf_dir))


STRIP_TOKENS_SQL = f"""WITH {CORPUS_WEIGHTS}
SELECT doc_id, term AS token FROM lowered WHERE lower NOT IN (FROM stops)"""


def filter_clean_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all term occurrences: stripped tokens that are neither empty nor stop words."""
    return terms.extract_terms(_load_texts(spark, sf_dir), stop_list(spark, sf_dir))


FILTER_CLEAN_TERMS_SQL = f"WITH {CORPUS_WEIGHTS} FROM occurrences"


def token_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the cleaning outcome of each distinct token, for tuning the stop list."""
    return terms.audit_tokens(corpus_documents(spark, sf_dir), stop_list(spark, sf_dir))


TOKEN_AUDIT_SQL = f"""WITH {CORPUS_WEIGHTS},
judged AS (
    SELECT *, CASE WHEN lower IN (FROM stops) THEN 'stop_before' WHEN term = '' THEN 'empty'
                   WHEN term IN (FROM stops) THEN 'stop_after' ELSE 'kept' END AS outcome
    FROM lowered
)
SELECT token, outcome, if(outcome = 'kept', term, NULL) AS term, count(*) AS occurrences
FROM judged GROUP BY 1, 2, 3"""


def term_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequency of each term in each document."""
    postings, _ = _build_postings(spark, sf_dir)
    return postings


TERM_POSTINGS_SQL = f"WITH {CORPUS_WEIGHTS} FROM postings"


def document_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the documents that contain each term."""
    return compute_term_statistics(term_postings(spark, sf_dir)).select("term", "df")


DOCUMENT_FREQUENCY_SQL = f"WITH {CORPUS_WEIGHTS} SELECT term, df FROM terms"


def vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct terms in the corpus."""
    return filter_clean_terms(spark, sf_dir).select("term").distinct()


VOCABULARY_SQL = f"WITH {CORPUS_WEIGHTS} SELECT term FROM terms"


def term_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each term's document frequency, total count and inverse document frequency."""
    postings, n_files = _build_postings(spark, sf_dir)
    return with_idf(compute_term_statistics(postings), n_files)


TERM_STATISTICS_SQL = (
    f"WITH {CORPUS_WEIGHTS} SELECT terms.*, log10(n / df) AS idf FROM terms, corpus"
)


def corpus_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single row of size statistics for the corpus and its index."""
    return summarize_index(corpus_documents(spark, sf_dir), corpus_index(spark, sf_dir))


CORPUS_SUMMARY_SQL = f"""WITH {CORPUS_WEIGHTS}
SELECT (FROM corpus) AS n_files,
       (SELECT count(*) FROM texts WHERE text = '') AS n_empty_files,
       (SELECT count(DISTINCT doc_id) FROM texts) AS n_documents,
       (SELECT count(DISTINCT doc_id) FROM postings) AS n_indexed,
       (SELECT count(*) FROM tokens) AS n_tokens,
       (SELECT count(*) FROM terms) AS n_terms,
       (SELECT count(*) FROM postings) AS n_postings,
       (SELECT count(*) FROM occurrences) AS n_occurrences"""
