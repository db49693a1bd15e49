"""Inverted index of a corpus: the postings and term statistics used to compute all term weights."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import tokens_of
from termloom.functions.weights import SCHEMES, inverse_document_frequency, term_weight
from termloom.operators.products import reviews_to_documents
from termloom.operators.terms import StopList, analyze, count_terms_per_text
from termloom.operators.vectors import Vectors
from termloom.plans.joins import join_lookup
from termloom.plans.parallel import run_concurrently, spread
from termloom.plans.storage import (
    Measured,
    materialize,
    materialize_with_stats,
    store_columns,
)


@dataclass(frozen=True)
class Index:
    """Materialized postings and their term statistics.

    ``postings``  ``doc_id``, ``term``, ``tf``
    ``terms``     ``term``, ``df``, ``occurrences``
    ``n_files``   corpus size N for inverse document frequency, including texts with no terms
    """

    postings: DataFrame
    terms: Measured
    n_files: int

    @classmethod
    def from_postings(cls, postings: DataFrame, n_files: int) -> "Index":
        """Build an index by computing term statistics for already materialized postings."""
        return cls(
            postings,
            materialize_with_stats(
                compute_term_statistics(postings), n_postings=F.sum("df")
            ),
            n_files,
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session associated with this index."""
        return self.postings.sparkSession

    @property
    def n_postings(self) -> int:
        """The number of distinct document-term pairs."""
        return self.terms.totals["n_postings"] or 0

    @property
    def term_load(self) -> DataFrame:
        """The number of postings per term, for joins on ``term``."""
        return self.terms.frame.selectExpr("term", "df AS load")

    def join_terms(self, lookup: Measured | DataFrame) -> DataFrame:
        """Join the postings to a lookup table keyed by ``term``."""
        return join_lookup(self.postings, lookup, "term", load=self.term_load)

    @cached_property
    def frequencies(self) -> DataFrame:
        """Postings with their document frequencies: ``doc_id``, ``term``, ``tf``, ``df``."""
        return self.join_terms(self.terms.select("term", "df")).select(
            "doc_id", "term", "tf", "df"
        )

    def weights(self, scheme: str = "tfidf") -> DataFrame:
        """Return ``doc_id``, ``term`` and the unnormalized ``weight``."""
        weight = term_weight(scheme, self.n_files).alias("weight")
        return self.frequencies.select("doc_id", "term", weight)

    def all_weights(self) -> DataFrame:
        """Return the frequencies with a ``w_<scheme>`` column per weighting scheme, for comparison."""
        return self.frequencies.withColumns(
            {f"w_{s}": term_weight(s, self.n_files) for s in SCHEMES}
        )

    def unit_weights(self, scheme: str = "tfidf") -> DataFrame:
        """Return the frequencies with each posting's normalized ``weight``."""
        weighted = self.frequencies.withColumn(
            "weight", term_weight(scheme, self.n_files)
        )
        return Vectors.unit_length(weighted, self.terms).entries

    def vectors(self, scheme: str = "tfidf", reread: bool = True) -> Vectors:
        """Return a unit vector for each document that has at least one term.

        If the vocabulary is too large to broadcast, computing the weights requires a shuffle, so they are
        materialized. Pass ``reread=False`` to skip this if you mainly need the norms and will not reuse the weights.
        """
        weights = self.weights(scheme)
        if reread and not self.terms.is_small:
            weights = store_columns(weights)
        return Vectors.unit_length(weights, self.terms)


@dataclass(frozen=True)
class FrozenStatistics:
    """A snapshot of corpus term statistics, used to vectorize new documents."""

    terms: Measured
    n_files: int
    stop_list: StopList

    def vectorize(self, documents: Measured, keep_unknown: bool = False) -> Vectors:
        """Compute unit TF-IDF vectors from ``doc_id``, ``text``. Expects one row per document.

        Out-of-vocabulary terms are dropped before normalization. With ``keep_unknown``, they are
        kept and assigned a document frequency of 1.
        """
        texts = documents.frame.select("doc_id", "text")
        postings = count_terms_per_text(texts, self.stop_list, documents.n_rows)
        if not self.terms.is_small:
            postings = materialize(postings)
        join_type = "left" if keep_unknown else "inner"
        frequencies = join_lookup(
            postings, self.terms.select("term", "df"), "term", join_type
        ).fillna({"df": 1})
        weighted = frequencies.withColumn("weight", term_weight("tfidf", self.n_files))
        return Vectors.from_entries(weighted, normalize=True)


def build_index(
    documents: DataFrame,
    stop_words: DataFrame,
    ids: DataFrame | None = None,
    min_tasks: int = 1,
) -> Index:
    """Index ``doc_id``, ``text`` rows. Every row counts towards N, including rows with duplicate ids.

    For ``ids`` and ``min_tasks`` see :mod:`termloom.operators.terms`.
    """
    return Index.from_postings(
        *analyze(documents, stop_words, ids, store=True, min_tasks=min_tasks)
    )


def index_products(reviews: DataFrame, stop_words: DataFrame) -> Index:
    """Index each product's reviews as a single document. N is the number of reviewed products."""
    ids = reviews.selectExpr("asin AS doc_id").dropna()
    index, n_products = run_concurrently(
        reviews.sparkSession,
        lambda: build_index(reviews_to_documents(reviews), stop_words, ids),
        ids.distinct().count,
    )
    return replace(index, n_files=n_products)


def compute_term_statistics(postings: DataFrame) -> DataFrame:
    """Compute the document frequency ``df`` and total ``occurrences`` of each ``term``."""
    return postings.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("occurrences")
    )


def with_idf(terms: DataFrame, n_files: int) -> DataFrame:
    """Add ``idf`` to term statistics."""
    return terms.withColumn("idf", inverse_document_frequency(n_files))


def summarize_index(documents: DataFrame, index: Index) -> DataFrame:
    """Return a single row of summary counts for a corpus and its index."""
    n_indexed = index.postings.agg(F.count_distinct("doc_id")).scalar()
    n_occurrences = index.terms.frame.selectExpr(
        "coalesce(sum(occurrences), 0)"
    ).scalar()
    totals = spread(documents).agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("text") == "").alias("n_empty_files"),
        F.count_distinct("doc_id").alias("n_documents"),
        F.coalesce(F.sum(F.array_size(tokens_of("text"))), F.lit(0)).alias("n_tokens"),
    )
    return totals.select(
        "n_files",
        "n_empty_files",
        "n_documents",
        n_indexed.alias("n_indexed"),
        "n_tokens",
        F.lit(index.terms.n_rows).cast("bigint").alias("n_terms"),
        F.lit(index.n_postings).cast("bigint").alias("n_postings"),
        n_occurrences.alias("n_occurrences"),
    )
