"""Sparse vectors in long format, and the tables exported from them."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.common import round_for_comparison, set_fingerprint
from termloom.functions.weights import normalize_weight
from termloom.plans.joins import HotKeys, join_lookup
from termloom.plans.ordering import number_rows, top_rows
from termloom.plans.parallel import run_concurrently, get_shuffle_parallelism
from termloom.plans.storage import (
    Measured,
    materialize,
    materialize_with_stats,
    store_bucketed,
    store_columns,
)

MAX_TERMS_PER_PART = 100_000


@dataclass(frozen=True)
class Vectors:
    """A sparse matrix with one row per entry, so that no vector has to fit in a single task.

    ``raw``        ``doc_id``, ``term``, ``weight``, not yet divided by the document's ``divisor``
    ``terms``      ``term`` and ``df``, its document frequency
    ``documents``  ``doc_id``, ``n_terms``, the raw ``norm`` and the ``divisor``

    Normalization is deferred so that a sum over a few terms needs the divisor once per result
    instead of once per entry.
    """

    raw: DataFrame
    terms: Measured
    documents: Measured

    @classmethod
    def unit_length(cls, raw: DataFrame, terms: Measured) -> "Vectors":
        """Build L2-normalized document vectors. Zero vectors remain zero."""
        return cls(
            raw,
            terms,
            materialize_with_stats(
                document_norms(raw).selectExpr("*", "norm AS divisor")
            ),
        )

    @classmethod
    def from_entries(cls, entries: DataFrame, normalize: bool = False) -> "Vectors":
        """Materialize vectors from ``doc_id``, ``term``, ``weight``. Each document-term pair must be unique."""
        divisor_sql = "norm AS divisor" if normalize else "1D AS divisor"
        raw = materialize(
            entries.selectExpr("doc_id", "term", "double(weight) AS weight")
        )
        terms, documents = run_concurrently(
            entries.sparkSession,
            lambda: materialize_with_stats(
                raw.groupBy("term").agg(F.count("*").alias("df"))
            ),
            lambda: materialize_with_stats(
                document_norms(raw).selectExpr("*", divisor_sql)
            ),
        )
        return cls(raw, terms, documents)

    @classmethod
    def from_arrays(
        cls, frame: DataFrame, id_column: str, array_column: str
    ) -> "Vectors":
        """Build vectors from dense arrays, using indices as terms. Shorter arrays are treated as zero-padded.

        Rows whose array is null or empty, or contains a null, NaN or infinity, are dropped.
        """
        arrays = frame.select(
            F.col(id_column).alias("doc_id"),
            F.col(array_column).cast("array<double>").alias("xs"),
        )
        valid_arrays = arrays.where(
            "size(xs) > 0 AND forall(xs, x -> abs(x) < double('Infinity'))"
        )
        return cls.from_entries(
            valid_arrays.select("doc_id", F.posexplode("xs").alias("term", "weight"))
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrames."""
        return self.raw.sparkSession

    @cached_property
    def entries(self) -> DataFrame:
        """The entries with ``weight`` divided by the document's divisor."""
        joined = self.join_documents(self.documents.select("doc_id", "divisor"))
        weight = normalize_weight(F.col("weight"), F.col("divisor")).alias("weight")
        return joined.select(
            *(weight if name == "weight" else name for name in self.raw.columns)
        )

    @property
    def term_load(self) -> DataFrame:
        """The entry count per term, used to detect skew in joins on ``term``."""
        return self.terms.frame.selectExpr("term", "df AS load")

    def join_terms(self, lookup: Measured | DataFrame, how: str = "inner") -> DataFrame:
        """Join the raw entries to a lookup table on ``term``."""
        return join_lookup(self.raw, lookup, "term", how, self.term_load)

    def join_documents(
        self, lookup: Measured | DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the raw entries to a lookup table on ``doc_id``."""
        load = self.documents.frame.selectExpr("doc_id", "n_terms AS load")
        return join_lookup(self.raw, lookup, "doc_id", how, load)

    def divide(self, frame: DataFrame, column: str) -> DataFrame:
        """Divide ``column`` by the document's divisor. Assumes few rows per ``doc_id``."""
        divisors = self.documents.select("doc_id", "divisor").broadcast_if_small()
        normalized = normalize_weight(F.col(column), F.col("divisor"))
        return (
            frame.join(divisors, "doc_id")
            .withColumn(column, normalized)
            .drop("divisor")
        )

    def entries_of(self, selected_docs: DataFrame) -> DataFrame:
        """Return the normalized entries for ``selected_docs``, preserving its other columns."""
        divisors = self.documents.select("doc_id", "divisor").broadcast_if_small()
        joined = self.join_documents(selected_docs.join(divisors, "doc_id"))
        weight = normalize_weight(F.col("weight"), F.col("divisor")).alias("weight")
        return joined.select(*selected_docs.columns, "term", weight)


@dataclass(frozen=True)
class BucketedVectors(Vectors):
    """Vectors bucketed so that repeated joins by document do not shuffle the entries.

    Each oversized document in ``huge`` is split into ``n_parts`` parts, which are bucketed separately.
    """

    buckets: DataFrame
    huge: Measured
    busy_terms: dict[int, HotKeys] = field(default_factory=dict)

    @classmethod
    def store(cls, vectors: Vectors) -> "BucketedVectors":
        """Write the entries as a bucketed table in the checkpoint directory."""
        n_parts = F.ceil(F.col("n_terms") / MAX_TERMS_PER_PART).alias("n_parts")
        large_documents = materialize_with_stats(
            vectors.documents.frame.select("doc_id", n_parts).where("n_parts > 1")
        )
        sharded_entries = vectors.join_documents(large_documents, "left").selectExpr(
            "doc_id",
            "term",
            "weight",
            "pmod(xxhash64(term), coalesce(n_parts, 1)) AS part",
        )
        buckets = store_bucketed(
            sharded_entries, ["doc_id", "part"], get_shuffle_parallelism(vectors.spark)
        )
        return cls(
            buckets.drop("part"),
            vectors.terms,
            vectors.documents,
            buckets,
            large_documents,
        )

    def join_terms(self, lookup: Measured | DataFrame, how: str = "inner") -> DataFrame:
        return join_lookup(
            self.raw, lookup, "term", how, self.term_load, self.busy_terms
        )

    def join_documents(
        self, lookup: Measured | DataFrame, how: str = "inner"
    ) -> DataFrame:
        lookup_frame = lookup.frame if isinstance(lookup, Measured) else lookup
        lookup_per_part = lookup_frame.selectExpr("*", "explode(array(0L)) AS part")
        if self.huge.n_rows:
            part = F.expr("explode(sequence(0, coalesce(n_parts, 1) - 1)) AS part")
            lookup_per_part = lookup_frame.join(
                self.huge.broadcast_if_small(), "doc_id", "left"
            ).select(*lookup_frame.columns, part)
        return self.buckets.join(
            lookup_per_part.hint("shuffle_hash"), ["doc_id", "part"], how
        ).drop("part")


def document_norms(entries: DataFrame) -> DataFrame:
    """Compute ``n_terms`` and the Euclidean ``norm`` for each ``doc_id``."""
    return entries.groupBy("doc_id").agg(
        F.count("*").alias("n_terms"), F.expr("sqrt(sum(weight * weight)) AS norm")
    )


def fingerprint() -> Column:
    """Aggregate a document's entries into a 128-bit hash for identifying duplicate vectors."""
    return set_fingerprint("term", "weight").alias("fingerprint")


def keywords(vectors: Vectors, n: int = 10) -> DataFrame:
    """Return each document's top ``n`` terms by weight: ``doc_id``, ``rank``, ``term``, ``weight``."""
    top_terms = top_rows(
        vectors.entries,
        [round_for_comparison("weight").desc(), "term"],
        n,
        by=["doc_id"],
    )
    return top_terms.select("doc_id", "rank", "term", "weight")


def to_vector_rows(vectors: Vectors) -> DataFrame:
    """Return one row per document for export: ``doc_id``, ``norm``, sorted ``terms`` and their ``weights``."""
    entries_by_doc = vectors.raw.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("entries")
    )
    weights = F.transform(
        "entries.weight", lambda weight: normalize_weight(weight, F.col("divisor"))
    )
    return entries_by_doc.join(vectors.documents.broadcast_if_small(), "doc_id").select(
        "doc_id", "norm", F.col("entries.term").alias("terms"), weights.alias("weights")
    )


def build_posting_blocks(vectors: Vectors, block_size: int = 1000) -> DataFrame:
    """Build an inverted index: ``term``, ``block``, ``df``, and the block's ``doc_ids`` and ``weights``.

    Each posting list is split into blocks in ascending ``doc_id`` order. Only terms that span more
    than one block need row numbering, which is distributed across as many tasks as needed.
    """
    doc_frequencies = vectors.terms.select("term", "df")
    entries = join_lookup(
        vectors.entries, doc_frequencies, "term", load=vectors.term_load
    )
    if not (vectors.terms.is_small and vectors.documents.is_small):
        entries = store_columns(entries)
    single_block_entries = entries.where(F.col("df") <= block_size).withColumn(
        "block", F.lit(0)
    )
    numbered = number_rows(
        entries.where(F.col("df") > block_size), ["doc_id"], by=["term"]
    )
    multi_block_entries = numbered.withColumn(
        "block", F.expr(f"int((rank - 1) DIV {block_size})")
    ).drop("rank")
    return (
        single_block_entries.unionByName(multi_block_entries)
        .groupBy("term", "block", "df")
        .agg(
            F.sort_array(F.collect_list(F.struct("doc_id", "weight"))).alias("entries")
        )
        .selectExpr(
            "term",
            "block",
            "df",
            "entries.doc_id AS doc_ids",
            "entries.weight AS weights",
        )
    )
