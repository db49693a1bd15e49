"""Phrase search over a stored positional index.

Term positions are zero-based within each file. Stop words and other dropped tokens have no position,
so the query ``strings guitar`` matches ``strings of the guitar``. A phrase never spans multiple files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import document_id
from termloom.operators.terms import StopList, collect_term_positions
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_rows
from termloom.plans.parallel import spread
from termloom.plans.storage import materialize, materialize_with_stats, store_columns
from termloom.sources.postings import PositionFiles


def store_positions(files: DataFrame, stop_list: StopList, path: str) -> PositionFiles:
    """Write a positional index of ``files(file_path, text)`` to ``path``, which must not already exist."""
    postings = materialize_with_stats(
        collect_term_positions(spread(files.select("file_path", "text")), stop_list),
        store_columns,
    )
    index = PositionFiles.sized_for(path, postings.n_rows)
    index.write(postings.frame)
    return index


def find_phrases(
    index: PositionFiles, queries: DataFrame, stop_list: StopList, n: int | None = None
) -> DataFrame:
    """Find the documents that contain each query in ``queries(query_id, query_text)`` as a phrase.

    Query ids must be unique. Queries are cleaned like documents, so ``stop_list`` must match the one used to
    build the index. Only files that contain a query's rarest term are candidates for it. The postings of a
    common term are therefore shuffled at most once, regardless of how many queries contain that term.

    Returns ``query_id``, ``rank``, ``doc_id`` and ``n_occurrences`` for all matching documents, or the top
    ``n`` per query. Occurrences may overlap and are summed across a document's files. Ties are broken by
    ascending id. A query that is null, has no terms or has an out-of-vocabulary term returns no rows.
    """
    query_terms = collect_term_positions(
        queries.selectExpr("query_id", "query_text AS text"), stop_list
    )
    query_terms = materialize(query_terms.withColumnRenamed("positions", "offsets"))
    postings = index.lookup(
        materialize_with_stats(query_terms.select("term").distinct())
    )
    lookup_terms = materialize_with_stats(_build_lookup_terms(query_terms, postings))

    def compute_start_positions(offset: Column) -> Column:
        return F.transform("positions", lambda position: position - offset)

    matches = postings.join(lookup_terms.broadcast_if_small(), ["file_path", "term"])
    starts_by_file = (
        matches.withColumn(
            "starts", _intersect_arrays(F.transform("offsets", compute_start_positions))
        )
        .groupBy("query_id", "file_path", "n_words")
        .agg(F.collect_list("starts").alias("starts"))
        .where(F.size("starts") == F.col("n_words"))
    )
    counts_by_doc = starts_by_file.groupBy(
        "query_id", document_id("file_path").alias("doc_id")
    ).agg(F.sum(F.size(_intersect_arrays(F.col("starts")))).alias("n_occurrences"))
    ranked = top_rows(
        counts_by_doc.where("n_occurrences > 0"),
        [F.desc("n_occurrences"), "doc_id"],
        n,
        ["query_id"],
    )
    return ranked.selectExpr(
        "query_id", "bigint(rank) AS rank", "doc_id", "n_occurrences"
    )


def _build_lookup_terms(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each of a query's ``n_words`` distinct terms with every file that contains its rarest term."""
    frequencies = postings.groupBy("term").agg(F.count("*").alias("n_files"))
    phrases = (
        query_terms.join(frequencies, "term", "left")
        .groupBy("query_id")
        .agg(
            F.min_by("term", F.struct(F.zeroifnull("n_files"), "term")).alias("term"),
            F.sort_array(F.collect_list(F.struct("term", "offsets"))).alias("words"),
        )
    )
    candidates = join_lookup(postings.select("term", "file_path"), phrases, "term")
    return candidates.select(
        "query_id", "file_path", F.size("words").alias("n_words"), F.inline("words")
    )


def _intersect_arrays(arrays: Column) -> Column:
    """Return the intersection of a non-empty array of arrays."""
    return F.aggregate(F.slice(arrays, 2, F.size(arrays)), arrays[0], F.array_intersect)
