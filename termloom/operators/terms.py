"""Tokenization, stop word removal and term frequency counting.

``documents`` has ``doc_id`` and ``text``. Rows that share a ``doc_id`` are parts of one document,
and ids may be of any orderable type. Each step passes unrelated columns through unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.common import once
from termloom.functions.text import letters_and_digits, tokens_of
from termloom.plans.joins import join_lookup
from termloom.plans.parallel import run_concurrently, spread, estimate_task_count
from termloom.plans.storage import materialize, materialize_with_stats, store_columns

MAX_INLINE_STOP_WORDS = 5_000
_MIN_TEXTS_PER_TASK = 250
_MIN_TEXTS_FOR_PARQUET = 50_000
_MAX_LARGE_DOCUMENTS = 10_000

# Exclusive end index of each run of equal values in the sorted array ``terms``.
_RUN_ENDS = "filter(transform(terms, (term, i) -> i + 1), end -> NOT terms[end - 1] <=> get(terms, end))"


class StopList:
    """Stop words, read verbatim from the ``word`` column.

    Up to ``MAX_INLINE_STOP_WORDS`` words are inlined as a hash set in the generated code; longer lists use a join.
    """

    def __init__(self, stop_words: DataFrame):
        stop_tokens = stop_words.selectExpr("word AS token").dropna()
        collected_words = [
            row.token for row in stop_tokens.limit(MAX_INLINE_STOP_WORDS + 1).collect()
        ]
        can_inline = len(collected_words) <= MAX_INLINE_STOP_WORDS
        self._words = sorted(set(collected_words))
        self._contains = self.holds(F.col("token")) if can_inline else None
        self._table = (
            None if can_inline else materialize_with_stats(stop_tokens.distinct())
        )

    @property
    def is_inline(self) -> bool:
        """Whether the list is inlined, which :meth:`holds` requires."""
        return self._table is None

    def holds(self, token: Column) -> Column:
        """Return a predicate for whether ``token`` is a stop word. Only valid for an inlined list."""
        return token.isin(self._words)

    def remove(self, tokens: DataFrame) -> DataFrame:
        """Filter out rows whose ``token`` is a stop word."""
        if self._table is None:
            return tokens.where(~self._contains)
        return join_lookup(tokens, self._table, "token", "left_anti").select(
            *tokens.columns
        )

    def mark(self, tokens: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column named ``flag_column`` indicating whether ``token`` is a stop word."""
        if self._table is None:
            return tokens.withColumn(flag_column, self._contains)
        flagged = self._table.select("token", F.lit(True).alias(flag_column))
        return join_lookup(tokens, flagged, "token", "left").fillna(
            {flag_column: False}
        )


@dataclass(frozen=True)
class CorpusProfile:
    """A corpus's text count, task count and the ids of documents too large for one task."""

    n_texts: int
    n_tasks: int
    large_documents: Sequence[Any]


def profile_corpus(documents: DataFrame, min_tasks: int = 1) -> CorpusProfile:
    """Profile a corpus using only ``doc_id``. Raise ``min_tasks`` when texts are few but long."""
    rows = (
        documents.rollup("doc_id")
        .agg(F.count("*").alias("n"), F.grouping("doc_id").alias("is_total"))
        .where(f"is_total = 1 OR (n > {_MIN_TEXTS_PER_TASK} AND doc_id IS NOT NULL)")
        .orderBy(F.desc("is_total"), F.desc("n"))
        .take(1 + _MAX_LARGE_DOCUMENTS)
    )
    n_texts = rows[0].n if rows else 0
    n_tasks = max(
        estimate_task_count(documents.sparkSession, n_texts, _MIN_TEXTS_PER_TASK),
        min_tasks,
    )
    return CorpusProfile(
        n_texts,
        n_tasks,
        [row.doc_id for row in rows[1:] if row.n > n_texts / n_tasks / 2],
    )


def tokenize(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per raw ``token``."""
    return documents.withColumn("token", F.explode(tokens_of("text"))).drop("text")


def lowercase(tokens: DataFrame) -> DataFrame:
    """Lowercase ``token`` using Unicode case rules."""
    return tokens.withColumn("token", once(F.lower("token")))


def strip(tokens: DataFrame) -> DataFrame:
    """Keep only ASCII letters and digits in ``token``, which may leave it empty."""
    return tokens.withColumn("token", once(letters_and_digits("token")))


def extract_terms(documents: DataFrame, stop_list: StopList) -> DataFrame:
    """Explode ``text`` into one row per ``term`` occurrence.

    Stop words are removed both before and after stripping: only the first pass catches ``don't``,
    and only the second catches ``(the)``.
    """
    return _clean_tokens(tokenize(documents), stop_list)


def extract_terms_with_token_positions(
    documents: DataFrame, stop_list: StopList
) -> DataFrame:
    """Like :func:`extract_terms`, adding ``place``, the term's 0-based position among all tokens of its text."""
    tokens = documents.select(
        "*", F.posexplode(tokens_of("text")).alias("place", "token")
    )
    return _clean_tokens(tokens.drop("text"), stop_list)


def count_terms_per_text(
    texts: DataFrame, stop_list: StopList, n_texts: int
) -> DataFrame:
    """Compute ``tf`` per ``term``, keyed by all columns except ``text``. Assumes few rows per key.

    Texts are repartitioned before tokenization. This shuffles far fewer bytes than shuffling their
    terms, and keeps each text's postings in one partition for downstream aggregations.
    """
    return _count_term_frequencies(
        texts,
        stop_list,
        estimate_task_count(texts.sparkSession, n_texts, _MIN_TEXTS_PER_TASK),
    )


def count_terms_without_shuffle(
    documents: DataFrame, stop_list: StopList, n_texts: int
) -> DataFrame:
    """Compute postings for single-row documents, without a shuffle if the stop list is inlined."""
    if not stop_list.is_inline:
        return count_terms_per_text(
            documents.select("doc_id", "text"), stop_list, n_texts
        )
    return (
        documents.select(
            "doc_id", once(F.sort_array(_extract_term_array(stop_list))).alias("terms")
        )
        .withColumn("ends", once(F.expr(_RUN_ENDS)))
        .selectExpr("*", "posexplode(ends) AS (run, end)")
        .selectExpr(
            "doc_id",
            "terms[end - 1] AS term",
            "bigint(end - coalesce(get(ends, run - 1), 0)) AS tf",
        )
    )


def collect_term_positions(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``, with its sorted ``positions`` among the terms.

    Positions are 0-based, and the other columns must uniquely identify each input row. No shuffle
    is needed if the stop list is inlined.
    """
    keys = [name for name in texts.columns if name != "text"]
    if stop_list.is_inline:
        term_arrays = texts.select(*keys, _extract_term_array(stop_list).alias("terms"))
    else:
        sorted_by_position = F.sort_array(F.collect_list(F.struct("place", "term")))
        term_arrays = (
            extract_terms_with_token_positions(texts, stop_list)
            .groupBy(*keys)
            .agg(sorted_by_position["term"].alias("terms"))
        )
    sorted_by_term = F.expr(
        "sort_array(transform(terms, (term, position) -> struct(term, position)))"
    )
    term_positions_sql = "struct(terms[start] AS term, slice(positions, start + 1, end - start) AS positions)"
    return (
        term_arrays.select(*keys, once(sorted_by_term).alias("placed"))
        .selectExpr(*keys, "placed.term AS terms", "placed.position AS positions")
        .withColumn("ends", once(F.expr(_RUN_ENDS)))
        .withColumn(
            "starts",
            F.expr("transform(ends, (end, i) -> coalesce(get(ends, i - 1), 0))"),
        )
        .selectExpr(
            *keys,
            f"inline(zip_with(starts, ends, (start, end) -> {term_positions_sql}))",
        )
    )


def store_postings(postings: DataFrame, n_texts: int) -> DataFrame:
    """Materialize postings as Parquet for a large corpus, or as a checkpoint otherwise."""
    return (store_columns if n_texts >= _MIN_TEXTS_FOR_PARQUET else materialize)(
        postings
    )


def count_terms(
    documents: DataFrame,
    stop_list: StopList,
    profile: CorpusProfile,
    store: bool = False,
) -> DataFrame:
    """Compute postings: ``doc_id``, ``term``, ``tf``. Documents without terms produce no rows.

    Very large documents are sharded across all tasks, and only their partial counts are merged.
    If ``store`` is set, the postings are materialized for reuse.
    """
    store_fn = partial(store_postings, n_texts=profile.n_texts)
    if not profile.large_documents:
        postings = _count_term_frequencies(
            documents.select("doc_id", "text"), stop_list, profile.n_tasks
        )
        return store_fn(postings) if store else postings

    is_large = F.col("doc_id").isin(profile.large_documents)
    shard = F.when(
        is_large, F.pmod(F.xxhash64(*documents.columns), F.lit(4 * profile.n_tasks))
    )
    texts = documents.select("doc_id", shard.alias("shard"), "text")
    counts = store_fn(_count_term_frequencies(texts, stop_list, profile.n_tasks))
    merged = (
        counts.where("shard IS NOT NULL")
        .groupBy("doc_id", "term")
        .agg(F.sum("tf").alias("tf"))
    )
    return (
        counts.where("shard IS NULL")
        .drop("shard")
        .unionByName(store_fn(merged) if store else merged)
    )


def analyze(
    documents: DataFrame,
    stop_words: DataFrame,
    ids: DataFrame | None = None,
    store: bool = False,
    min_tasks: int = 1,
) -> tuple[DataFrame, int]:
    """Return a corpus's postings (see :func:`count_terms`) and its text count.

    The ids are scanned once before the texts. If there is a cheaper source for them than
    ``documents``, such as a directory listing, pass it as ``ids``.
    """
    stop_list, profile = run_concurrently(
        documents.sparkSession,
        lambda: StopList(stop_words),
        lambda: profile_corpus(documents if ids is None else ids, min_tasks),
    )
    return count_terms(documents, stop_list, profile, store), profile.n_texts


def audit_tokens(documents: DataFrame, stop_list: StopList) -> DataFrame:
    """Report how each distinct token is cleaned: ``token``, ``outcome``, ``term``, ``occurrences``.

    The outcome is ``stop_before``, ``empty``, ``stop_after`` or ``kept``.
    """
    tokens = tokenize(spread(documents.select("text")))
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("occurrences"))
    lowercased = stop_list.mark(
        lowercase(token_counts.withColumn("written", F.col("token"))), "stop_before"
    )
    cleaned = stop_list.mark(strip(lowercased), "stop_after")
    outcome_sql = """CASE WHEN stop_before THEN 'stop_before' WHEN token = '' THEN 'empty'
                      WHEN stop_after THEN 'stop_after' ELSE 'kept' END"""
    return cleaned.withColumn("outcome", F.expr(outcome_sql)).selectExpr(
        "written AS token",
        "outcome",
        "IF(outcome = 'kept', token, NULL) AS term",
        "occurrences",
    )


def _clean_tokens(tokens: DataFrame, stop_list: StopList) -> DataFrame:
    stripped = strip(stop_list.remove(lowercase(tokens)))
    return stop_list.remove(stripped.where("token != ''")).withColumnRenamed(
        "token", "term"
    )


def _extract_term_array(stop_list: StopList) -> Column:
    """Return the terms of ``text`` as an array in their original order. Requires an inlined stop list."""
    tokens = F.filter(
        F.transform(tokens_of("text"), F.lower), lambda token: ~stop_list.holds(token)
    )
    return F.filter(
        F.transform(tokens, letters_and_digits),
        lambda term: (term != "") & ~stop_list.holds(term),
    )


def _count_term_frequencies(
    texts: DataFrame, stop_list: StopList, n_tasks: int
) -> DataFrame:
    keys = [name for name in texts.columns if name != "text"]
    terms = extract_terms(texts.repartition(n_tasks, *keys), stop_list)
    return terms.groupBy(*keys, "term").agg(F.count("*").alias("tf"))
