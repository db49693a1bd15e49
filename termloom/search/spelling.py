"""Spelling suggestions for query keywords that are not in the corpus vocabulary.

Two words within ``k`` edits of each other become equal after deleting at most ``k`` characters from each,
and so do their prefixes of any fixed length. An equi-join on these prefix deletion variants therefore
generates candidate pairs with no false negatives, and the full edit distance is computed only for those.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.index import Index
from termloom.operators.terms import StopList, lowercase
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_rows
from termloom.plans.storage import materialize_with_stats
from termloom.search.keywords import extract_query_keywords

# Caps the number of join keys per word regardless of its length. Affects the candidate count, not the result.
_PREFIX_LENGTH = 10


def suggest_spellings(
    index: Index,
    queries: DataFrame,
    stop_list: StopList,
    n: int = 5,
    max_edits: int = 2,
) -> DataFrame:
    """Return the ``n`` closest terms for each out-of-vocabulary token in ``queries(query_id, query_text)``.

    Tokens are lowercased but otherwise compared as written, and stop words get no suggestions.
    An edit inserts, deletes or replaces one code point. Suggestions are ordered by edit distance,
    then by descending document frequency, then by term.

    Returns ``query_id``, ``token``, ``rank``, ``suggestion``, ``edits`` and the suggestion's ``df``. Null
    queries and tokens with no term within ``max_edits`` produce no rows.
    """
    keywords = materialize_with_stats(extract_query_keywords(queries))
    known_terms = join_lookup(
        index.terms.frame.select("term"), keywords, "term", "left_semi"
    )
    unknown_keywords = join_lookup(keywords.frame, known_terms, "term", "left_anti")
    tokens = stop_list.remove(
        lowercase(
            unknown_keywords.selectExpr("query_id", "term AS written", "term AS token")
        )
    )
    matches = fuzzy_match_terms(
        tokens.select("token").distinct(),
        index.terms.frame.select("term", "df"),
        max_edits,
    )
    suggestions = top_rows(matches, ["edits", F.desc("df"), "term"], n, by=["token"])
    return join_lookup(tokens, suggestions, "token").selectExpr(
        "query_id", "written AS token", "rank", "term AS suggestion", "edits", "df"
    )


def fuzzy_match_terms(tokens: DataFrame, terms: DataFrame, max_edits: int) -> DataFrame:
    """Join each ``token`` to the rows of ``terms`` whose ``term`` is within ``max_edits``, adding ``edits``.

    If the tokens are small enough to broadcast, the terms are scanned once and never shuffled.
    """
    if max_edits < 0:
        raise ValueError(f"max_edits must not be negative, got {max_edits}")
    token_keys = _with_deletion_keys(tokens, "token", max_edits).distinct()
    candidates = join_lookup(
        _with_deletion_keys(terms, "term", max_edits), token_keys, "key"
    ).drop("key")
    # levenshtein returns -1 when the distance exceeds the threshold.
    return (
        candidates.withColumn("edits", F.levenshtein("token", "term", max_edits))
        .where("edits >= 0")
        .distinct()
    )


def _with_deletion_keys(
    words: DataFrame, word_col: str, max_deletions: int
) -> DataFrame:
    """Explode each word into one row per join ``key``: its prefix with up to ``max_deletions`` characters deleted."""
    variants = words.withColumns(
        {"key": F.substring(word_col, 1, _PREFIX_LENGTH), "place": F.lit(1)}
    )
    for _ in range(max_deletions):
        # Deletions are applied left to right; deleting one position past the end is a no-op.
        variants = variants.withColumn(
            "place", F.explode(F.sequence("place", F.length("key") + 1))
        )
        variants = variants.withColumn("key", F.overlay("key", F.lit(""), "place", 1))
    return variants.drop("place")
