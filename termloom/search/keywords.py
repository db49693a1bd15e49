"""Convert query texts to query vectors.

``queries`` has ``query_id`` and ``query_text``; rows that share an id are lines of one query.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.operators.index import Index
from termloom.operators.terms import lowercase, strip, tokenize


def as_single_query(query_lines: DataFrame) -> DataFrame:
    """Treat all ``query_line`` rows as one query. Empty input produces an empty query."""
    empty_line = query_lines.sparkSession.range(1, numPartitions=1).selectExpr(
        "'' AS query_line"
    )
    lines = query_lines.select("query_line").unionByName(empty_line)
    return lines.selectExpr("0L AS query_id", "query_line AS query_text")


def extract_query_keywords(queries: DataFrame, normalize: bool = False) -> DataFrame:
    """Return each query's distinct tokens as ``query_id``, ``term``.

    By default tokens are used verbatim, so ``Guitar`` matches nothing. Set ``normalize`` to
    lowercase and strip them in the same way as document tokens.
    """
    tokens = tokenize(queries.selectExpr("query_id", "query_text AS text"))
    cleaned = strip(lowercase(tokens)) if normalize else tokens
    return cleaned.selectExpr("query_id", "token AS term").distinct()


def match_keywords(index: Index, keywords: DataFrame) -> DataFrame:
    """Return the keywords found in the index vocabulary, with their ``df``."""
    return keywords.join(index.terms.select("term", "df").broadcast_if_small(), "term")


def compute_query_weights(
    index: Index, queries: DataFrame, normalize: bool = False
) -> DataFrame:
    """Return ``query_id``, ``term``, ``df``, ``query_weight``: unit vectors of equally weighted matched keywords."""
    matched = match_keywords(index, extract_query_keywords(queries, normalize))
    n_matched = F.count("*").over(Window.partitionBy("query_id"))
    return matched.withColumn("query_weight", 1 / F.sqrt(n_matched))


def describe_queries(index: Index, queries: DataFrame) -> DataFrame:
    """Return ``query_id``, ``token``, ``df``, ``weight``; the last two are 0 for out-of-vocabulary tokens."""
    keywords = extract_query_keywords(queries)
    query_weights = compute_query_weights(index, queries)
    return keywords.join(query_weights, ["query_id", "term"], "left").selectExpr(
        "query_id",
        "term AS token",
        "coalesce(df, 0) AS df",
        "coalesce(query_weight, 0) AS weight",
    )
