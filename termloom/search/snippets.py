"""Generate search result snippets from the passage that best covers the query keywords."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.text import extract_passage
from termloom.operators.terms import StopList, extract_terms_with_token_positions
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_rows
from termloom.plans.storage import materialize, materialize_with_stats

_HIT_KEY_COLUMNS = ["query_id", "doc_id"]


def with_snippets(
    hits: DataFrame,
    keywords: DataFrame,
    files: DataFrame,
    stop_list: StopList,
    width: int = 20,
) -> DataFrame:
    """Add the best passage from ``files(file_path, doc_id, text)`` to each row of ``hits(query_id, doc_id)``.

    A token is highlighted if it yields one of its query's ``keywords(query_id, term)``. A passage is ``width``
    tokens of one file, including stop words, or the whole file if it is shorter. Passages are ranked by most
    distinct keywords, then most highlighted tokens, then lowest file path, then earliest position.

    Adds ``file_path``, ``first_token``, ``n_keywords``, ``snippet`` (verbatim) and ``highlights``, the zero-based
    positions of the highlighted tokens in the file. Hits that contain no keyword are dropped. Only files that
    belong to a hit are tokenized, once for all queries. Each file is evaluated independently, so a document
    with many files is distributed across all tasks.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, got {width}")
    hits = materialize_with_stats(hits)
    hit_files = join_lookup(
        files.select("file_path", "doc_id", "text"), hits, "doc_id", "left_semi"
    )
    hit_files = materialize(hit_files.hint("rebalance", "file_path"))
    hit_keywords = hits.frame.select(*_HIT_KEY_COLUMNS).join(
        keywords.select("query_id", "term").distinct(), "query_id"
    )
    highlighted = join_lookup(
        extract_terms_with_token_positions(hit_files, stop_list),
        hit_keywords,
        ["doc_id", "term"],
    )

    # Ties go to the earliest passage, so the best one either starts its file or ends on a highlighted token.
    passage_window = (
        Window.partitionBy("query_id", "file_path")
        .orderBy("place")
        .rangeBetween(1 - width, 0)
    )
    passages = highlighted.select(
        *_HIT_KEY_COLUMNS,
        "file_path",
        F.greatest(F.col("place") - (width - 1), F.lit(0)).alias("first_token"),
        F.size(F.collect_set("term").over(passage_window)).alias("n_keywords"),
        F.collect_list("place").over(passage_window).alias("highlights"),
    )
    sort_order = [
        F.desc("n_keywords"),
        F.size("highlights").desc(),
        "file_path",
        "first_token",
    ]
    best_passages = materialize_with_stats(
        top_rows(passages, sort_order, 1, by=_HIT_KEY_COLUMNS)
        .drop("rank")
        .join(hits.frame, _HIT_KEY_COLUMNS)
    )

    snippet = extract_passage("text", F.col("first_token"), width).alias("snippet")
    passages_with_text = hit_files.drop("doc_id").join(
        best_passages.broadcast_if_small(), "file_path"
    )
    return passages_with_text.select(
        *hits.frame.columns,
        "file_path",
        "first_token",
        "n_keywords",
        snippet,
        "highlights",
    )
