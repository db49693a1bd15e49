"""Keyword search: individual steps for the query file and batch search for the saved queries."""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.weights import SCHEMES
from termloom.operators.incremental import IndexStore
from termloom.operators.index import Index, build_index
from termloom.operators.vectors import build_posting_blocks
from termloom.plans.frames import literal_frame
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import materialize, new_scratch_path
from termloom.queries import sql
from termloom.queries.inputs import (
    corpus_documents,
    corpus_index,
    product_index,
    prepare_saved_search,
    stop_list,
    tables,
)
from termloom.queries.sql import (
    KEYWORDS,
    SAVED_QUERIES,
    SAVED_SEARCH,
    SCORES,
    SINGLE_SEARCH,
)
from termloom.search import quality, single, variants
from termloom.search.batch import (
    PreparedKeywordSearch,
    top_product_hits,
    search_postings,
)
from termloom.search.keywords import (
    describe_queries,
    as_single_query,
    compute_query_weights,
)
from termloom.search.phrases import find_phrases, store_positions
from termloom.search.scoring import top_matches
from termloom.search.snippets import with_snippets
from termloom.search.spelling import suggest_spellings
from termloom.sources.postings import PostingFiles
from termloom.sources.tables import read_table

# Stop words and query for the multilingual documents table, which does not provide its own.
ENGLISH_STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with"
)
DOCUMENT_TABLE_QUERY = "erin thble anea nosuchterm"


def _load_index_and_query(spark: SparkSession, sf_dir: str) -> tuple[Index, DataFrame]:
    return corpus_index(spark, sf_dir), read_table(spark, sf_dir, "query_lines")


def _hits_by_scheme(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.top_hits_by_scheme(
        corpus_index(spark, sf_dir), read_table(spark, sf_dir, "saved_queries")
    )


def query_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the query file's distinct keywords and whether each appears in the corpus."""
    index, query_lines = _load_index_and_query(spark, sf_dir)
    keyword_stats = describe_queries(index, as_single_query(query_lines))
    return keyword_stats.selectExpr("token", "df > 0 AS in_corpus")


QUERY_TERMS_SQL = f"""WITH {SINGLE_SEARCH}
SELECT term AS token, term IN (SELECT term FROM terms) AS in_corpus FROM keywords"""


def match_query_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vocabulary terms that match the query file, with their document frequencies."""
    index, query_lines = _load_index_and_query(spark, sf_dir)
    return compute_query_weights(index, as_single_query(query_lines)).select(
        "term", "df"
    )


MATCH_QUERY_TERMS_SQL = f"WITH {SINGLE_SEARCH} SELECT term, df FROM matched"


def query_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an L2-normalised vector from the query file's matched terms."""
    index, query_lines = _load_index_and_query(spark, sf_dir)
    return compute_query_weights(index, as_single_query(query_lines)).select(
        "term", "query_weight"
    )


QUERY_VECTOR_SQL = f"WITH {SINGLE_SEARCH} SELECT term, query_weight FROM matched"


def join_query_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each posting's score contribution: its normalised weight times the term's query weight."""
    return single.compute_term_products(*_load_index_and_query(spark, sf_dir))


JOIN_QUERY_WEIGHTS_SQL = f"""WITH {SINGLE_SEARCH}
SELECT doc_id, term, weight, coalesce(matched.query_weight, 0) AS query_weight,
       weight * coalesce(matched.query_weight, 0) AS product
FROM vectors LEFT JOIN matched USING (term)"""


def relevance_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cosine similarity between the query file and each document."""
    return single.score_documents(*_load_index_and_query(spark, sf_dir))


RELEVANCE_SCORES_SQL = f"WITH {SINGLE_SEARCH} SELECT doc_id, score FROM scores"


def format_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format a report line for each scored document."""
    return single.with_report_line(relevance_scores(spark, sf_dir)).select(
        "doc_id", "report_line"
    )


SCORE_LINE = "printf('<%s> <%.9f>', doc_id, score) AS report_line"
FORMAT_SCORES_SQL = f"WITH {SINGLE_SEARCH} SELECT doc_id, {SCORE_LINE} FROM scores"


def top_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents by relevance to the query file."""
    return single.top_documents(*_load_index_and_query(spark, sf_dir))


TOP_DOCUMENTS_SQL = f"WITH {SINGLE_SEARCH} SELECT rank, doc_id, score FROM hits"


def relevance_ranking_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all documents by relevance to the query file."""
    return single.top_documents(*_load_index_and_query(spark, sf_dir), n=None)


RELEVANCE_RANKING_FULL_SQL = (
    f"WITH {SINGLE_SEARCH} SELECT rank, doc_id, score FROM scores"
)


def more_like_this(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 most similar documents for each of the query file's hits."""
    index, query_lines = _load_index_and_query(spark, sf_dir)
    search = PreparedKeywordSearch(index, as_single_query(query_lines))
    return variants.find_similar_documents(search.vectors, search.hits())


MORE_LIKE_THIS_SQL = f"""WITH {SINGLE_SEARCH},
sources AS MATERIALIZED (FROM vectors SEMI JOIN hits USING (doc_id)),
cosines AS (
    SELECT a.doc_id, b.doc_id AS similar_doc, sum(a.weight * b.weight) AS dot
    FROM sources a JOIN vectors b USING (term) GROUP BY 1, 2
),
others AS (
    SELECT doc_id, similar_doc, coalesce(dot, 0) AS cosine
    FROM (SELECT hits.doc_id, docs.doc_id AS similar_doc FROM hits, docs)
    LEFT JOIN cosines USING (doc_id, similar_doc) WHERE doc_id != similar_doc
)
SELECT doc_id,
       (row_number() OVER (PARTITION BY doc_id ORDER BY round(cosine, 9) DESC, similar_doc))::INT AS rank,
       similar_doc, cosine
FROM others QUALIFY rank <= 10"""


def query_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a vector for each saved query, including out-of-vocabulary keywords with zero weight."""
    return describe_queries(
        corpus_index(spark, sf_dir), read_table(spark, sf_dir, "saved_queries")
    )


QUERY_VECTORS_SQL = f"""WITH {SAVED_SEARCH}
SELECT query_id, term AS token, coalesce(df, 0) AS df, coalesce(query_weight, 0) AS weight
FROM keywords LEFT JOIN matched USING (query_id, term)"""


def batch_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents by relevance for each saved query."""
    return prepare_saved_search(spark, sf_dir).hits()


BATCH_SEARCH_SQL = f"WITH {SAVED_SEARCH} FROM hits"


def batch_search_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the saved queries, ignoring case and punctuation in keywords."""
    return prepare_saved_search(spark, sf_dir, normalize=True).hits()


BATCH_SEARCH_NORMALIZED_SQL = f"""WITH {sql.CORPUS_VECTORS}, {SAVED_QUERIES},
keywords AS (
    WITH {KEYWORDS}
    SELECT DISTINCT query_id, regexp_replace(lower(term), '[^a-z0-9]', '', 'g') AS term FROM keywords
),
{SCORES} FROM hits"""


def approx_batch_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved query's top matches, scoring only documents with a high-weight keyword."""
    return variants.search_approximate(
        corpus_index(spark, sf_dir), read_table(spark, sf_dir, "saved_queries")
    )


APPROX_BATCH_SEARCH_SQL = f"WITH {SAVED_SEARCH} FROM hits WHERE round(score, 9) > 0"


def inverted_index_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved query's top matches using only the stored inverted index."""
    index = corpus_index(spark, sf_dir)
    path = new_scratch_path(spark, "inverted-index")
    PostingFiles.sized_for(path, index.n_postings).write(
        build_posting_blocks(index.vectors())
    )
    return search_postings(
        PostingFiles.open(spark, path), read_table(spark, sf_dir, "saved_queries")
    )


INVERTED_INDEX_SEARCH_SQL = f"WITH {SAVED_SEARCH} FROM hits WHERE round(score, 9) > 0"


def search_snippets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved queries' top matches, each with the 20-token snippet that best covers the keywords."""
    search = prepare_saved_search(spark, sf_dir)
    hits = top_matches(search.scores(), 10).drop("score")
    return with_snippets(
        hits,
        search.keywords.frame,
        corpus_documents(spark, sf_dir),
        stop_list(spark, sf_dir),
    )


SEARCH_SNIPPETS_SQL = rf"""WITH {SAVED_SEARCH},
shown AS (
    SELECT query_id, rank, doc_id, file_path, regexp_extract_all(file_text, {sql.TOKEN_PATTERN}) AS words,
           regexp_split_to_array(file_text, {sql.TOKEN_PATTERN}) AS gaps
    FROM hits JOIN files ON doc_id = string_split(file_path, '/')[-1] WHERE round(score, 9) > 0
),
placed AS (SELECT query_id, file_path, unnest(words) AS token, generate_subscripts(words, 1) - 1 AS place FROM shown),
cleaned AS (SELECT *, {sql.LOWERCASE_TOKEN} AS lower, regexp_replace(lower, '[^A-Za-z0-9]', '', 'g') AS term FROM placed),
highlighted AS (FROM cleaned SEMI JOIN matched USING (query_id, term) WHERE lower NOT IN (FROM stops)),
starts AS (SELECT query_id, doc_id, file_path, unnest(range(greatest(len(words) - 19, 1))) AS start FROM shown),
passages AS (
    SELECT query_id, doc_id, file_path, start, count(DISTINCT term) AS n_keywords, list(place ORDER BY place) AS places
    FROM starts JOIN highlighted USING (query_id, file_path) WHERE place BETWEEN start AND start + 19 GROUP BY ALL
),
best AS (
    FROM passages QUALIFY row_number() OVER (
        PARTITION BY query_id, doc_id ORDER BY n_keywords DESC, len(places) DESC, file_path, start) = 1
)
SELECT query_id, rank, doc_id, file_path, start::INT AS first_token, n_keywords::INT AS n_keywords,
       array_to_string([if(i > start, gaps[i + 1], '') || words[i + 1]
                        FOR i IN range(start, least(start + 20, len(words)))], '') AS snippet,
       places::INT[] AS highlights
FROM best JOIN shown USING (query_id, doc_id, file_path)"""


def phrase_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all documents that match each saved query as a phrase, using a stored positional index."""
    stop_words = stop_list(spark, sf_dir)
    positions = store_positions(
        corpus_documents(spark, sf_dir),
        stop_words,
        new_scratch_path(spark, "positions"),
    )
    return find_phrases(
        positions, read_table(spark, sf_dir, "saved_queries"), stop_words
    )


PHRASE_SEARCH_SQL = f"""WITH {sql.STOP_WORDS},
texts AS (
    SELECT file_path, NULL AS query_id, file_text AS text FROM corpus_files
    UNION ALL SELECT NULL, query_id, query_text FROM saved_queries
),
split AS (SELECT *, regexp_extract_all(text, {sql.TOKEN_PATTERN}) AS tokens FROM texts),
tokens AS (SELECT file_path, query_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split),
lowered AS (SELECT *, {sql.LOWERCASE_TOKEN} AS lower, regexp_replace(lower, '[^A-Za-z0-9]', '', 'g') AS term FROM tokens),
placed AS (
    SELECT file_path, query_id, term, count(*) OVER own AS n_terms, row_number() OVER (own ORDER BY place) AS place
    FROM lowered WHERE lower NOT IN (FROM stops) AND term != '' AND term NOT IN (FROM stops)
    WINDOW own AS (PARTITION BY file_path, query_id)
),
occurrences AS (
    SELECT q.query_id, string_split(f.file_path, '/')[-1] AS doc_id
    FROM placed q JOIN placed f USING (term) WHERE q.file_path IS NULL AND f.file_path IS NOT NULL
    GROUP BY q.query_id, q.n_terms, f.file_path, f.place - q.place HAVING count(*) = q.n_terms
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, doc_id) AS rank,
       doc_id, count(*) AS n_occurrences
FROM occurrences GROUP BY query_id, doc_id"""


def query_spelling_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest up to five terms within edit distance 2 of each unmatched keyword in the saved queries."""
    queries = read_table(spark, sf_dir, "saved_queries")
    return suggest_spellings(
        corpus_index(spark, sf_dir), queries, stop_list(spark, sf_dir)
    )


# DuckDB computes edit distance over bytes, so first replace each character outside [a-z0-9] with a single byte.
QUERY_SPELLING_SUGGESTIONS_SQL = f"""WITH {sql.CORPUS_WEIGHTS}, {SAVED_QUERIES}, {KEYWORDS},
unmatched AS (SELECT query_id, term AS token FROM keywords ANTI JOIN terms USING (term)),
compared AS (
    SELECT query_id, token, term, df,
           levenshtein(regexp_replace({sql.LOWERCASE_TOKEN}, '[^a-z0-9]', '?', 'g'), term)::INT AS edits
    FROM unmatched, terms WHERE {sql.LOWERCASE_TOKEN} NOT IN (FROM stops)
)
SELECT query_id, token, (row_number() OVER (PARTITION BY query_id, token ORDER BY edits, df DESC, term))::INT AS rank,
       term AS suggestion, edits, df
FROM compared WHERE edits <= 2 QUALIFY rank <= 5"""


def search_score_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each hit's score into per-keyword contributions."""
    return prepare_saved_search(spark, sf_dir).breakdown()


SEARCH_SCORE_BREAKDOWN_SQL = f"""WITH {SAVED_SEARCH}
SELECT query_id, rank, doc_id, term, tf, df, weight * query_weight AS contribution
FROM hits JOIN matched USING (query_id)
JOIN vectors USING (doc_id, term) JOIN postings USING (doc_id, term)"""


def feedback_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each saved query with its top matches (pseudo-relevance feedback) and return the new hits."""
    return variants.search_with_feedback(prepare_saved_search(spark, sf_dir))


FEEDBACK_SEARCH_SQL = f"""WITH {SAVED_SEARCH},
liked AS (SELECT *, count(*) OVER (PARTITION BY query_id) AS n FROM hits WHERE round(score, 9) > 0),
widened AS (
    SELECT query_id, term, sum(weight) AS wide FROM (
        SELECT query_id, term, weight / n AS weight FROM liked JOIN vectors USING (doc_id)
        UNION ALL
        SELECT query_id, term, query_weight FROM matched SEMI JOIN liked USING (query_id)
    ) GROUP BY ALL
),
lengths AS (SELECT query_id, sqrt(sum(wide * wide)) AS length FROM widened GROUP BY query_id),
wide_dots AS (
    SELECT query_id, doc_id, sum(wide * weight) AS dot FROM widened JOIN vectors USING (term) GROUP BY ALL
),
rescored AS (
    SELECT query_id, doc_id, coalesce(dot, 0) / length AS score
    FROM (FROM lengths, docs) LEFT JOIN wide_dots USING (query_id, doc_id)
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id))::INT AS rank,
       doc_id, score
FROM rescored QUALIFY rank <= 10"""


def search_after_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh a stored index and return the saved queries' hits with their pre-refresh ranks."""
    queries, changes = tables(spark, sf_dir, "saved_queries", "corpus_changes")
    index_dir = new_scratch_path(spark, "index")
    store = IndexStore(spark, index_dir)
    store.create(*tables(spark, sf_dir, "corpus_files", "stop_words"))
    initial_store = IndexStore(spark, index_dir)

    def search_index(index_store: IndexStore) -> DataFrame:
        return PreparedKeywordSearch(index_store.open(), queries).hits()

    def refresh_and_search() -> DataFrame:
        store.refresh(changes)
        return search_index(store)

    hits_before, hits_after = run_concurrently(
        spark, lambda: search_index(initial_store), refresh_and_search
    )
    return quality.with_previous_rank(hits_after, hits_before)


SEARCH_AFTER_REFRESH_SQL = f"""
WITH was AS ({BATCH_SEARCH_SQL}),
now AS (WITH {sql.CHANGED_VECTORS}, {SAVED_QUERIES}, {KEYWORDS}, {SCORES} FROM hits)
SELECT now.*, was.rank AS previous_rank FROM now LEFT JOIN was USING (query_id, doc_id)"""


def search_quality_by_scheme(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each weighting scheme's ranking quality (NDCG) against human relevance labels."""
    labels = read_table(spark, sf_dir, "relevance_labels")
    return quality.evaluate_hits(_hits_by_scheme(spark, sf_dir), labels, by=["scheme"])


SEARCH_QUALITY_BY_SCHEME_SQL = f"""WITH {sql.CORPUS_WEIGHTS}, {SAVED_QUERIES}, {sql.hits_by_scheme(*SCHEMES)},
gains AS (
    SELECT query_id, doc_id, max(grade) AS gain,
           row_number() OVER (PARTITION BY query_id ORDER BY max(grade) DESC) AS place
    FROM relevance_labels GROUP BY query_id, doc_id HAVING gain > 0
),
ideals AS (SELECT query_id, sum(gain / log2(place + 1)) AS ideal FROM gains WHERE place <= 10 GROUP BY ALL)
SELECT scheme, query_id, count(gain)::INT AS n_relevant,
       coalesce(sum(gain / log2(rank + 1)), 0) / ideal AS ndcg
FROM scheme_hits JOIN ideals USING (query_id) LEFT JOIN gains USING (query_id, doc_id)
GROUP BY scheme, query_id, ideal"""


def search_scheme_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each saved query's result overlap between TF-IDF and the other two weighting schemes."""
    hits = materialize(_hits_by_scheme(spark, sf_dir))
    other_hits = hits.where("scheme != 'tfidf'")
    tfidf_hits = hits.where("scheme = 'tfidf'")
    return quality.compare_hits(other_hits, tfidf_hits, by=["scheme"])


SEARCH_SCHEME_OVERLAP_SQL = f"""WITH {sql.CORPUS_WEIGHTS}, {SAVED_QUERIES}, {sql.hits_by_scheme(*SCHEMES)},
found AS (FROM scheme_hits WHERE round(score, 9) > 0)
SELECT a.scheme, query_id, count(*) AS n_matches, count(b.rank) AS n_shared,
       count(*) FILTER (a.rank = b.rank) AS n_same_rank
FROM found a LEFT JOIN (FROM found WHERE scheme = 'tfidf') b USING (query_id, doc_id)
WHERE a.scheme != 'tfidf' GROUP BY ALL"""


def product_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products whose reviews best match each saved query, with reviewer counts and prices."""
    queries, reviews, products = tables(
        spark, sf_dir, "saved_queries", "reviews", "products"
    )
    return top_product_hits(
        PreparedKeywordSearch(product_index(spark, sf_dir), queries), reviews, products
    )


PRODUCT_SEARCH_SQL = f"""
WITH {sql.PRODUCT_VECTORS}, {SAVED_QUERIES}, {KEYWORDS}, {SCORES}, {sql.TYPED_RANKING}
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY place))::INT AS rank, asin, score,
       coalesce(n_reviewers, 0) AS n_reviewers, prices
FROM (SELECT query_id, doc_id AS asin, score, rank AS place FROM scores WHERE round(score, 9) > 0)
JOIN price_lists USING (asin) LEFT JOIN counts USING (asin)
QUALIFY rank <= 10"""


def document_table_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one query against a table of documents with numeric IDs, using each weighting scheme."""
    stop_words = literal_frame(
        spark, [[word] for word in ENGLISH_STOP_WORDS.split()], "word string"
    )
    query = literal_frame(spark, [[DOCUMENT_TABLE_QUERY]], "query_line string")
    index = build_index(read_table(spark, sf_dir, "documents"), stop_words)
    return single.top_documents_by_scheme(index, query, SCHEMES)


DOCUMENT_TABLE_SEARCH_SQL = f"""
WITH texts AS (FROM documents), corpus AS (SELECT count(*) AS n FROM texts),
stops AS (SELECT unnest(string_split('{ENGLISH_STOP_WORDS}', ' '))),
queries AS (SELECT 0 AS query_id, '{DOCUMENT_TABLE_QUERY}' AS query_text),
{sql.WEIGHTS}, {sql.hits_by_scheme(*SCHEMES)}
SELECT scheme, rank, doc_id, score FROM scheme_hits"""
