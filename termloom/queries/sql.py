"""Common table expressions (CTEs) used to build the DuckDB reference queries.

They implement the definitions directly and are not optimised for scale, so that they share as little
as possible with the Spark code they validate. Each fragment is annotated as ``inputs -> outputs``.
"""

# DuckDB has no regex lookahead, so commas and full stops inside a number are matched as part of it.
TOKEN_PATTERN = r"'(?:\p{Nd}(?:[.,]\p{Nd})+|[^\s\x0b\x1c-\x1f\x{85}\p{Z}.,])+'"

# Unicode lowercases a dotted capital I to two characters, but DuckDB's lower() returns one.
LOWERCASE_TOKEN = "lower(replace(token, chr(304), 'i' || chr(775)))"

STOP_WORDS = "stops AS (SELECT word FROM stop_words)"

# files -> texts, corpus
FILE_TEXTS = """
texts AS (SELECT string_split(file_path, '/')[-1] AS doc_id, file_text AS text FROM files),
corpus AS (SELECT count(*) AS n FROM texts)"""

CORPUS_TEXTS = f"files AS (FROM corpus_files), {FILE_TEXTS}"

PRODUCT_TEXTS = """
texts AS (
    SELECT DISTINCT review_id, asin AS doc_id, review_text AS text FROM reviews WHERE asin IS NOT NULL
),
corpus AS (SELECT count(DISTINCT doc_id) AS n FROM texts)"""

# -> files, after applying all upserts and deletes
CHANGED_FILES = """
winners AS (
    FROM corpus_changes
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, change_id DESC) = 1
),
files AS (
    SELECT file_path, file_text, NULL::BIGINT AS change_id
    FROM corpus_files ANTI JOIN winners USING (file_path)
    UNION ALL
    SELECT file_path, coalesce(file_text, ''), change_id FROM winners WHERE change_kind != 'delete'
)"""

# texts -> tokens, lowered
TOKENS = f"""
tokens AS (SELECT doc_id, unnest(regexp_extract_all(text, {TOKEN_PATTERN})) AS token FROM texts),
lowered AS (
    SELECT *, {LOWERCASE_TOKEN} AS lower, regexp_replace(lower, '[^A-Za-z0-9]', '', 'g') AS term FROM tokens
)"""

# texts, stops -> occurrences, postings
POSTINGS = f"""{TOKENS},
occurrences AS (
    SELECT doc_id, term FROM lowered
    WHERE lower NOT IN (FROM stops) AND term != '' AND term NOT IN (FROM stops)
),
postings AS (SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL)"""

# texts, corpus, stops -> terms, weights
WEIGHTS = f"""{POSTINGS},
terms AS (SELECT term, count(*) AS df, sum(tf)::BIGINT AS occurrences FROM postings GROUP BY term),
weights AS (
    SELECT doc_id, term, tf, df,
           (1 + log10(tf)) * log10(n / df) AS w_tfidf,
           (1 + log10(df)) * log10(n / df) AS w_df,
           (1 + log10(df)) * log10(n // df) AS w_df_floor
    FROM postings JOIN terms USING (term), corpus
)"""

CORPUS_WEIGHTS = f"{CORPUS_TEXTS}, {STOP_WORDS}, {WEIGHTS}"


def unit_vectors(scheme: str = "tfidf") -> str:
    """Build the CTEs for L2-normalised document vectors: weights -> docs, vectors."""
    return f"""
docs AS (SELECT doc_id, sqrt(sum(w_{scheme} * w_{scheme})) AS norm FROM weights GROUP BY doc_id),
vectors AS (
    SELECT doc_id, term, if(norm > 0, w_{scheme} / norm, 0) AS weight FROM weights JOIN docs USING (doc_id)
)"""


CORPUS_VECTORS = f"{CORPUS_WEIGHTS}, {unit_vectors()}"
PRODUCT_VECTORS = f"{PRODUCT_TEXTS}, {STOP_WORDS}, {WEIGHTS}, {unit_vectors()}"
CHANGED_VECTORS = (
    f"{CHANGED_FILES}, {FILE_TEXTS}, {STOP_WORDS}, {WEIGHTS}, {unit_vectors()}"
)

SAVED_QUERIES = "queries AS (FROM saved_queries)"
SINGLE_QUERY = "queries AS (SELECT 0 AS query_id, string_agg(query_line, ' ') AS query_text FROM query_lines)"

# queries -> keywords
KEYWORDS = f"""
keywords AS (
    SELECT DISTINCT query_id, unnest(regexp_extract_all(query_text, {TOKEN_PATTERN})) AS term FROM queries
)"""

# queries, keywords, terms, docs, vectors -> matched, scores, hits
SCORES = """
matched AS (
    SELECT query_id, term, df, 1 / sqrt(count(*) OVER (PARTITION BY query_id)) AS query_weight
    FROM keywords JOIN terms USING (term)
),
dots AS (
    SELECT query_id, doc_id, sum(weight * query_weight) AS dot FROM vectors JOIN matched USING (term)
    GROUP BY ALL
),
scores AS (
    SELECT query_id, doc_id, coalesce(dot, 0) AS score,
           row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id) AS rank
    FROM (FROM queries, docs) LEFT JOIN dots USING (query_id, doc_id)
),
hits AS (SELECT query_id, rank::INT AS rank, doc_id, score FROM scores WHERE rank <= 10)"""

SAVED_SEARCH = f"{CORPUS_VECTORS}, {SAVED_QUERIES}, {KEYWORDS}, {SCORES}"
SINGLE_SEARCH = f"{CORPUS_VECTORS}, {SINGLE_QUERY}, {KEYWORDS}, {SCORES}"


def hits_by_scheme(*schemes: str) -> str:
    """Build the CTE for the top hits per weighting scheme: queries, weights, terms -> scheme_hits."""
    subqueries = (
        f"(WITH {unit_vectors(scheme)}, {KEYWORDS}, {SCORES} SELECT '{scheme}' AS scheme, * FROM hits)"
        for scheme in schemes
    )
    return f"scheme_hits AS ({' UNION ALL '.join(subqueries)})"


TYPED_REVIEWS = """
rated AS (FROM reviews WHERE asin IS NOT NULL AND reviewer_id IS NOT NULL),
listings AS (FROM products WHERE asin IS NOT NULL)"""

# rated, listings -> counts, price_lists, ranking
RANKING = """
counts AS (SELECT asin, count(DISTINCT reviewer_id) AS n_reviewers FROM rated GROUP BY asin),
price_lists AS (
    SELECT asin, list(price ORDER BY price NULLS LAST) AS prices, count(*) - count(price) AS n_missing
    FROM listings GROUP BY asin
),
ranking AS (
    SELECT row_number() OVER (ORDER BY n_reviewers DESC, asin) AS rank, asin, n_reviewers, prices
    FROM counts JOIN price_lists USING (asin)
)"""

TYPED_RANKING = f"{TYPED_REVIEWS}, {RANKING}"

# -> checked, rated, listings; quoted strings are converted to JSON strings before each line is parsed
RAW_REVIEWS = r"""
lines AS (
    SELECT 'reviews' AS dataset, * FROM review_lines UNION ALL SELECT 'metadata', * FROM metadata_lines
),
respelled AS (
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(raw_line, '"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|.'),
        lambda piece: if(
            length(piece) > 1 AND piece[1] IN ('"', ''''),
            '"' || replace(regexp_replace(
                replace(replace(piece[2:-2], '\\', '\u005' || 'c'), '\x', '\u00'), '\\([^bfnrtu])', '\1', 'g'
            ), '"', '\"') || '"',
            piece)
    ), '') AS spelling
    FROM lines
),
parsed AS (SELECT *, if(json_valid(spelling), spelling, 'null') AS record FROM respelled),
checked AS (
    SELECT *, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN json_type(record) != 'OBJECT' THEN 'malformed'
        WHEN json_type(record, '$.asin') IS DISTINCT FROM 'VARCHAR' THEN 'missing_field'
        WHEN dataset = 'reviews' AND json_type(record, '$.reviewerID') IS DISTINCT FROM 'VARCHAR'
            THEN 'missing_field'
        WHEN dataset = 'metadata'
            AND json_type(record, '$.price') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN 'bad_price'
    END AS reason
    FROM parsed
),
rated AS (
    SELECT line_id, record ->> '$.asin' AS asin, record ->> '$.reviewerID' AS reviewer_id,
           if(json_type(record, '$.overall') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(record ->> '$.overall' AS DOUBLE), NULL) AS overall,
           if(json_type(record, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT'),
              try_cast(record ->> '$.unixReviewTime' AS BIGINT), NULL) AS unix_time
    FROM checked WHERE dataset = 'reviews' AND reason IS NULL
),
listings AS (
    SELECT line_id, record ->> '$.asin' AS asin, try_cast(record ->> '$.price' AS DOUBLE) AS price
    FROM checked WHERE dataset = 'metadata' AND reason IS NULL
)"""


def kmeans(
    k_values: str,
    metrics: str = "'Cosine_Similarity', 'Euclidean'",
    max_passes: int = 100,
) -> str:
    """Build the k-means CTEs: vectors -> points, seeds, history, means, last_pass.

    Requires WITH RECURSIVE. Each recursive step yields one iteration's assignments and updated centroids.
    """
    return f"""
points AS (
    SELECT doc_id, sum(weight * weight) AS square, row_number() OVER (ORDER BY doc_id) - 1 AS place
    FROM vectors GROUP BY doc_id
),
runs AS (SELECT metric, k::INT AS k FROM unnest([{metrics}]) m(metric), unnest([{k_values}]) ks(k)),
seeds AS (
    SELECT metric, k, (place - (SELECT count(*) FROM points) // k)::INT AS cluster, doc_id
    FROM runs, points WHERE cluster BETWEEN 0 AND k - 1
),
lloyd AS (
    SELECT metric, k, -1 AS iteration, cluster, nullif(doc_id, doc_id) AS doc_id, NULL::DOUBLE AS cost,
           true AS changed, term, weight
    FROM seeds JOIN vectors USING (doc_id)
    UNION ALL (
        WITH going AS (
            SELECT metric, k, max(iteration) + 1 AS next FROM lloyd GROUP BY metric, k
            HAVING bool_or(changed) AND next < {max_passes}
        ),
        centroids AS (
            SELECT metric, k, next, cluster, term, weight FROM lloyd JOIN going USING (metric, k)
            WHERE term IS NOT NULL
        ),
        lengths AS (SELECT metric, k, next, cluster, sum(weight * weight) AS own FROM centroids GROUP BY ALL),
        products AS (
            SELECT metric, k, cluster, doc_id, sum(c.weight * v.weight) AS dot
            FROM centroids c JOIN vectors v USING (term) GROUP BY ALL
        ),
        nearest AS (
            SELECT metric, k, next, cluster, doc_id,
                   CASE WHEN metric = 'Euclidean' THEN greatest(square + own - 2 * coalesce(dot, 0), 0)
                        WHEN square * own = 0 THEN 1
                        ELSE 1 - coalesce(dot, 0) / sqrt(square * own) END AS cost
            FROM (FROM lengths, points) LEFT JOIN products USING (metric, k, cluster, doc_id)
            QUALIFY row_number() OVER (PARTITION BY metric, k, doc_id ORDER BY round(cost, 9), cluster) = 1
        ),
        sizes AS (SELECT metric, k, cluster, count(*) AS size FROM nearest GROUP BY ALL)
        SELECT now.*, now.cluster IS DISTINCT FROM was.cluster, NULL, NULL
        FROM nearest now LEFT JOIN lloyd was USING (metric, k, doc_id)
        UNION ALL
        SELECT metric, k, next, cluster, NULL, NULL, false, term, sum(weight) / size
        FROM nearest JOIN vectors USING (doc_id) JOIN sizes USING (metric, k, cluster)
        GROUP BY metric, k, next, cluster, term, size
        UNION ALL
        SELECT metric, k, next, cluster, NULL, NULL, false, term, weight
        FROM centroids ANTI JOIN sizes USING (metric, k, cluster)
    )
),
history AS (SELECT metric, k, iteration, doc_id, cluster, cost, changed FROM lloyd WHERE term IS NULL),
means AS (SELECT metric, k, iteration, cluster, term, weight FROM lloyd WHERE weight != 0),
last_pass AS (
    SELECT metric, k, doc_id, cluster, {clamp_distance_noise("if(metric = 'Euclidean', sqrt(cost), cost)")} AS distance,
           iteration + 1 AS passes, NOT bool_or(changed) OVER (PARTITION BY metric, k, iteration) AS converged
    FROM history QUALIFY iteration = max(iteration) OVER (PARTITION BY metric, k)
),
last_means AS (FROM means QUALIFY iteration = max(iteration) OVER (PARTITION BY metric, k))"""


def clamp_distance_noise(distance: str) -> str:
    """Return SQL that clamps a near-zero distance to 0, removing floating-point error between equal vectors."""
    return f"if({distance} < 1e-6, 0, {distance})"


# Requires the columns dot, square_a and square_b.
DISTANCES = f"""
{clamp_distance_noise("if(square_a * square_b = 0, 1, 1 - dot / sqrt(square_a * square_b))")} AS cosine_distance,
{clamp_distance_noise("sqrt(greatest(square_a + square_b - 2 * dot, 0))")} AS euclidean_distance"""

COSINE_KMEANS = kmeans("8", "'Cosine_Similarity'")
SWEEP_KMEANS = kmeans("2, 3, 4, 5, 6, 7, 8")
