"""Predefined queries over the corpus operators, run against a Spark session and a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.alignment import align_tokens, groups_digest
from termloom.llm.chat import format_reply_trees, extract_masked_texts, parse_turns
from termloom.llm.crf import LinearChainCRF
from termloom.llm.decontamination import flag_contaminated
from termloom.llm.detectors import PII_DETECTORS
from termloom.llm.exact_dedup import find_exact_duplicates
from termloom.llm.html_extraction import extract_main_text
from termloom.llm.jaccard_join import find_near_duplicates
from termloom.llm.line_dedup import drop_duplicate_lines
from termloom.llm.mixing import mix_sources
from termloom.llm.prefix_trie import build_trie
from termloom.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from termloom.llm.repeats import remove_repeats, find_maximal_repeats
from termloom.llm.reply_trees import turns_to_reply_trees
from termloom.llm.sanitise import sanitise
from termloom.llm.tables import read_table
from termloom.llm.token_links import count_links, score_links
from termloom.llm.url_filter import BLOCKED_URL_PATTERNS, classify_urls, create_rules_df
from termloom.llm.vocabularies import TokenizerFile
from termloom.plans.parallel import spread

# URL allowlist and blocklist for the crawl.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Sample sources in proportion to the square root of their size, to downweight the largest.
MIX_TEMPERATURE = 2.0
# A line that appears in at least this many documents is boilerplate.
BOILERPLATE_DOCUMENTS = 10
# Tokenizer files to compare, relative to TOKENIZER_DIR.
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_N_FOLDS = 5


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return PII counts per document, with the spans of the PII and of the terms that disclose it."""
    pii_kinds = [detector.kind for detector in PII_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitise(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        F.sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_term"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and the text under its loss mask."""
    parsed = format_reply_trees(turns_to_reply_trees(turns)).select(
        F.col("tree_id").alias("conv_id"),
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(extract_masked_texts(F.col("text"), F.col("loss_mask")), "").alias(
            "learned"
        ),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS lines,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(learned) AS loss_chars,
       sha256(learned) AS loss_sha256,
       3 + 8 * n_turns + length(lines) + len(regexp_extract_all(lines, '<\\*(/?s>|\|)|\[\\*/?INST\]'))
           + len(regexp_extract_all(lines, '\|\\*>')) AS formatted_chars
FROM joined
"""


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited."""
    return flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of documents whose labels are held out for testing."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _N_FOLDS == 0, F.lit(False)
    )


def build_quality_model(documents: DataFrame, sf_dir: str) -> LinearChainCRF:
    """Train a quality model on ``documents`` using the labels in ``sf_dir``, excluding the held-out set."""
    return train_quality_model(
        documents,
        read_table(documents.sparkSession, sf_dir, "labels").where(~is_held_out()),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    documents = read_table(spark, sf_dir, "documents")
    return score_quality(documents, build_quality_model(documents, sf_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document sampling order for a training run the same size as the corpus."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "source")
    return mix_sources(documents, temperature=MIX_TEMPERATURE).select(
        "position", "doc_id", "source", "epoch", "release", "deadline", "target_weight"
    )


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to the blocked URL patterns."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, create_rules_df(spark, SITE_RULES, BLOCKED_URL_PATTERNS)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


SITE_RULE_MATCHES_SQL = f"""
WITH rules(rule, verdict) AS (VALUES {", ".join(map(repr, SITE_RULES.items()))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path,
       (SELECT arg_max(rule, length(rule)) FROM rules
        WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
          AND starts_with(path, rule[strpos(rule, '/'):])) AS rule
FROM urls
"""


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the newest document (largest id) as kept."""
    return find_exact_duplicates(
        read_table(spark, sf_dir, "documents"), keep="largest"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of at least 100 bytes and return per-document removal counts and a digest of the rest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def maximal_repeat_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all occurrences of every maximal repeat of at least 100 bytes."""
    return find_maximal_repeats(read_table(spark, sf_dir, "documents"))


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's boilerplate line count and a digest of the remaining lines."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_duplicate_lines(
        documents, BOILERPLATE_DOCUMENTS, keep_first=False
    ).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


BOILERPLATE_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= {BOILERPLATE_DOCUMENTS} AS goes
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def prefix_savings(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each distinct conversation prefix with the bytes saved by caching it and its descendants."""
    trie = build_trie(turns, conv_ids)
    return trie.nodes.join(trie.end_digests(), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and score its token links by corpus frequency."""
    documents = spread(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    aligned = align_tokens(documents, *map(TokenizerFile.read, TOKENIZER_FILES))
    with_digests = aligned.withColumn("groups_sha256", groups_digest("alignment"))
    return with_digests.join(
        score_links(aligned, count_links(aligned)), "row_id"
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
