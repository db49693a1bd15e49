"""URL filtering with rules indexed by their rarest literal token.

A token is a lowercased run of ASCII letters and digits. Each rule is converted to a regular expression and
indexed by one token that every matching URL must contain, choosing the token that occurs in the fewest URLs
in the corpus. A URL's tokens are then used to look up a few candidate rules. Only those are evaluated, so the
cost per URL is nearly independent of the number of rules.

A rules table has the columns ``kind``, ``rule`` and ``verdict`` (``allow`` or ``block``). There are two kinds:

``site``
    ``example.com/en/`` matches that host and all its subdomains when the path starts with ``/en/``. The
    host may be any domain suffix, such as ``net``. A rule without a slash matches every path.
``pattern``
    ``^ads^*.js`` matches anywhere in the URL, case-insensitively. ``*`` matches any text, and ``^`` matches
    a non-alphanumeric character or the start or end of the URL.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.bloom import join_sparse
from termloom.llm.columns import literal_pattern, coalesce_empty
from termloom.llm.rows import (
    create_constant_df,
    join_totals,
    packed,
    store,
    unpack_rows,
)
from termloom.plans.joins import join_lookup
from termloom.plans.storage import Measured, materialize_with_stats

# Patterns for gambling, adult, drug, spam and tracking sites, and for pages with no prose content.
BLOCKED_URL_PATTERNS = dict.fromkeys(
    (
        "^casino^",
        "^poker^",
        "^free-bets^",
        "^porn",
        "^xxx^",
        "://adult-",
        ".adult-",
        "^cheap-pills^",
        "^viagra^",
        "^spam-farm^",
        "^ads^track",
        "/adserver/",
        "/wp-login.php",
        "/cart/*^add^",
        "^sessionid=",
    ),
    "block",
)

_TOKEN_PATTERN = "[a-z0-9]+"
# An alphanumeric run in a rule is only guaranteed to be a whole URL token if it is delimited on both sides.
_WHOLE_TOKEN_PATTERN = "(?<=[^a-z0-9*])[a-z0-9]++(?=[^a-z0-9*])"
_CATCH_ALL_TOKEN = ""


def create_rules_df(
    spark: SparkSession,
    sites: Mapping[str, str] | None = None,
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create a small rules DataFrame from rule-to-verdict mappings."""
    rules_by_kind = {"site": sites or {}, "pattern": patterns or {}}
    rows = [
        (kind, rule, verdict)
        for kind, rules in rules_by_kind.items()
        for rule, verdict in rules.items()
    ]
    return create_constant_df(spark, rows, "kind string, rule string, verdict string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify the ``url`` of each row in ``pages`` against a ``rules`` table of any size.

    The longest matching site rule takes precedence, then the longest matching pattern, then ``default``.
    Ties in rule length resolve to ``block``. Rows that match no rule are not shuffled, provided a Bloom
    filter of the matched URLs is small enough to broadcast.

    Returns all input rows and columns plus ``host``, ``path``, ``rule`` and ``pattern`` (the best match of
    each kind, or null) and ``verdict``, overwriting any columns with the same name. The host runs from the
    first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs from there
    to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Long URLs are matched in
    full, and duplicate rows get the same result. Rules that are null, empty or have an unknown kind or verdict
    are ignored. Either table may be empty.
    """
    packed_pages = packed(pages, url=coalesce_empty("url"))
    urls = store(packed_pages.select("url").distinct())
    url_tokens = urls.select(
        "url",
        F.explode(F.array_append(_extract_tokens("url"), _CATCH_ALL_TOKEN)).alias(
            "token"
        ),
    )
    candidates = join_lookup(url_tokens, index_rules(rules, urls), "token")

    is_site = F.col("kind") == "site"
    match_target = F.when(
        is_site, F.concat(extract_host("url"), extract_path("url"))
    ).otherwise(_ascii_lower("url"))
    priority = F.struct(F.length("rule"), "verdict", "rule")
    best_matches = (
        candidates.where(F.regexp_like(match_target, "expression"))
        .groupBy("url")
        .agg(
            F.max(F.when(is_site, priority)).alias("site"),
            F.max(F.when(~is_site, priority)).alias("pattern"),
        )
    )
    return unpack_rows(
        join_sparse(
            packed_pages, materialize_with_stats(best_matches, store), "url", "left"
        ),
        host=extract_host("url"),
        path=extract_path("url"),
        rule=F.col("site.rule"),
        pattern=F.col("pattern.rule"),
        verdict=F.coalesce("site.verdict", "pattern.verdict", F.lit(default)),
    )


def index_rules(rules: DataFrame, urls: DataFrame) -> Measured:
    """Return each distinct valid rule with its regex ``expression`` and its least frequent ``token`` in ``urls``.

    Rules without a whole token are indexed by the empty catch-all token, making them candidates for every URL.
    """
    valid_rules = rules.select("kind", "rule", "verdict").where(
        F.col("kind").isin("site", "pattern")
        & F.col("verdict").isin("allow", "block")
        & (F.col("rule") != "")
    )
    suffix = F.when(F.col("rule").contains("/"), "").otherwise("/")
    delimited_rule = F.when(
        F.col("kind") == "site", F.concat(F.lit("."), "rule", suffix)
    ).otherwise(F.col("rule"))
    rule_tokens = materialize_with_stats(
        valid_rules.withColumn(
            "token",
            F.explode_outer(_extract_tokens(delimited_rule, _WHOLE_TOKEN_PATTERN)),
        )
    )

    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    indexed_rules = (
        join_totals(
            rule_tokens.frame,
            count_tokens(urls, rule_tokens.select("token")),
            "token",
            "left",
        )
        .groupBy("kind", "rule", "verdict")
        .agg(
            F.coalesce(F.min(sort_key)["token"], F.lit(_CATCH_ALL_TOKEN)).alias("token")
        )
    )
    rule = F.col("rule")
    regex = F.when(F.col("kind") == "site", _site_rule_to_regex(rule)).otherwise(
        _pattern_rule_to_regex(rule)
    )
    return materialize_with_stats(indexed_rules.withColumn("expression", regex))


def count_tokens(urls: DataFrame, rule_tokens: Measured) -> DataFrame:
    """Return the URL ``count`` per token, restricted to ``rule_tokens`` if that is small enough to broadcast.

    In both cases, frequent tokens such as ``com`` are aggregated map-side, so only the counts are shuffled.
    """
    url_tokens = urls.select(F.explode(_extract_tokens("url")).alias("token"))
    if rule_tokens.is_small:
        url_tokens = url_tokens.join(
            rule_tokens.broadcast_if_small(), "token", "left_semi"
        )
    return url_tokens.groupBy("token").count()


def extract_host(url: Column | str) -> Column:
    """Extract the host from a URL, lowercasing ASCII letters."""
    return _ascii_lower(F.regexp_extract(coalesce_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path from a URL, excluding the query string and fragment."""
    return F.regexp_extract(coalesce_empty(url), "://[^/?#]*([^?#]*)", 1)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(text: Column | str, pattern: str = _TOKEN_PATTERN) -> Column:
    return F.array_distinct(F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0))


def _site_rule_to_regex(rule: Column) -> Column:
    """Convert a site rule to a regex that matches against the concatenated host and path."""
    host = _ascii_lower(F.substring_index(rule, "/", 1))
    path = F.regexp_extract(rule, "(?s)/.*", 0)
    return F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        literal_pattern(host),
        F.lit("(?![^/])"),
        literal_pattern(path),
    )


def _pattern_rule_to_regex(rule: Column) -> Column:
    """Convert a pattern rule to a regex. Segments between wildcards use atomic groups to limit backtracking."""

    def segment_to_regex(segment: Column) -> Column:
        literals = F.transform(F.split(segment, r"\^"), literal_pattern)
        return F.concat(
            F.lit("(?>.*?"), F.array_join(literals, r"(?:\A|[^a-z0-9]|\z)"), F.lit(")")
        )

    return F.concat(
        F.lit(r"(?s)\A"),
        F.array_join(
            F.transform(F.split(_ascii_lower(rule), r"\*"), segment_to_regex), ""
        ),
    )
