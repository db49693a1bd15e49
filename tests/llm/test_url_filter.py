import random
import re
from urllib.parse import urlsplit

import pytest

from termloom.llm import queries
from termloom.llm.url_filter import (
    count_tokens,
    index_rules,
    classify_urls,
    create_rules_df,
)
from termloom.plans.storage import materialize_with_stats
from tests.compare import assert_same_rows
from tests.llm.support import override_broadcast_limit, run_sql, read_rows
from tests.support import get_physical_plan, rows

RULES_SCHEMA = "kind string, rule string, verdict string"


def test_query_matches_reference_sql_and_blocks_unwanted_sites(spark, data_dir):
    folder = data_dir / "sf0.1"
    classified = queries.url_verdicts(spark, str(folder))
    assert_same_rows(
        classified.drop("verdict", "pattern"),
        run_sql(queries.SITE_RULE_MATCHES_SQL, folder),
    )
    for rule, pattern, verdict in rows(classified, "rule", "pattern", "verdict"):
        assert verdict == queries.SITE_RULES.get(rule, "block" if pattern else "allow")


def test_query_site_rules_match_brute_force(spark, data_dir):
    expected = []
    rules = [rule.partition("/") for rule in queries.SITE_RULES]
    for page_id, url in sorted(
        read_rows(data_dir / "sf0.01", "pages", "page_id", "url")
    ):
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matching_rules = [
            "".join(rule) for rule in host_rules if path.startswith(f"/{rule[2]}")
        ]
        expected.append(
            (page_id, host, path, max(matching_rules, key=len, default=None))
        )
    assert (
        rows(
            queries.url_verdicts(spark, str(data_dir / "sf0.01")),
            "page_id",
            "host",
            "path",
            "rule",
        )
        == expected
    )


def test_site_rules_on_edge_case_urls(spark, table):
    long_path = "/en/" + "a/" * 300_000
    # All URLs are synthetic test data.
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        (
            "http://É.org/example.com/en/x://net/fr/",
            "É.org",
            "/example.com/en/x://net/fr/",
            None,
            "allow",
        ),
        ("x://a\n.net/fr/\n", "a\n.net", "/fr/\n", "net/fr/", "block"),
        ("http://casino.example.org/", "casino.example.org", "/", None, "block"),
        ("http://casino.example.com/", "casino.example.com", "/", "com/", "allow"),
        ("http://b.whole.test", "b.whole.test", "", "Whole.test", "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = table(
        "n int, url string, Verdict int, token string",
        [(n, c[0], 0, "own") for n, c in enumerate(cases)],
    )
    rules = create_rules_df(
        spark, queries.SITE_RULES | {"Whole.test": "block"}, {"^casino^": "block"}
    )
    actual = rows(
        classify_urls(pages, rules),
        "n",
        "token",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [(n, "own", *case) for n, case in enumerate(cases)]


@pytest.mark.usefixtures("any_size")
def test_indexed_pattern_lookup_matches_brute_force(table):
    rng = random.Random(7)
    parts = ["ad", "ads", "x", "A1", "/", ".", "-", "?", "(", "\\E", "é"]
    urls = sorted(
        {"".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(400)}
    )
    patterns = {
        "".join(rng.choices(parts + list("*^^"), k=rng.randint(2, 6)))
        for _ in range(300)
    }
    rules = [
        ("pattern", pattern, rng.choice(["allow", "block"]))
        for pattern in sorted(patterns)
    ]

    def find_best_match(url: str) -> tuple:
        wildcard_regexes = {"*": ".*", "^": r"(?:^|[^a-z0-9]|$)"}
        matches = [
            (len(rule), verdict, rule)
            for _, rule, verdict in rules
            if re.search(
                "".join(wildcard_regexes.get(c, re.escape(c)) for c in rule.lower()),
                url.lower(),
            )
        ]
        return max(matches, default=(0, "unknown", None))[1:]

    invalid_rules = [
        ("pattern", None, "block"),
        ("pattern", "", "block"),
        (None, "x", "block"),
        ("site", "x", None),
    ]
    classified = classify_urls(
        table("url string", zip(urls)),
        table(RULES_SCHEMA, rules + rules[:9] + invalid_rules),
        "unknown",
    )
    assert rows(classified, "url", "verdict", "pattern") == [
        (url, *find_best_match(url)) for url in urls
    ]


@pytest.mark.usefixtures("any_size")
def test_frequent_token_is_aggregated_before_shuffle(table):
    urls = table("url string", [[f"http://site{n}.com/"] for n in range(50)])
    counts = count_tokens(
        urls, materialize_with_stats(table("token string", [["com"], ["com"]]))
    )
    assert get_physical_plan(counts).count("Exchange hashpartitioning") == 1
    assert dict(rows(counts))["com"] == 50


@pytest.mark.usefixtures("any_size")
def test_rule_is_indexed_by_its_rarest_complete_token(spark, table):
    urls = table(
        "url string",
        [
            ["http://example.com/en/1"],
            ["http://example.com/de/ads"],
            ["http://b.com/de/"],
        ],
    )
    site_rules = {"example.com/en/": "block", "com/unseen": "block"}
    rules = create_rules_df(spark, site_rules, {"/de/ads^x": "block", "ad*s": "block"})
    assert rows(index_rules(rules, urls).frame, "rule", "token") == [
        ("/de/ads^x", "ads"),
        ("ad*s", ""),
        ("com/unseen", "com"),
        ("example.com/en/", "en"),
    ]


def test_empty_urls_or_rules(spark, table):
    assert (
        classify_urls(
            table("url string", []), create_rules_df(spark, queries.SITE_RULES)
        ).count()
        == 0
    )
    assert rows(
        classify_urls(table("url string", [["a://b"]]), create_rules_df(spark)),
        "verdict",
    ) == [("allow",)]


def test_unmatched_pages_bypass_join(spark, table):
    input_rows = [
        (n, f"http://{'b' if n % 4 else 'a'}.test/{n % 1000}", "<p>")
        for n in range(2000)
    ] + [(-1, None, None)]
    with override_broadcast_limit(spark, 5_000):
        classified = classify_urls(
            table("n int, url string, html string", input_rows),
            create_rules_df(spark, {"a.test": "block"}),
        )
        assert "_bits" in get_physical_plan(classified)
        actual = rows(classified, "n", "url", "html", "verdict")
    assert actual == sorted(
        (*row, "allow" if row[0] % 4 else "block") for row in input_rows
    )
