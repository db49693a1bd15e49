"""Tests for record parsing. All input lines are synthetic, and some are intentionally invalid."""

import pytest

from termloom.operators.records import (
    BadRecordsError,
    validate_metadata,
    parse_metadata,
    parse_reviews,
)

LINES_SCHEMA = "line_id bigint, source_file string, raw_line string"

VALID_METADATA = {
    '{"asin": "A", "price": 1.5}': ("A", 1.5),
    "  {'price': 2, 'asin': ' a'} ": (" a", 2.0),
    "{'asin': ''}": ("", None),
    '{"asin": "A", "price": null}': ("A", None),
    "{'asin': 'A', 'price': 0}": ("A", 0.0),
    "{'asin': 'A', 'price': 1.25e3}": ("A", 1250.0),
    "{'asin': 'A', 'price': 100000000000000000000}": ("A", 1e20),
    r"{'asin': 'A', 't': 'it\'s \q \xZZ \user', 'price': 2}": ("A", 2.0),
    r"{'asin': 'caf\xe9 \\xe9'}": (r"café \xe9", None),
    "{'bundle': {'asin': 'B', 'price': 'x'}, 'asin': 'A'}": ("A", None),
    """{'t': '"price": 9, "asin": "B"', 'asin': 'A'}""": ("A", None),
    "{'asin': 'A', 'Price': 3, '_mark': {'a': 1, 'a': 2}, 'corrupt': 1}": ("A", None),
    "{u'asin': u'None (u)', 'price': None, 'new': True, 'size': (1, 2,), }": (
        "None (u)",
        None,
    ),
}

INVALID_METADATA = {
    "": "blank",
    "   ": "blank",
    "-- export resumed --": "malformed",
    "null": "malformed",
    "7": "malformed",
    '[{"asin": "A"}]': "malformed",
    "{'asin': 'A', 'price': 1.5": "malformed",
    "{'asin': 'A', 'title': 'cut of": "malformed",
    "{'asin': 'A', 'sizes': [1": "malformed",
    "{'asin': 'A'} and more": "malformed",
    "{'asin': 'A'}}": "malformed",
    "{'asin': 'A'}]}": "malformed",
    "{'asin': 'A'},": "malformed",
    "{'asin': 'A'}, {'asin': 'B'}": "malformed",
    "{'asin': 'A', 'price': NaN}": "malformed",
    "{'asin': 'A', 'price': 1.2.3}": "malformed",
    "{asin: 'A'}": "malformed",
    '{"asin":"A"},{"_mark":"1"}]} junk': "malformed",
    '{"asin":"A"}],"items":[{},{"asin":"B"}': "malformed",
    "{'asin': {'a': 1, 'a': 2}}": "missing_field",
    "{'asin': 'A', 'price': {'a': 1, 'a': 2}}": "bad_price",
    "{}": "missing_field",
    "{'ASIN': 'A'}": "missing_field",
    "{'asin': 7}": "missing_field",
    "{'asin': ['A']}": "missing_field",
    '{"asin": null, "price": "x"}': "missing_field",
    "{'bundle': {'asin': 'B'}}": "missing_field",
    "{'asin': 'A', 'price': '$5.99'}": "bad_price",
    "{'asin': 'A', 'price': '5.99'}": "bad_price",
    "{'asin': 'A', 'price': true}": "bad_price",
    "{'asin': 'A', 'price': [1]}": "bad_price",
}


@pytest.fixture
def archive(table):
    return lambda lines: table(
        LINES_SCHEMA, [(i, "part.json", line) for i, line in enumerate(lines)]
    )


def test_parses_valid_metadata_lines(archive):
    parsed = sorted(parse_metadata(archive(VALID_METADATA)).collect())
    actual = {
        line: row.reason or (row.asin, row.price)
        for line, row in zip(VALID_METADATA, parsed)
    }
    assert actual == VALID_METADATA


def test_invalid_metadata_keeps_raw_line_with_rejection_reason(archive):
    assert (
        dict(
            parse_metadata(archive(INVALID_METADATA))
            .select("raw_line", "reason")
            .collect()
        )
        == INVALID_METADATA
    )


def test_optional_review_fields_with_wrong_type_are_null(archive):
    lines = [
        '{"asin": "A", "reviewerID": "u ", "overall": 4, "unixReviewTime": 1600000000}',
        '{"asin": "A", "reviewerID": "u", "overall": "4", "unixReviewTime": 1600000000.0}',
        '{"asin": "A", "reviewerID": "u", "overall": 4.5, "unixReviewTime": "16"}',
        '{"asin": "A", "reviewerID": "u", "overall": {"a": 1, "a": 2}, "unixReviewTime": 16}',
        '{"asin": "A", "reviewerID": 5}',
    ]
    parsed = parse_reviews(archive(lines)).orderBy("line_id")
    assert parsed.select("reviewer_id", "overall", "unix_time", "reason").collect() == [
        ("u ", 4.0, 1600000000, None),
        ("u", None, None, None),
        ("u", 4.5, None, None),
        ("u", None, 16, None),
        (None, None, None, "missing_field"),
    ]


def test_validation_splits_lines_into_valid_and_rejected(archive):
    validated = validate_metadata(archive([*VALID_METADATA, *INVALID_METADATA]))
    assert validated.records.count() == len(VALID_METADATA)
    assert validated.rejected.count() == validated.n_bad == len(INVALID_METADATA)
    with pytest.raises(BadRecordsError, match="part.json"):
        validated.require_clean()


def test_ids_only_parsing_rejects_same_reviews_as_full_parsing(table):
    suffixes = [
        "'overall': 'five'}",
        "'overall': 1.2.3}",
        "'unixReviewTime': [1}",
        "'unixReviewTime': None}",
    ]
    suffixes.append("'overall': {'a': 1, 'a': 2}}")
    texts = [f"{{'asin': 'A', 'reviewerID': 'u', {suffix}" for suffix in suffixes] + [
        *INVALID_METADATA
    ]
    lines = table(
        LINES_SCHEMA, [(line_id, "a.json", text) for line_id, text in enumerate(texts)]
    )
    ids = parse_reviews(lines, ids_only=True)
    assert sorted(ids.collect()) == sorted(
        parse_reviews(lines).drop("overall", "unix_time").collect()
    )
