"""Parsing and validation of review and product metadata lines.

Each line is one JSON object or one Python dict literal. Parsing runs in the JVM, supports streaming,
and never drops a line. Invalid lines keep their raw text and get one of these ``reason`` values:

``blank``          empty or only spaces
``malformed``      not exactly one complete object
``missing_field``  a required ID is absent or not a string
``bad_price``      a price that is neither a number nor null
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.common import once
from termloom.plans.frames import union_all
from termloom.plans.storage import materialize_with_stats, store_columns

_RECORD_COLUMNS = ("asin", "reviewer_id", "overall", "unix_time", "price")
_LINEAGE_COLUMNS = ("source_file", "raw_line", "reason")

_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Map Python literal tokens to JSON. The token pattern strips string prefixes and trailing commas.
_PYTHON_TO_JSON_MAP_SQL = (
    "map('None', 'null', 'True', 'true', 'False', 'false', '(', '[', ')', ']')"
)
_QUOTED_STRING_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_PYTHON_TOKEN_PATTERN = rf"""(?s)(?:[uU](?=['"])|(?<![\[({{,]),(?=\s*+[\])}}]))?({_QUOTED_STRING_PATTERN}|\w++|.)"""


class BadRecordsError(ValueError):
    """Raised when a dataset contains lines that are not valid records."""


@dataclass(frozen=True)
class ValidatedLines:
    """The materialized result of parsing and validating a dataset."""

    dataset: str
    lines: DataFrame
    n_bad: int

    @property
    def records(self) -> DataFrame:
        """The parsed fields of the valid lines."""
        return get_valid_records(self.lines)

    @property
    def rejected(self) -> DataFrame:
        """The invalid lines with their ``dataset``, source file and ``reason``."""
        return get_rejected_lines(self.dataset, self.lines)

    def require_clean(self) -> None:
        """Raise :class:`BadRecordsError` with a sample line if any line is invalid."""
        if self.n_bad:
            sample = self.rejected.first()
            raise BadRecordsError(
                f"{self.n_bad} bad line(s) in the {self.dataset} files, such as this one in "
                f"{sample.source_file} ({sample.reason}): {sample.raw_line!r:.200}"
            )


def parse_reviews(lines: DataFrame, ids_only: bool = False) -> DataFrame:
    """Add ``asin``, ``reviewer_id``, ``overall``, ``unix_time`` and ``reason`` to review lines.

    ``ids_only`` skips the two numeric fields, which do not affect validation.
    """
    keys = ["asin", "reviewerID"]
    fields = {
        "asin": _get_string_field("asin"),
        "reviewer_id": _get_string_field("reviewerID"),
    }
    if not ids_only:
        keys += ["overall", "unixReviewTime"]
        fields |= {
            "overall": _get_number_field("overall"),
            "unix_time": _get_integer_field("unixReviewTime"),
        }
    parsed = _with_parsed_record(lines, keys)
    field_error = F.expr(
        "IF(asin IS NULL OR reviewer_id IS NULL, 'missing_field', NULL)"
    )
    return _with_rejection_reason(parsed.withColumns(fields), field_error)


def parse_metadata(lines: DataFrame) -> DataFrame:
    """Add ``asin``, ``price`` and ``reason`` to product metadata lines."""
    fields = {"asin": _get_string_field("asin"), "price": _get_number_field("price")}
    field_error = F.expr("""CASE WHEN asin IS NULL THEN 'missing_field'
                WHEN price IS NULL AND schema_of_variant(record.price) != 'VOID' THEN 'bad_price'
           END""")
    return _with_rejection_reason(
        _with_parsed_record(lines, ["asin", "price"]).withColumns(fields), field_error
    )


def validate_reviews(lines: DataFrame) -> ValidatedLines:
    """Parse and materialize review lines, for jobs that use both valid and rejected records."""
    return _store("reviews", parse_reviews(lines))


def validate_review_ids(lines: DataFrame) -> ValidatedLines:
    """Like :func:`validate_reviews`, but parse only product and reviewer IDs. Rejects the same lines."""
    return _store("reviews", parse_reviews(lines, ids_only=True))


def validate_metadata(lines: DataFrame) -> ValidatedLines:
    """Parse and materialize metadata lines, for jobs that use both valid and rejected records."""
    return _store("metadata", parse_metadata(lines))


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records without their lineage columns."""
    return parsed.where("reason IS NULL").drop(*_LINEAGE_COLUMNS)


def get_rejected_lines(dataset: str, parsed: DataFrame) -> DataFrame:
    """Return the invalid lines, labelled with their source dataset."""
    rejected = parsed.where("reason IS NOT NULL").drop(*_RECORD_COLUMNS)
    return rejected.select(F.lit(dataset).alias("dataset"), "*")


def find_bad_lines(review_lines: DataFrame, metadata_lines: DataFrame) -> DataFrame:
    """Return all review and metadata lines that would fail the ranking job."""
    return union_all(
        [
            get_rejected_lines("reviews", parse_reviews(review_lines)),
            get_rejected_lines("metadata", parse_metadata(metadata_lines)),
        ]
    )


def _store(dataset: str, parsed: DataFrame) -> ValidatedLines:
    pruned = parsed.withColumn(
        "source_file", F.expr("IF(reason IS NULL, NULL, source_file)")
    )
    materialized = materialize_with_stats(
        pruned, store_columns, n_bad=F.count("reason")
    )
    return ValidatedLines(dataset, materialized.frame, materialized.totals["n_bad"])


def _with_parsed_record(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``record``: the line's top-level ``fields`` as variants, or null if it is not an object.

    Variants preserve the JSON type, so the number 7 is not mistaken for the ID "7". The slower
    fallback, which converts Python literals to JSON, runs only on lines that fail the first parse.
    """
    line = _normalize_json_escapes(F.col("raw_line"))
    fallback = _bind_once(
        _python_literals_to_json(line),
        lambda json_line: _parse_fields_individually(json_line, fields),
    )
    return (
        lines.withColumn("mark", once(F.xxhash64("raw_line").cast("string")))
        .withColumn("parsed", once(_parse_with_sentinels(line, fields)))
        .select(
            *lines.columns,
            once(F.coalesce(_extract_single_object(F.col("parsed")), fallback)).alias(
                "record"
            ),
        )
    )


def _parse_with_sentinels(line: Column, fields: Sequence[str]) -> Column:
    """Parse a line between two sentinels, since the JSON parser ignores text after an object.

    The sentinel is the line's own hash, so the line cannot forge it to close the array early.
    """
    fields_ddl = "".join(f"{field} variant, " for field in fields)
    schema = f"items array<struct<{fields_ddl}_mark string>>, corrupt string"
    prefix = F.lit('{"items":[{"_mark":"')
    suffix = F.lit('"}]}')
    wrapped = F.concat(
        prefix, "mark", F.lit('"},'), line, F.lit(',{"_mark":"'), "mark", suffix
    )
    return F.from_json(wrapped, schema, _JSON_PARSER_OPTIONS)


def _extract_single_object(parsed: Column) -> Column:
    items = parsed["items"]
    has_sentinels = (F.get(items, 0)["_mark"] == F.col("mark")) & (
        F.get(items, 2)["_mark"] == F.col("mark")
    )
    return F.when(
        parsed["corrupt"].isNull() & (F.size(items) == 3) & has_sentinels, items[1]
    )


def _parse_fields_individually(line: Column, fields: Sequence[str]) -> Column:
    """Check that a line is an object without reading any fields, then parse each field separately.

    Values that a variant cannot represent, such as objects with duplicate keys, become empty objects.
    """

    def parse_object(*names: str) -> Column:
        return _bind_once(_parse_with_sentinels(line, names), _extract_single_object)

    def parse_field(field: str) -> Column:
        placeholder = F.struct(
            F.parse_json(F.lit("{}")).alias(field), F.lit("").alias("_mark")
        )
        return F.coalesce(parse_object(field), placeholder)[field].alias(field)

    return F.when(
        parse_object().isNotNull(),
        F.struct(*map(parse_field, fields), F.lit("").alias("_mark")),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def _normalize_json_escapes(line: Column) -> Column:
    r"""Convert ``\xNN`` to ``\u00NN``, and drop the backslash from any ``\u`` without four hex digits."""
    escaped = F.replace(line, F.lit("\\\\"), F.lit("\\u005c"))
    hex_converted = F.regexp_replace(escaped, r"\\x(?=\p{XDigit}{2})", r"\\u00")
    normalized = F.regexp_replace(hex_converted, r"\\(?=u(?!\p{XDigit}{4}))", "")
    return F.when(line.contains("\\x") | line.contains("\\u"), normalized).otherwise(
        line
    )


def _python_literals_to_json(line: Column) -> Column:
    replacements = F.expr(_PYTHON_TO_JSON_MAP_SQL)
    tokens = F.regexp_extract_all(line, F.lit(_PYTHON_TOKEN_PATTERN), 1)
    return F.array_join(
        F.transform(tokens, lambda token: F.coalesce(replacements[token], token)), ""
    )


def _with_rejection_reason(parsed: DataFrame, field_error: Column) -> DataFrame:
    """Add ``reason`` and null out ``raw_line`` for valid lines, since raw text dominates the data size."""
    line_error = F.expr(
        "CASE WHEN trim(raw_line) = '' THEN 'blank' WHEN record IS NULL THEN 'malformed' END"
    )
    return (
        parsed.withColumn("reason", once(F.coalesce(line_error, field_error)))
        .withColumn("raw_line", F.expr("IF(reason IS NULL, NULL, raw_line)"))
        .drop("record")
    )


def _get_string_field(field: str) -> Column:
    return _get_typed_field(field, "STRING", "= 'STRING'")


def _get_integer_field(field: str) -> Column:
    return _get_typed_field(field, "BIGINT", "= 'BIGINT'")


def _get_number_field(field: str) -> Column:
    return _get_typed_field(field, "DOUBLE", "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'")


def _get_typed_field(field: str, sql_type: str, type_predicate: str) -> Column:
    value = f"record.{field}"
    return F.expr(
        f"IF(schema_of_variant({value}) {type_predicate}, try_cast({value} AS {sql_type}), NULL)"
    )
