"""Regex-based PII detectors and functions for locating their matches in text.

The patterns use limited backtracking and no recursion, so they run in linear time and constant stack space.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.columns import bind


@dataclass(frozen=True)
class Detector:
    """Detects one entity type as the leftmost, non-overlapping matches of ``pattern`` that pass ``check``.

    A match that fails validation is dropped without trying a shorter one. ``needs`` is a substring that
    every match must contain, used as a prefilter to skip the regex for most texts.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] = F.isnotnull
    needs: str = ""

    def matches(self, text: Column) -> Column:
        """Return all regex matches without applying ``check``."""
        candidates = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        return F.when(text.contains(self.needs), candidates).otherwise(F.array())


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def compute_luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), compute_luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(match), is_valid)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# A leftmost match can only begin at the start of a run of local-part characters or where the previous match ended.
EMAIL = Detector(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    needs="@",
)
IP = Detector("ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", _is_ip_address)
CARD = Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number)
PHONE = Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, needs="+")
PII_DETECTORS = (EMAIL, IP, CARD, PHONE)


def build_keyword_detector(kind: str, keywords: Iterable[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for the given names or phrases."""
    alternation = (
        "|".join(map(re.escape, sorted(filter(None, keywords), key=len, reverse=True)))
        or "(?!)"
    )
    return Detector(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


def has_mention(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return whether any detector finds a valid match in ``text``."""
    has_match = F.lit(False)
    for detector in detectors:
        has_match |= F.exists(detector.matches(text), detector.check)
    return has_match


def find_mentions(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Find all mentions in ``texts(text_key, text)``. ``text_key`` must be unique.

    Returns ``text_key``, ``kind``, ``kind_rank`` (the index in ``detectors``), ``value``, and ``start`` and
    ``end`` in code points. The end offset is the cumulative length of all gaps and matches up to and
    including the current match.
    """
    text = F.col("text")

    def extract_matches(rank: int, detector: Detector) -> Column:
        def build_match_struct(value: Column, gap: Column) -> Column:
            return F.struct(
                F.lit(detector.kind).alias("kind"),
                F.lit(rank).alias("kind_rank"),
                F.when(detector.check(value), value).alias("value"),
                (F.length(gap) + F.length(value)).alias("advance"),
            )

        return bind(
            detector.matches(text),
            lambda matches: F.when(
                F.size(matches) > 0,
                F.zip_with(
                    matches, F.split(text, detector.pattern), build_match_struct
                ),
            ).otherwise(F.array()),
        )

    all_matches = F.concat(
        *(extract_matches(rank, detector) for rank, detector in enumerate(detectors))
    )
    candidates = texts.select("text_key", F.posexplode(all_matches)).select(
        "text_key", "pos", "col.*"
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("text_key", "kind_rank").orderBy("pos")
    )
    mentions = candidates.withColumn("end", end_offset).where("value IS NOT NULL")
    return mentions.selectExpr(
        "text_key",
        "kind",
        "kind_rank",
        "value",
        "`end` - length(value) AS start",
        "`end`",
    )
