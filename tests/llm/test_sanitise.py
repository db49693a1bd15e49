"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from termloom.llm import queries
from termloom.llm.detectors import EMAIL, build_keyword_detector
from termloom.llm.sanitise import sanitise
from tests.llm.support import DOCUMENTS_SCHEMA, read_rows
from tests.support import rows


def passes_luhn(match: str) -> bool:
    digits = [int(c) for c in reversed(match) if c.isdigit()]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    ("card", r"[0-9]([ -]?[0-9])+", passes_luhn),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
    ),
]


def mentions(text: str) -> list[tuple[int, int, str]]:
    spans = [
        (*m.span(), kind)
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_personal_data_query_matches_python_reference(spark, data_dir, table, tmp_path):
    texts = dict(read_rows(data_dir / "sf0.1", "documents", "doc_id", "text"))
    texts |= {
        -n: f"The Zyxwort{n % 3} of Qwertle and the {'the ' * n}is z{n % 3}@mail.test"
        for n in range(1, 13)
    }
    table(DOCUMENTS_SCHEMA, texts.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs_by_word = defaultdict(set)
    docs_by_entity = defaultdict(set)
    spans = {}
    for doc_id, text in texts.items():
        spans[doc_id] = mentions(text) if re.search("[0-9@]", text) else []
        for word in set(re.findall(r"[^\W_]+", text.lower())):
            docs_by_word[word].add(doc_id)
        for start, end, kind in spans[doc_id]:
            docs_by_entity[kind, text[start:end].lower()].add(doc_id)
    risky_terms, n_docs = defaultdict(set), len(texts)
    for entity_docs in (docs for docs in docs_by_entity.values() if len(docs) >= 3):
        for word in {
            word
            for doc_id in entity_docs
            for word in re.findall(r"[^\W_]+", texts[doc_id].lower())
        }:
            shared_docs = entity_docs & docs_by_word[word]
            pmi = math.log(
                len(shared_docs) * n_docs / len(entity_docs) / len(docs_by_word[word])
            )
            if len(
                {texts[doc_id] for doc_id in shared_docs}
            ) >= 3 and pmi >= 0.95 * math.log(n_docs / len(entity_docs)):
                for doc_id in shared_docs:
                    risky_terms[doc_id].add(word)

    actual = queries.personal_data(spark, str(tmp_path)).collect()
    assert len(actual) == n_docs and len(risky_terms) == 12
    for row in actual:
        base_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans[row.doc_id]
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            base_spans.count(kind) for kind, _, _ in REFERENCE_PATTERNS
        )
        words = (
            re.finditer(r"[^\W_]+", texts[row.doc_id])
            if row.doc_id in risky_terms
            else ()
        )
        term_spans = [
            f"term:{word.start()}:{word.end()}"
            for word in words
            if word[0].lower() in risky_terms[row.doc_id]
        ]
        assert re.findall(r"term:\d+:\d+", row.spans) == term_spans


def test_detectors_match_reference_patterns_on_edge_case_text(table):
    rng = random.Random(11)
    parts = [
        "4111 1111-1111 1111",
        "a@b.c",
        "+1 (555) 010-0199",
        "1.2.3.4",
        "256",
        "0000",
        *"@+. -_😀",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)]
    result = sanitise(table(DOCUMENTS_SCHEMA, enumerate(texts)), min_texts=10**6)
    assert [
        [span[:3] for span in spans] for _, spans in rows(result, "doc_id", "spans")
    ] == list(map(mentions, texts))


@pytest.mark.usefixtures("any_size")
def test_identifying_terms_are_generalised_or_redacted(table):
    email_texts = [
        f"Note {n}: Zyxwort of Springvale, the harbour, z@mail.test" for n in "abc"
    ]
    duplicate_texts = ["Qwertle wrote from q@mail.test"] * 5
    person_texts = [f"{n} saw ada  or Ada Vexley, a kq fan" for n in "def"]
    clean_texts = [
        f"Note {n}: the spring harbour of a fan or ada saw" for n in range(30)
    ]
    documents = table(
        DOCUMENTS_SCHEMA,
        enumerate(email_texts + duplicate_texts + person_texts + clean_texts),
    )
    result = sanitise(
        documents, [EMAIL, build_keyword_detector("person", ["ada vexley", "No. 1"])]
    )
    assert [text for _, text in rows(result, "doc_id", "sanitised")] == (
        [f"Note {n}: [REDACTED] of Spr*, the harbour, [EMAIL]" for n in "abc"]
        + ["Qwertle wrote from [EMAIL]"] * 5
        + [f"{n} saw ada  or [PERSON], a [REDACTED] fan" for n in "def"]
        + clean_texts
    )


@pytest.mark.usefixtures("any_size")
def test_document_frequency_includes_documents_without_entities(table):
    email_texts = [f"{n} Zyxwort Qwertle z@mail.test" for n in "abc"]
    clean_texts = [f"{n} Qwertle" for n in range(20)]
    result = sanitise(table(DOCUMENTS_SCHEMA, enumerate(email_texts + clean_texts)))
    expected = [f"{n} [REDACTED] Qwertle [EMAIL]" for n in "abc"] + clean_texts
    assert [text for _, text in rows(result, "doc_id", "sanitised")] == expected


@pytest.mark.usefixtures("any_size")
def test_edge_case_rows_long_texts_and_column_name_collisions(table):
    cases = [
        (None, "😀 1.2.3.4@mail.test!", "😀 [EMAIL]!"),
        (1, None, ""),
        (2, "", ""),
        (3, "call +1 555 010 0199.", "call [PHONE]."),
        (3, "call +1 555 010 0199.", "call [PHONE]."),
        (
            4,
            "7" * 300_000 + " @ " + "a" * 300_000,
            "7" * 300_000 + " @ " + "a" * 300_000,
        ),
        (5, "é a@b.test" * 20_000, "é [EMAIL]" * 20_000),
        (6, "a@b" + ".c" * 50_000, "[EMAIL]"),
    ]
    documents = table(
        f"{DOCUMENTS_SCHEMA}, spans int, text_key string",
        [(*case[:2], 0, "own") for case in cases],
    )
    result = sanitise(documents)
    assert result.columns == [*documents.columns, "sanitised"]
    assert rows(result, "doc_id", "text", "sanitised", "text_key") == [
        (*case, "own") for case in cases
    ]


def test_empty_table(table):
    assert sanitise(table(DOCUMENTS_SCHEMA, [])).count() == 0
