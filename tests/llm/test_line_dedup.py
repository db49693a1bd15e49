import random
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termloom.llm import bitmaps, line_dedup, queries
from termloom.llm.line_dedup import (
    apply_bitmaps,
    drop_duplicate_lines,
    compute_line_bitmaps,
)
from tests.compare import assert_same_rows
from tests.llm.support import DOCUMENTS_SCHEMA, override_broadcast_limit, run_sql
from tests.support import get_physical_plan, rows

_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def brute_force_line_dedup(documents, min_documents, keep_first, min_chars=1):
    """Return each document's ID, deduplicated text and number of dropped lines."""
    split_docs = [
        (doc_id, (text or "").split("\n")) for doc_id, text in sorted(documents)
    ]
    occurrences_by_line = defaultdict(list)
    for doc_id, lines in split_docs:
        for position, line in enumerate(lines):
            occurrences_by_line[
                line.strip(" \t\n\v\f\r").translate(_ASCII_LOWERCASE_TABLE)
            ].append((doc_id, position))
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_line.items()
        if len(key) >= min_chars
        and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    deduplicated = [
        [line for position, line in enumerate(lines) if (i, position) not in dropped]
        for i, lines in split_docs
    ]
    return [
        (doc_id, "\n".join(retained), len(lines) - len(retained))
        for (doc_id, lines), retained in zip(split_docs, deduplicated)
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_query_matches_reference_sql(spark, folder):
    actual = queries.boilerplate_lines(spark, str(folder)).toArrow()
    assert_same_rows(actual, run_sql(queries.BOILERPLATE_LINES_SQL, folder))
    assert sum(actual["n_dropped"].to_pylist()) > 0


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "min_chars"),
    [(1, True, 1), (4, False, 3), (3, True, 0)],
)
def test_matches_brute_force_with_many_range_partitions(
    table, monkeypatch, min_documents, keep_first, min_chars
):
    monkeypatch.setattr(line_dedup, "_MIN_LINES_PER_TASK", 1)
    rng = random.Random(min_documents)
    templates = ["{}", " {}\r", "\t{}\x0b", "{}\xa0"]
    line_pool = ["hot"] * 150 + [
        "HOT",
        "",
        "éé",
        "ÉÉ",
        *(f"line {i}" for i in range(300)),
    ]
    documents = [
        (
            i,
            "\n".join(
                rng.choice(templates).format(rng.choice(line_pool))
                for _ in range(rng.randrange(12))
            ),
        )
        for i in range(200)
    ]
    actual = drop_duplicate_lines(
        table(DOCUMENTS_SCHEMA, documents), min_documents, keep_first, min_chars
    )
    assert rows(actual, "doc_id", "text", "n_dropped") == brute_force_line_dedup(
        documents, min_documents, keep_first, min_chars
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 2)), max_size=40
    ),
    st.sets(st.integers(0, 40)),
    st.integers(1, 4),
    st.booleans(),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=300)
def test_scan_is_independent_of_partition_and_batch_boundaries(
    occurrences, boundaries, min_documents, keep_first, batch_size
):
    def scan(partition, has_open_edges):
        records = [
            dict(high=line, low=0, doc_id=doc_id, doc_tag=doc_id, position=pos)
            for line, doc_id, pos in partition
        ]
        batches = (
            pa.Table.from_pylist(records).to_batches(batch_size) if records else []
        )
        results = line_dedup._scan_occurrences(
            min_documents, keep_first, has_open_edges, batches
        )
        return [
            ((r["high"], r["doc_id"], r["position"]), r["is_settled"])
            for b in results
            for r in b.to_pylist()
        ]

    occurrences = sorted(occurrences)
    first_pass = [
        row
        for start, end in pairwise(sorted({0, 40, *boundaries}))
        for row in scan(occurrences[start:end], True)
    ]
    second_pass = scan(
        sorted(occurrence for occurrence, is_resolved in first_pass if not is_resolved),
        False,
    )

    expected = set()
    for line in range(4):
        line_occurrences = sorted(
            {occurrence for occurrence in occurrences if occurrence[0] == line}
        )
        if len({doc_id for _, doc_id, _ in line_occurrences}) >= min_documents:
            expected.update(line_occurrences[keep_first:])
    assert {
        occurrence
        for occurrence, is_resolved in first_pass + second_pass
        if is_resolved
    } == expected


def test_line_in_every_document_leaves_few_rows_unresolved():
    hot_key_rows = pa.table(
        {
            "high": [1] * 50_000,
            "low": [1] * 50_000,
            "doc_tag": range(50_000),
            "position": [0] * 50_000,
        }
    )
    actual = pa.Table.from_batches(
        line_dedup._scan_occurrences(10, False, True, hot_key_rows.to_batches(999))
    )
    assert (
        actual.num_rows == 50_000
        and actual["is_settled"].to_pylist().count(False) == 10
    )


@given(st.lists(st.tuples(st.booleans(), st.integers(1, 20_000)), max_size=6))
@settings(deadline=None, max_examples=50)
def test_bitmaps_round_trip_in_a_few_bytes_per_run(runs):
    bits = [bit for bit, length in runs for _ in range(length)]
    bitmap = bitmaps.compress(len(bits), [i for i, bit in enumerate(bits) if not bit])
    positions = range(len(bits))
    assert [i for run in bitmaps.iter_set_bit_runs(bitmap) for i in positions[run]] == [
        i for i in positions if bits[i]
    ]
    assert len(bitmap) <= 1 + 3 * len(runs)


def test_handles_edge_case_rows(table, any_size):
    long_text = "\n".join(["a"] * 200_000 + ["x" * 2_000_000])
    documents = table(
        f"{DOCUMENTS_SCHEMA}, key int, keep int, n_dropped string, doc_tag int",
        [
            (*row, 1, 2, "old", 3)
            for row in [
                (None, "A\nb"),
                (1, None),
                (2, ""),
                (3, long_text),
                (4, "c\n\n"),
                (4, "c\n\n"),
            ]
        ],
    )
    actual = drop_duplicate_lines(documents, min_documents=2)
    assert actual.columns == [*documents.columns, "n_lines"]
    assert rows(
        actual.withColumn("text", F.length("text")),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
        "keep",
    ) == [
        (None, 3, 2, 0, 2),
        (1, 0, 1, 0, 2),
        (2, 0, 1, 0, 2),
        (3, 2_000_000, 200_001, 200_000, 2),
        (4, 3, 3, 0, 2),
        (4, 3, 3, 0, 2),
    ]
    assert drop_duplicate_lines(documents.limit(0)).count() == 0


def test_bitmaps_can_be_checkpointed_and_applied_without_shuffling_texts(table):
    documents = table(DOCUMENTS_SCHEMA, [(1, "a\nb\nc"), (2, "b\nd\nc\na")])
    line_bitmaps = compute_line_bitmaps(documents).checkpoint()
    assert rows(line_bitmaps, "doc_id", "n_lines", "n_dropped", "keep") == [
        (1, 3, 0, b"\3"),
        (2, 4, 3, b"\0\1\1\2"),
    ]
    deduplicated = apply_bitmaps(documents, line_bitmaps)
    assert rows(deduplicated, "doc_id", "text") == [(1, "a\nb\nc"), (2, "d")]
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated)


def test_unchanged_texts_bypass_join_when_bitmaps_exceed_broadcast_limit(spark, table):
    documents = [
        (n, f"own {n}" + ("" if n % 4 else "\nfooter")) for n in range(2000)
    ] + [(None, None)]
    with override_broadcast_limit(spark, 5_000):
        deduplicated = drop_duplicate_lines(
            table(DOCUMENTS_SCHEMA, documents), 10, keep_first=False
        )
        assert "_bits" in get_physical_plan(deduplicated)
        actual = rows(deduplicated, "doc_id", "text", "n_dropped")
    assert actual == [(None, "", 0)] + [
        (n, f"own {n}", int(n % 4 == 0)) for n in range(2000)
    ]
