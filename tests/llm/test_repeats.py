import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termloom.llm import queries, repeats
from termloom.llm.fragments import FragmentSplitter
from termloom.llm.repeats import remove_repeats, find_maximal_repeats
from termloom.llm.suffix_array import maximal_repeats
from tests.llm.support import DOCUMENTS_SCHEMA, edited, prose, read_rows, words
from tests.support import rows

SHORT_STRINGS = st.text("ab\0", min_size=3, max_size=9).map(str.encode)


def brute_force_repeats(
    documents: list[tuple[int, str]], window_size: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(documents):
        data = text.encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                repeat_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", repeat_mask)],
                kept_bytes,
            )
        )
    return results


@given(st.lists(st.tuples(SHORT_STRINGS, st.booleans()), min_size=1, max_size=6))
def test_suffix_array_repeats_and_occurrences_match_brute_force(entries):
    occurrences = defaultdict(list)
    for string_id, (string, is_duplicated) in enumerate(entries):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                for _ in range(1 + is_duplicated):
                    context = string[start - 1] if start else object(), string[
                        end : end + 1
                    ] or object()
                    occurrences[string[start:end]].append(
                        ((string_id, start), *context)
                    )
    expected = [
        (len(repeat), sorted(set(positions)))
        for repeat, matches in occurrences.items()
        for positions, left_contexts, right_contexts in [zip(*matches)]
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1
    ]
    strings, is_duplicated = zip(*entries)
    result = maximal_repeats(strings, np.array(is_duplicated), 3)
    positions = list(zip(result.string.tolist(), result.offset.tolist()))
    groups = [sorted(positions[start:end]) for start, end in pairwise(result.bounds)]
    assert sorted(zip(result.lengths.tolist(), groups)) == sorted(expected)


@given(
    st.lists(st.text("ab", max_size=60).map(str.encode), max_size=5), st.integers(1, 8)
)
def test_each_window_is_in_one_fragment_with_content_defined_anchor(
    strings, anchor_bytes
):
    fragments = FragmentSplitter(8, anchor_bytes)(pa.array(strings, pa.binary()))
    positions, anchors = [], {}
    for string_id, offset, length, anchor, _, is_periodic in zip(*fragments.values()):
        starts = range(offset, offset + length - 7)
        windows = [strings[string_id][start : start + 8] for start in starts]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert is_periodic or len(set(windows)) == len(windows)
        positions += [(string_id, start) for start in starts]
    assert positions == [
        (i, start)
        for i, string in enumerate(strings)
        for start in range(len(string) - 7)
    ]


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    folder = data_dir / "sf0.01"
    assert rows(queries.repeated_passages(spark, str(folder))) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(runs),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, runs, kept_bytes in brute_force_repeats(
            read_rows(folder, "documents", "doc_id", "text"), 100
        )
    ]


@pytest.mark.usefixtures("nothing_fits")
def test_resplitting_hot_anchors_does_not_change_result(table):
    rng = random.Random(6)
    line = prose(rng, 4)
    passage = prose(rng, 15)
    original = words(rng, 30)
    infixes = [rng.choice([line, passage, "ab" * n, "é" * n]) for n in range(150)]
    texts = [prose(rng, 3) + infix + prose(rng, 3) for infix in infixes]
    texts += [" ".join(edited(rng, original, 1)) for _ in range(100)]
    documents = list(zip(rng.sample(range(-100, 900), len(texts)), texts))
    result = remove_repeats(
        table(DOCUMENTS_SCHEMA, documents), min_length=30, group_size=3
    )
    assert rows(result.drop("kept_text")) == brute_force_repeats(documents, 30)


@pytest.mark.parametrize("pilot_share", [0.0, 1.0])
def test_pilot_sample_fraction_does_not_change_result(table, monkeypatch, pilot_share):
    monkeypatch.setattr(repeats, "_PILOT_SHARE", pilot_share)
    rng = random.Random(12)
    passages = [prose(rng, 12) for _ in range(20)]
    documents = [(n, prose(rng, 8) + rng.choice(passages)) for n in range(40)]
    result = remove_repeats(table(DOCUMENTS_SCHEMA, documents), min_length=30)
    assert rows(result.drop("kept_text")) == brute_force_repeats(documents, 30)


def test_salting_spreads_frequent_passage_across_tasks(spark):
    text_expr = "sha2(string(if(id % 3 = 0, 0, id)), 512)"
    texts = spark.range(0, 6_000, numPartitions=20).selectExpr(
        "id AS doc", "0L AS tag", f"binary({text_expr}) AS bytes"
    )
    group_counts = (
        repeats._salt_hot_fragments(texts, 100, 32).groupBy("anchor", "lane").count()
    )
    assert rows(group_counts.selectExpr("max(count)")) == [(100,)]


def test_groups_list_maximal_repeats_with_all_occurrences(table):
    rng = random.Random(8)
    frequent, rare = ("".join(rng.choices("abcdefgh", k=n)) for n in (700, 100))
    documents = [
        (1, f"1{frequent}1"),
        (2, f"22{frequent}2{rare}2"),
        (3, f"{frequent}3{frequent}"),
        (None, rare),
        (4, rare[1:]),
    ]
    groups = find_maximal_repeats(table(DOCUMENTS_SCHEMA, documents))
    assert groups.select("repeat_id").distinct().count() == 2
    assert rows(groups, "length", "n_occurrences", "doc_id", "start") == [
        (100, 2, None, 0),
        (100, 2, 2, 703),
        (700, 4, 1, 1),
        (700, 4, 2, 2),
        (700, 4, 3, 0),
        (700, 4, 3, 701),
    ]


def test_repeat_overlapping_more_frequent_passage_is_not_split(table):
    rng = random.Random(10)
    head, frequent, tail, short_prefix = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (300, 2500, 300, 10)
    )
    texts = [f"1{head}{frequent}{tail}1", f"{head}{frequent}{tail}", f"3{frequent}3"]
    texts += [f"4{short_prefix}-{frequent}é", f"55{short_prefix}-{frequent}ü"]
    documents = [*enumerate(texts, 1), (1, texts[0]), (6, None)]
    assert rows(
        find_maximal_repeats(table(DOCUMENTS_SCHEMA, documents)),
        "length",
        "n_occurrences",
        "doc_id",
        "start",
    ) == [
        *(
            (2500, 5, doc_id, start)
            for doc_id, start in enumerate([301, 300, 1, 12, 13], 1)
        ),
        (2512, 2, 4, 1),
        (2512, 2, 5, 2),
        (3100, 2, 1, 1),
        (3100, 2, 2, 0),
    ]


def brute_force_maximal_repeats(
    texts: dict[int, bytes], min_length: int
) -> list[tuple[int, list]]:
    """Find the length and positions of every maximal repeat by extending each repeated window byte by byte."""
    windows, results = defaultdict(list), []
    for doc_id, text in sorted(texts.items()):
        for start in range(len(text) - min_length + 1):
            windows[text[start : start + min_length]].append((doc_id, start))
    pending = [(min_length, positions) for positions in windows.values()]
    for length, positions in pending:
        if (
            len(
                {
                    texts[doc_id][start - 1] if start else object()
                    for doc_id, start in positions
                }
            )
            > 1
        ):
            extensions = defaultdict(list)
            for doc_id, start in positions:
                extensions[
                    texts[doc_id][start + length : start + length + 1] or object()
                ].append((doc_id, start))
            results += [(length, positions)] * (len(extensions) > 1)
            pending += [(length + 1, group) for group in extensions.values()]
    return sorted(results)


def normalize_repeat_groups(groups) -> list[tuple[int, list]]:
    positions_by_repeat = defaultdict(list)
    for *repeat, doc_id, start in rows(groups):
        positions_by_repeat[tuple(repeat)].append((doc_id, start))
    assert all(
        n_occurrences == len(positions)
        for (_, _, n_occurrences), positions in positions_by_repeat.items()
    )
    return sorted(
        (length, positions) for (_, length, _), positions in positions_by_repeat.items()
    )


def test_maximal_repeat_groups_query_matches_brute_force(spark, data_dir):
    folder = data_dir / "sf0.001"
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_rows(folder, "documents", "doc_id", "text")
    }
    assert normalize_repeat_groups(
        queries.maximal_repeat_groups(spark, str(folder))
    ) == brute_force_maximal_repeats(texts, 100)


def test_edge_case_rows_long_texts_and_column_name_collisions(table):
    rng = random.Random(9)
    passage = prose(rng, 40)
    long_text = prose(rng, 60_000)
    base_rows = [
        (2, ""),
        (3, passage + "é"),
        (4, passage + "ü"),
        (5, long_text),
        (6, long_text[50_000:] + "z" * 200_000),
    ]
    input_rows = [*base_rows, base_rows[1], (1, None), (None, passage)]
    result = remove_repeats(
        table(
            f"{DOCUMENTS_SCHEMA}, bytes int, start int",
            [(*row, 0, 0) for row in input_rows],
        )
    )
    expected, size = brute_force_repeats(base_rows, 100), len(passage.encode())
    expected = [
        (None, size, [(0, size)], b""),
        (1, 0, [], b""),
        *sorted([*expected, expected[1]]),
    ]
    assert rows(result) == [(*row, row[3].decode(errors="replace")) for row in expected]


def test_empty_table(table):
    assert remove_repeats(table(DOCUMENTS_SCHEMA, [])).count() == 0
    assert find_maximal_repeats(table(DOCUMENTS_SCHEMA, [])).count() == 0
