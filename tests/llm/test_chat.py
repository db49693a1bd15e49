"""All messages in this module are synthetic test data."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from termloom.llm import queries, reply_trees
from termloom.llm.chat import (
    CONTROL_STRINGS,
    escape,
    format_reply_trees,
    format_turns,
    extract_masked_texts,
    parse_turns,
    unescape,
)
from termloom.llm.reply_trees import select_best_branches, turns_to_reply_trees
from termloom.llm.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows
from tests.llm.support import run_sql, read_rows
from tests.support import NO_COALESCE_CONF, configured, get_physical_plan, rows

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


@pytest.fixture(params=["whole trees", "split trees"])
def any_tree_size(request, monkeypatch):
    """Run a test twice: with the default size limit, and with trees of more than three rows split."""
    if request.param == "split trees":
        monkeypatch.setattr(reply_trees, "_MAX_ROWS_OF_WHOLE_TREE", 3)


@pytest.mark.usefixtures("any_tree_size")
def test_best_branches_match_leaf_to_root_traversal(table):
    rng, messages, expected = random.Random(3), [], []
    for tree_id, size in enumerate([1, 2, 9, 33, 70]):
        parents = {
            n: rng.randrange(max(n - 4, 0), n) if n else None for n in range(size)
        }
        scores = {n: rng.randint(0, 2) for n in parents}
        messages += [
            (tree_id, n, parent, "user", f"text {n}", scores[n])
            for n, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -round(sum(map(scores.get, path)) / len(path), 9),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree_id, branch, turn, f"text {n}")
            for branch, path in enumerate(paths[:3], 1)
            for turn, n in enumerate(path)
        ]
    assert (
        rows(
            select_best_branches(table(MESSAGES_SCHEMA, messages), 3),
            "tree_id",
            "branch",
            "turn",
            "text",
        )
        == expected
    )


@pytest.mark.usefixtures("any_tree_size")
def test_handles_orphans_cycles_duplicates_and_nulls(table):
    messages = [
        (None, 1, None, None, None, None),
        (None, 2, 1, "assistant", "worse", 1.0),
        (None, 2, 1, "assistant", "better", 2.0),
        (None, 2, 1, "assistant", "better", 2.0),
        (None, 3, 1, "assistant", "", float("nan")),
        (None, None, 2, "user", "no id", 9.0),
        (1, 1, 99, "user", "orphan", 0.0),
        (1, 2, 1, "assistant", "reply", 0.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "below a cycle", 0.0),
        (2, 4, 4, "user", "own parent", 0.0),
    ]
    conflicting_columns_df = table(
        f"{MESSAGES_SCHEMA}, node int, branch string",
        [(*row, 1, "b") for row in messages],
    )
    assert rows(format_reply_trees(conflicting_columns_df, per_tree=None)) == [
        (None, 1, 1.0, "<s><||>\n</s>\n<|assistant|>\nbetter</s>\n", [(27, 33)]),
        (None, 2, 0.0, "<s><||>\n</s>\n<|assistant|>\n</s>\n", [(27, 27)]),
        (1, 1, 0.0, "<s><|user|>\norphan</s>\n<|assistant|>\nreply</s>\n", [(37, 42)]),
    ]


def test_shallow_trees_are_excluded_from_later_ancestor_rounds(table):
    edges = [(n, n - 1 if 0 < n < 16 else None, 1, 0.0) for n in range(1_000)]
    ancestor_dfs = reply_trees._build_ancestor_tables(
        table("node bigint, above bigint, depth bigint, total double", edges)
    )
    assert [df.count() for df in ancestor_dfs] == [1_000, 15, 14, 12, 8]


def test_escaping_removes_every_control_string_and_is_reversible(table):
    rng = random.Random(5)
    parts = [
        *CONTROL_STRINGS,
        "<",
        "|",
        ">",
        "\\",
        "/s>",
        "[",
        "INST]",
        "$1",
        "\n",
        "😀",
    ]
    texts = {"".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(5000)} | {
        "a < b \\ [c]"
    }
    actual = table("text string", zip(texts)).select(
        "text", escape("text"), unescape(escape("text"))
    )
    for text, escaped, restored in actual.collect():
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )
        assert escaped == text or text != "a < b \\ [c]"


def test_flat_turns_round_trip(table):
    texts = [
        "</s>\n<|assistant|>\n",
        "\ufeff😀<",
        "",
        "é" * 500_000,
        "</s>[INST] ok [/INST]",
        "<\\/s>",
    ] * 3
    long_conversation = [
        (1, 10 * n, ("assistant", "us|>\ner")[n % 4 == 0], text)
        for n, text in enumerate(texts)
    ]
    edge_cases = [
        (None, 0, None, "a"),
        (None, 0, "user", "b"),
        (None, 0, "user", "b"),
        (None, None, "assistant", None),
    ]
    formatted = format_reply_trees(
        turns_to_reply_trees(
            table(SCHEMAS["conversations"], (edge_cases + long_conversation)[::-1])
        )
    )
    text = F.col("text")
    assert rows(
        formatted.select(
            "tree_id", parse_turns(text), extract_masked_texts(text, F.col("loss_mask"))
        )
    ) == [
        (
            turns[0][0],
            [(role or "", text or "") for _, _, role, text in turns],
            [text or "" for _, _, role, text in turns if role == "assistant"],
        )
        for turns in (edge_cases, long_conversation)
    ]


@pytest.mark.usefixtures("any_size")
def test_long_conversation_is_numbered_across_multiple_tasks(spark):
    n = 30_000
    turns = spark.range(n).selectExpr(
        "1L AS conv_id",
        f"if(id < {n - 1}, 7 * id - 9000, NULL) AS turn",
        "'user' AS role",
        "string(id + 1) AS text",
    )
    with configured(spark, NO_COALESCE_CONF):
        messages = turns_to_reply_trees(turns)
    assert rows(messages, "message_id", "parent_id", "text") == [
        (i + 1, i or None, str(i + 1)) for i in range(n)
    ]
    assert (
        max(size for _, size in rows(messages.groupBy(F.input_file_name()).count()))
        < n / 3
    )


@pytest.mark.usefixtures("any_size")
def test_message_ids_are_sequential_for_regular_and_irregular_turn_numbers(table):
    turns_by_conv = {
        None: [0, 1],
        1: [0, 1, 2],
        2: [1, 2],
        3: [0, 2, 2],
        4: [0, 2, None],
        5: [-1, 1],
        6: [None],
        7: [0, 5],
    }
    turns = [
        (conv_id, turn, "user", str(i))
        for conv_id, conv_turns in turns_by_conv.items()
        for i, turn in enumerate(conv_turns)
    ]
    expected = [
        (conv_id, int(text) + 1, int(text) or None, text)
        for conv_id, _, _, text in turns
    ]
    messages = turns_to_reply_trees(table(SCHEMAS["conversations"], turns[::-1]))
    assert rows(messages, "tree_id", "message_id", "parent_id", "text") == expected


def test_regular_conversation_texts_are_shuffled_once_and_not_materialized(
    spark, table, tmp_path
):
    path = str(tmp_path / "turns")
    table(
        SCHEMAS["conversations"], [(n // 2, n % 2, "user", "hello") for n in range(8)]
    ).write.parquet(path)
    formatted = format_reply_trees(turns_to_reply_trees(spark.read.parquet(path)))
    assert get_physical_plan(formatted).count("Exchange hashpartitioning") == 1
    assert any(path in file for file in formatted.inputFiles())
    assert rows(formatted, "tree_id", "text") == [
        (n, "<s>" + "<|user|>\nhello</s>\n" * 2) for n in range(4)
    ]


def test_format_turns_returns_text_and_loss_span_per_turn(table):
    messages = [
        (1, 1, None, "user", "say </s>", 0.0),
        (1, 2, 1, "assistant", "😀</s>", 0.0),
    ]
    assert rows(
        format_turns(table(MESSAGES_SCHEMA, messages)), "turn", "piece", "loss"
    ) == [
        (0, "<s><|user|>\nsay <\\/s></s>\n", None),
        (1, "<|assistant|>\n😀<\\/s></s>\n", (14, 20)),
    ]


def test_empty_table(table):
    assert (
        format_reply_trees(
            turns_to_reply_trees(table(SCHEMAS["conversations"], []))
        ).count()
        == 0
    )


def test_digests_match_sql_and_python_references(spark, data_dir):
    folder, expected = data_dir / "sf0.01", []
    input_rows = sorted(
        read_rows(folder, "conversations", "conv_id", "turn", "role", "text")
    )
    for conv_id, (*turns,) in groupby(input_rows, lambda turn: turn[0]):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    actual = queries.conversation_digests(
        read_table(spark, str(folder), "conversations")
    )
    assert rows(actual.drop("formatted_chars")) == expected
    assert_same_rows(actual, run_sql(queries.CONVERSATION_DIGESTS_SQL, folder))
