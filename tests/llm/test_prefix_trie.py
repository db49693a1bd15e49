import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from termloom.llm import list_ranking, prefixes
from termloom.llm.list_ranking import rank_list
from termloom.llm.prefix_trie import build_trie
from termloom.llm.queries import prefix_savings
from termloom.llm.tables import SCHEMAS
from tests.support import rows

CONVERSATIONS_SCHEMA = SCHEMAS["conversations"]


def brute_force_prefix_savings(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Compute the expected ``prefix_savings`` rows from every prefix of each conversation's (role, text) turns."""
    prefix_conv_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            prefix_conv_ids[tuple(turns[:depth])].append(conv_id)
    n_children = {
        node: sum(other[:-1] == node for other in prefix_conv_ids if other)
        for node in prefix_conv_ids
    }

    def build_node_row(node: tuple) -> tuple:
        subtree = [other for other in prefix_conv_ids if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in prefix_conv_ids[node]
            if len(conversations[conv_id]) == len(node)
        )
        return (
            prefix_conv_ids[node][0],
            len(node),
            prefix_conv_ids[node[:-1]][0] if node else None,
            len(prefix_conv_ids[node]),
            n_children[node],
            sum(not n_children[other] for other in subtree),
            sum(
                (len(prefix_conv_ids[other]) - 1) * len(other[-1][1].encode())
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(map(build_node_row, prefix_conv_ids))


@pytest.fixture
def many_ranges(monkeypatch):
    monkeypatch.setattr(prefixes, "_MIN_TURNS_PER_TASK", 10)
    monkeypatch.setattr(list_ranking, "_MIN_ROWS_PER_TASK", 10)


def test_random_conversations_match_brute_force(table, many_ranges):
    # Draw synthetic turns from a small pool so that many conversations share a prefix and some are identical.
    rng = random.Random(3)
    turn_pool = [("user", "hi"), ("user", "é"), ("assistant", "hi"), ("us", "erhi")]
    ids = rng.sample(range(-(10**12), 10**12), 150) + list(range(150))
    conversations = {
        conv_id: rng.choices(turn_pool, [9, 2, 2, 1], k=rng.randrange(8))
        for conv_id in ids
    }
    turns = [
        (c, 10 * i - c % 7, *turn)
        for c, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    rng.shuffle(turns)
    result = prefix_savings(
        table(CONVERSATIONS_SCHEMA, turns), table("conv_id bigint", zip(ids))
    )
    assert rows(result) == brute_force_prefix_savings(conversations)


def test_trie_with_deep_branch_and_high_fan_out(spark, many_ranges, nothing_fits):
    deep = spark.range(4000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'u' AS role", "string(id div 2) AS text"
    )
    wide = spark.range(2, 2002).selectExpr("id", "0", "'u'", "concat('own ', id)")
    nodes = build_trie(deep.union(wide), n_tokens=F.lit(3)).nodes
    actual = rows(
        nodes.where("conv_id = 0"),
        "depth",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "enter",
    )
    assert actual[0] == (0, 2002, 2001, 2001, 6000, 0)
    assert actual[1:] == [
        (d, 2, int(d < 2000), 1, 3 * (2001 - d), d) for d in range(1, 2001)
    ]
    assert sorted(arc for arcs in rows(nodes, "enter", "exit") for arc in arcs) == list(
        range(2 * 4001)
    )


def test_ranks_list_without_locality_across_multiple_levels(table):
    order = random.Random(1).sample(range(10**9), 600)
    items = table(
        "id bigint, next bigint, home bigint", zip(order, [*order[1:], None], order)
    )
    assert rows(rank_list(items, len(order), block_size=100), "position", "id") == list(
        enumerate(order)
    )


def test_edge_case_rows(table):
    long_text = "x" * 2_000_000
    turns = [
        (1, None, None, None),
        (1, 0, "u", long_text),
        (2, 5, "", ""),
        (2, 7, "u", long_text),
        (2, 7, "u", long_text),
    ]
    turns += [(None, 0, "u", "nobody's")]
    df = table(
        f"{CONVERSATIONS_SCHEMA}, depth int, node int, digest int, n_tokens int",
        [(*turn, 0, 0, 0, 0) for turn in turns],
    )
    conversations = {
        1: [("", ""), ("u", long_text)],
        2: [("", ""), ("u", long_text), ("u", long_text)],
        9: [],
    }
    assert rows(
        prefix_savings(df, table("conv_id int", [[9], [9], [1], [None]]))
    ) == brute_force_prefix_savings(conversations)
    assert rows(prefix_savings(df.limit(0))) == []


def test_tied_turn_numbers_are_ordered_consistently_across_conversations(table):
    turns = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 4, "u", "b"), (2, 4, "u", "a")]
    assert rows(
        build_trie(table(CONVERSATIONS_SCHEMA, turns)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]
