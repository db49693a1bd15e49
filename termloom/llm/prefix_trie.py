"""Prefix trie of conversations, with the prefix cache savings of each subtree.

Subtree sums use the Euler tour technique (Tarjan and Vishkin, 1985). Each node has an entry arc and an exit
arc, whose successors depend only on the node's parent, siblings and children. Ranking this linked list
flattens the tree so that each subtree is the contiguous range between its root's two arcs, and its total is
the difference of two prefix sums. Neither the depth of the trie nor a node's fan-out affects the number of
steps or the size of a task.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.list_ranking import BLOCK_SIZE, prefix_sums, rank_list
from termloom.llm.prefixes import EMPTY_PREFIX, hash_prefixes
from termloom.llm.rows import store
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import number_rows
from termloom.plans.storage import Measured, materialize_with_stats

_LOCALITY_BITS = 5
_CHUNK_BITS = 12
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which ``nodes`` has one row per distinct prefix and ``ends`` maps ``conv_id`` to its terminal ``node``.

    Each node has its id ``node``, ``parent``, ``depth``, ``conv_id`` (the smallest id among conversations with
    this prefix), ``parent_conv_id``, ``n_convs`` (the number of those conversations), ``n_children`` and
    ``n_tokens`` (of its last turn). Subtree totals include the node itself: ``n_leaves`` counts leaf nodes, and
    ``saved_tokens`` sums the tokens that need no recomputation, ``(n_convs - 1) * n_tokens`` per node. A node is
    a descendant of another if and only if its ``enter`` lies between the other's ``enter`` and ``exit``.
    """

    nodes: DataFrame
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Return each terminal ``node`` with ``ends_sha256``, a hash of the sorted, comma-joined ids ending there.

        The id list is built in small chunks across all tasks and hashed incrementally.
        """
        chunks = self.ends.groupBy(
            "node", F.shiftright("conv_id", _CHUNK_BITS).alias("piece")
        ).agg(
            F.array_join(
                F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
            ).alias("ids")
        )
        sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
        return sorted_chunks.mapInArrow(
            _hash_child_lists, "node binary, ends_sha256 string"
        )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    n_tokens: Column | None = None,
    block_size: int = BLOCK_SIZE,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in ``turns(conv_id, turn, role, text)``. Ids must be integers.

    A conversation is a sequence of (role, text) pairs ordered by ``turn``, nulls first. ``conv_ids`` can list
    additional conversations; those without turns end at the root. ``n_tokens`` is the length of a turn and
    defaults to its text's UTF-8 byte count. ``block_size`` is the number of arcs a task ranks at a time.

    Null roles and texts are treated as empty, texts are hashed without truncation, and rows with a null
    ``conv_id`` are ignored. Duplicate rows count as repeated turns. Ties on ``turn`` are broken by a digest of
    role and text, so the order is consistent across conversations. Other columns are ignored. With no
    conversations, the trie has no nodes, not even a root.
    """
    prefixes = store(
        hash_prefixes(turns, F.octet_length("text") if n_tokens is None else n_tokens)
    )
    path_nodes = prefixes.select("conv_id", "depth", "node")
    if conv_ids is not None:
        path_nodes = path_nodes.unionByName(
            _map_to_root(conv_ids.where(F.col("conv_id").isNotNull()))
        )
    terminal_nodes = store(
        path_nodes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    )

    nodes = prefixes.unionByName(
        _map_to_root(terminal_nodes), allowMissingColumns=True
    ).groupBy("node", "parent", "depth")
    nodes = nodes.agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.zeroifnull(F.max("n_tokens")).alias("n_tokens"),
    )
    linked = _link_euler_tour(store(nodes))
    nodes_with_totals = linked.frame.join(
        _compute_subtree_totals(linked, block_size), "number"
    )
    return PrefixTrie(
        nodes_with_totals.drop("number", "after_enter", "after_exit"), terminal_nodes
    )


def _map_to_root(conversations: DataFrame) -> DataFrame:
    depth = F.lit(0).cast("long").alias("depth")
    node = F.lit(EMPTY_PREFIX).alias("node")
    return conversations.select(F.col("conv_id").cast("long"), depth, node)


def _link_euler_tour(nodes: DataFrame) -> Measured:
    """Number the nodes and add the successors of their entry (``2 * number``) and exit (``2 * number + 1``) arcs.

    Siblings are numbered consecutively, so each node only needs the bounds of its child and sibling ranges.
    """
    numbered = number_rows(nodes, ["parent", "conv_id"]).withColumnRenamed(
        "rank", "number"
    )
    child_stats = numbered.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.min("number").alias("first_child")
    )
    nodes = store(numbered.join(child_stats, "node", "left").fillna({"n_children": 0}))

    parents = nodes.where("n_children > 0").selectExpr(
        "node AS parent",
        "conv_id AS parent_conv_id",
        "number AS parent_number",
        "first_child + n_children - 1 AS last_sibling",
        "n_children AS load",
    )
    linked = join_lookup(
        nodes, parents.drop("load"), "parent", "left", parents.select("parent", "load")
    )
    linked = linked.selectExpr(
        *(name for name in nodes.columns if name != "first_child"),
        "parent_conv_id",
        "coalesce(2 * first_child, 2 * number + 1) AS after_enter",
        "if(number < last_sibling, 2 * (number + 1), 2 * parent_number + 1) AS after_exit",
    )
    return materialize_with_stats(linked, store)


def _compute_subtree_totals(nodes: Measured, block_size: int) -> DataFrame:
    """Return each node's ``number``, its ``enter`` and ``exit`` positions in the tour, and its subtree totals."""
    arcs = nodes.frame.selectExpr(
        "number",
        # Co-locate nearby ids and depths: the tour traverses a conversation down and back up, then the next id.
        f"xxhash64(shiftright(conv_id, {_LOCALITY_BITS}), shiftright(depth, {_LOCALITY_BITS})) AS home",
        """stack(2, 2 * number, after_enter, bigint(n_children = 0), (n_convs - 1) * n_tokens,
                    2 * number + 1, after_exit, 0L, 0L) AS (id, next, is_leaf, saving)""",
    )
    n_arcs = 2 * nodes.n_rows
    tour = store(
        arcs.drop("home", "next").join(rank_list(arcs, n_arcs, block_size), "id")
    )
    tour_with_sums = prefix_sums(
        tour, n_arcs, n_leaves=F.col("is_leaf"), saved_tokens=F.col("saving")
    )
    sign = F.col("id") % 2 * 2 - 1
    return tour_with_sums.groupBy("number").agg(
        *(
            F.sum(sign * F.col(name)).alias(name)
            for name in ("n_leaves", "saved_tokens")
        ),
        F.min("position").alias("enter"),
        F.max("position").alias("exit"),
    )


def _hash_child_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    for digests in batched(
        ((node, hash_chunks(group)) for node, group in groupby(rows, itemgetter(0))),
        _DIGESTS_PER_BATCH,
    ):
        yield pa.record_batch(
            list(map(pa.array, zip(*digests))), ["node", "ends_sha256"]
        )
