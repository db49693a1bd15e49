"""Select conversations from reply trees.

A table of messages with ``tree_id``, ``message_id`` and ``parent_id`` contains one conversation per
root-to-leaf path. Ancestors are found by pointer jumping: each self-join doubles the distance to the known
ancestor, so a tree of depth ``d`` takes ``log2(d)`` iterations. The joins use only ids and scores. Full paths
are never stored in a row; the selected paths are expanded from their leaves using the stored ancestor tables.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from termloom.llm.columns import coalesce_empty
from termloom.llm.rows import store
from termloom.plans.frames import union_all
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_rows
from termloom.plans.storage import materialize_with_stats

_TURNS_PER_STRETCH = 4096
_MAX_ROWS_OF_WHOLE_TREE = 4096


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert flat ``turns(conv_id, turn, role, text)`` to trees in which each message replies to the previous one.

    Each row becomes a message, numbered from 1. Rows with the same turn are ordered by role and text, null
    turns sort last, and rows with a null ``conv_id`` form one conversation. Conversations whose turns are
    already sequential from 0 keep their texts unshuffled. The remaining conversations are sorted; if there
    are too many of them to broadcast their ids, all conversations are sorted.
    """
    rows = turns.select(
        F.struct("conv_id").alias("tree"),
        "turn",
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    is_sequential = (
        "count(DISTINCT turn) = count(*) AND min(turn) = 0 AND max(turn) = count(*) - 1"
    )
    sequence_checks = rows.groupBy("tree").agg(
        F.expr(f"{is_sequential} AND every(turn % 1 = 0) AS counts_up")
    )
    irregular_trees = materialize_with_stats(
        sequence_checks.where("NOT counts_up").select("tree")
    )
    if irregular_trees.is_small:
        sequential_rows, irregular_rows = (
            rows.join(irregular_trees.broadcast_if_small(), "tree", how)
            for how in ("left_anti", "left_semi")
        )
        numbered = sequential_rows.withColumn(
            "message_id", F.col("turn").cast("long") + 1
        )
        if irregular_trees.n_rows:
            numbered = numbered.unionByName(_assign_message_ids(irregular_rows))
    else:
        numbered = _assign_message_ids(rows)
    messages = numbered.withColumns(
        {"parent_id": F.nullifzero(F.col("message_id") - 1), "score": F.lit(0.0)}
    )
    return messages.selectExpr(
        "tree.conv_id AS tree_id", "message_id", "parent_id", "role", "text", "score"
    )


def select_best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the turns of each tree's top ``per_tree`` root-to-leaf paths, or of all paths if ``None``.

    ``messages`` has ``tree_id``, ``message_id`` (unique within its tree), ``parent_id``, ``role``,
    ``text`` and ``score``; other columns are ignored. Paths are ranked by mean message score. Ties go to
    the longer path and then to the lower leaf id.

    Returns ``tree_id``, ``branch`` (1 for the best), ``branch_score``, ``turn`` (0-based), ``message_id``,
    ``role`` and ``text``. A null role or text is treated as empty, a null score as 0, and a null ``tree_id``
    as a regular key. A message whose parent is null or missing is a root. Messages with a null id, and
    those that cannot reach a root because of a cycle, are dropped. Rows with the same id are deduplicated
    by keeping the highest score (then the highest parent, role and text). Empty input returns
    an empty result.
    """
    return union_all(select_branches_by_tree_size(messages, per_tree))


def select_branches_by_tree_size(
    messages: DataFrame, per_tree: int | None = 1
) -> list[DataFrame]:
    """Return the rows of :func:`select_best_branches`, split into normal-sized trees and oversized trees, if any.

    The first DataFrame is partitioned by ``tree_id``, so its turns can be aggregated without shuffling the
    texts again. Oversized trees are distributed across all tasks.
    """
    rows = messages.where(F.col("message_id").isNotNull()).select(
        _build_join_key("message_id").alias("node"),
        F.nanvl(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        F.col("parent_id").cast(messages.schema["message_id"].dataType),
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    edges = rows.groupBy("node").agg(
        F.max(F.struct("score", "parent_id")).alias("link")
    )
    ancestor_tables = _build_ancestor_tables(
        edges.select(
            "node",
            _build_join_key("link.parent_id", "node.tree_id").alias("above"),
            F.lit(1).cast("long").alias("depth"),
            F.col("link.score").alias("total"),
        )
    )
    scored_leaves = _find_leaves(ancestor_tables).selectExpr(
        "node.tree_id", "node", "depth", "round(total / depth, 9) AS branch_score"
    )
    top_leaves = top_rows(
        scored_leaves,
        [F.desc("branch_score"), F.desc("depth"), "node"],
        per_tree,
        by=["tree_id"],
    )
    steps = _expand_ancestor_paths(
        top_leaves.selectExpr(
            "node", "int(rank) AS branch", "branch_score", "depth - 1 AS turn"
        ),
        ancestor_tables,
    )

    tree_key = F.struct("node.tree_id").alias("tree")
    steps = steps.select(
        tree_key, "node", F.struct("branch", "branch_score", "turn").alias("step")
    )
    texts = rows.select(
        tree_key, "node", F.struct("score", "parent_id", "role", "text").alias("said")
    )
    oversized_trees = materialize_with_stats(
        texts.groupBy("tree")
        .count()
        .where(F.col("count") > _MAX_ROWS_OF_WHOLE_TREE)
        .select("tree")
    )
    if oversized_trees.n_rows:
        strategies = (
            (_attach_texts_by_tree, "left_anti"),
            (_attach_texts_by_message, "left_semi"),
        )
        parts = [
            attach_texts(
                *(
                    join_lookup(df, oversized_trees, "tree", how)
                    for df in (steps, texts)
                )
            )
            for attach_texts, how in strategies
        ]
    else:
        parts = [_attach_texts_by_tree(steps, texts)]
    return [
        part.select("tree_id", "step.*", "message_id", "said.role", "said.text")
        for part in parts
    ]


def _assign_message_ids(rows: DataFrame) -> DataFrame:
    """Add ``message_id``, sorting each bucket of turns separately to spread long conversations across tasks."""
    bucket = F.struct(
        "tree", F.floor(F.col("turn") / _TURNS_PER_STRETCH).alias("number")
    )
    bucketed = rows.withColumn("stretch", bucket)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stretch.tree").orderBy(F.asc_nulls_last("stretch.number"))
    )
    offsets = (
        bucketed.groupBy("stretch")
        .count()
        .select("stretch", (cumulative_count - F.col("count")).alias("n_before"))
    )
    nonzero_offsets = materialize_with_stats(
        offsets.where("n_before > 0")
    ).broadcast_if_small()

    row_number = F.row_number().over(
        Window.partitionBy("stretch").orderBy("turn", "role", "text")
    )
    numbered = bucketed.join(nonzero_offsets, "stretch", "left").withColumn(
        "message_id", F.zeroifnull("n_before") + row_number
    )
    return store(numbered.select(*rows.columns, "message_id"))


def _attach_texts_by_tree(steps: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach message content to each ``step``. Unlike a join, grouping can reuse partitioning by tree alone."""
    combined = (
        texts.unionByName(steps, allowMissingColumns=True)
        .select("node.*", "step", "said")
        .repartition("tree_id")
    )
    grouped = combined.groupBy("tree_id", "message_id").agg(
        F.max("said").alias("said"), F.collect_list("step").alias("steps")
    )
    return grouped.withColumn("step", F.explode("steps"))


def _attach_texts_by_message(steps: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach message content to each ``step`` with a join.

    A root can be on any number of paths, and Spark splits such skewed keys only against a materialized table.
    """
    unique_texts = store(texts.groupBy("node").agg(F.max("said").alias("said")))
    return steps.join(unique_texts, "node").select("node.*", "step", "said")


def _build_join_key(message_col: str, tree_col: str = "tree_id") -> Column:
    """Build a struct join key, which compares equal even when the tree id is null."""
    key = F.struct(
        F.col(tree_col).alias("tree_id"), F.col(message_col).alias("message_id")
    )
    return F.when(F.col(message_col).isNotNull(), key)


def _build_ancestor_tables(edges: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables: in table ``i``, ``above`` is the ancestor ``2 ** i`` steps up, or null past the root.

    ``depth`` and ``total`` are the message count and score sum on the path below that ancestor. Once a node
    passes its root, it is omitted from later tables. If an iteration resolves no new nodes, the remaining
    ones lead into cycles and the loop stops.
    """
    ancestor_tables = []
    ancestors = edges
    prev_n_unresolved = None
    while True:
        observation = Observation()
        ancestor_tables.append(
            store(ancestors.observe(observation, F.count("above").alias("n_climbing")))
        )
        if observation.get["n_climbing"] in (0, prev_n_unresolved):
            return ancestor_tables
        unresolved = ancestor_tables[-1].where("above IS NOT NULL")
        prev_n_unresolved = observation.get["n_climbing"]
        latest = union_all(
            [
                *(table.where("above IS NULL") for table in ancestor_tables[:-1]),
                ancestor_tables[-1],
            ]
        )
        ancestor_lookup = latest.select(
            F.col("node").alias("above"),
            F.struct("above", "depth", "total").alias("upper"),
        )
        ancestors = unresolved.join(ancestor_lookup, "above", "left").selectExpr(
            "node",
            "upper.above",
            "depth + coalesce(upper.depth, 0) AS depth",
            "total + coalesce(upper.total, 0) AS total",
        )


def _find_leaves(ancestor_tables: list[DataFrame]) -> DataFrame:
    """Find childless nodes that reach a root. Avoids an anti join, which Spark would repeat for each table."""
    rooted = (
        union_all(ancestor_tables)
        .where("above IS NULL")
        .selectExpr("node", "depth", "total", "false AS is_parent")
    )
    parents = ancestor_tables[0].selectExpr("above AS node", "true AS is_parent")
    grouped = rooted.unionByName(parents, allowMissingColumns=True).groupBy("node")
    return grouped.agg(
        *(F.max(name).alias(name) for name in ("depth", "total", "is_parent"))
    ).where("NOT is_parent")


def _expand_ancestor_paths(
    steps: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Expand leaf ``steps`` into full paths by adding all their ancestors, largest stride first."""
    for level, ancestors in reversed(list(enumerate(ancestor_tables[:-1]))):
        stride = 2**level
        endpoints = F.array(
            F.struct("node", "turn"),
            F.struct(
                F.col("above").alias("node"), (F.col("turn") - stride).alias("turn")
            ),
        )
        steps = steps.join(
            ancestors.where("above IS NOT NULL").select("node", "above"), "node", "left"
        ).select(
            "branch",
            "branch_score",
            F.inline(F.filter(endpoints, lambda endpoint: endpoint["turn"] >= 0)),
        )
    return store(steps)
