"""Format conversations as training text with a loss mask, and parse them back.

A conversation is ``<s>`` followed by ``<|role|>\\ntext</s>\\n`` for each turn. A control string inside a
role or text is escaped with a backslash after its first character, so ``</s>`` becomes ``<\\/s>``. Already
escaped control strings get an extra backslash, which makes escaping reversible. Other text is unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.columns import bind, with_slicer
from termloom.llm.reply_trees import select_best_branches, select_branches_by_tree_size
from termloom.plans.frames import union_all

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# This template's delimiters, plus the instruction markers that many tokenizers also treat as special tokens.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")


def format_turns(
    messages: DataFrame,
    per_tree: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top ``per_tree`` branches of each reply tree, with one row per turn.

    See :func:`~termloom.llm.reply_trees.select_best_branches` for the ``messages`` schema, the ranking, and
    the handling of nulls, ties, duplicate rows and empty input.

    Returns ``tree_id``, ``branch``, ``branch_score``, ``turn``, ``piece`` and ``loss``. Concatenating a
    branch's ``piece`` values in turn order gives its conversation. For roles in ``loss_roles``, ``loss`` holds
    the ``start`` and ``end`` offsets of the message text within ``piece``, even if the text is empty;
    otherwise it is null. Very large trees are distributed across all tasks, so tree size and path length
    are not limited.
    """
    return _pieces(select_best_branches(messages, per_tree), loss_roles)


def format_reply_trees(
    messages: DataFrame,
    per_tree: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format turns as in :func:`format_turns` and concatenate them into one conversation per branch.

    Returns ``tree_id``, ``branch``, ``branch_score``, ``text`` and ``loss_mask``, which holds the ``start`` and
    ``end`` code point offsets of each message whose role is in ``loss_roles``. Each conversation is a single
    value, so use :func:`format_turns` for paths that are too long to fit in one task.
    """
    return union_all(
        _concatenate_turns(_pieces(branches, loss_roles))
        for branches in select_branches_by_tree_size(messages, per_tree)
    )


def escape(text: Column | str) -> Column:
    """Escape all control strings in ``text``."""
    first_characters = re.escape(
        "".join(sorted({control[0] for control in CONTROL_STRINGS}))
    )
    return F.regexp_replace(
        text, f"[{first_characters}]{_build_escape_pattern()}", r"$0\\"
    )


def unescape(text: Column | str) -> Column:
    """Reverse the escaping applied by :func:`escape`."""
    return F.regexp_replace(text, r"\\" + _build_escape_pattern(r"\\"), "")


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs, one per turn."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = F.split(
            F.substr(raw_turn, F.lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2
        )
        return bind(
            parts,
            lambda pair: F.struct(
                unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
            ),
        )

    raw_turns = F.split(F.substr(text, F.lit(len(BEGIN) + 1)), re.escape(TURN_END))
    return F.transform(F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn)


def extract_masked_texts(text: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in ``loss_mask``, in order."""
    return with_slicer(
        text,
        lambda slicer: F.transform(
            loss_mask, lambda span: unescape(slicer(span["start"], span["end"]))
        ),
    )


def _pieces(branches: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    prefix = F.when(F.col("turn") == 0, BEGIN + ROLE_OPEN).otherwise(ROLE_OPEN)
    header = F.concat(prefix, escape("role"), F.lit(ROLE_CLOSE))
    turns = branches.withColumns({"head": header, "said": escape("text")})
    loss_span = F.struct(
        F.length("head").alias("start"),
        (F.length("head") + F.length("said")).alias("end"),
    )
    return turns.select(
        "tree_id",
        "branch",
        "branch_score",
        "turn",
        F.concat("head", "said", F.lit(TURN_END)).alias("piece"),
        F.when(F.col("role").isin(*loss_roles), loss_span).alias("loss"),
    )


def _concatenate_turns(formatted_turns: DataFrame) -> DataFrame:
    cumulative_length = F.sum(F.length("piece")).over(
        Window.partitionBy("tree_id", "branch").orderBy("turn")
    )
    turns = formatted_turns.withColumn("offset", cumulative_length - F.length("piece"))
    loss_span = F.struct(
        *(
            (F.col("offset") + F.col("loss")[bound]).alias(bound)
            for bound in ("start", "end")
        )
    )
    return turns.groupBy("tree_id", "branch").agg(
        F.max("branch_score").alias("branch_score"),
        F.array_join(
            F.array_sort(F.collect_list(F.struct("turn", "piece")))["piece"], ""
        ).alias("text"),
        F.array_sort(
            F.collect_list(F.when(F.col("loss").isNotNull(), loss_span))
        ).alias("loss_mask"),
    )


def _build_escape_pattern(lookbehind_suffix: str = "") -> str:
    """Build a zero-width regex that matches after a control string's first character and ``lookbehind_suffix``.

    The rest of the control string must follow, optionally preceded by backslashes.
    """
    lookarounds = (
        rf"(?<={re.escape(first)}{lookbehind_suffix})(?=\\*+{re.escape(''.join(rest))})"
        for first, *rest in CONTROL_STRINGS
    )
    return f"(?:{'|'.join(lookarounds)})"
