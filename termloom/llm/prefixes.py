"""Hash every prefix of every conversation without shuffling text or loading a whole conversation into one task.

A prefix hash is a polynomial rolling hash over the SHA-256 digests of its turns, modulo a 127-bit prime.
The hashes of two adjacent segments can be combined, so a conversation can be split at any range partition
boundary of the sorted turns.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.columns import coalesce_empty
from termloom.llm.rows import store
from termloom.plans.parallel import estimate_task_count
from termloom.plans.storage import materialize, materialize_with_stats

_NAME_BYTES = 16
EMPTY_PREFIX = bytes(_NAME_BYTES)

_PRIME = 2**127 - 1
# The first 32 hexadecimal places of pi.
_BASE = 0x243F6A8885A308D313198A2E03707344
_MIN_TURNS_PER_TASK = 20_000


class _Prefix(NamedTuple):
    conv_id: int | None = None
    depth: int = 0
    name: int = 0

    def then(self, other: "_Prefix") -> "_Prefix":
        """Return this prefix extended by ``other``, or just ``other`` if it is from a different conversation."""
        if other.conv_id != self.conv_id:
            return other
        shifted = self.name * pow(_BASE, other.depth, _PRIME)
        return _Prefix(
            self.conv_id, self.depth + other.depth, (shifted + other.name) % _PRIME
        )


def hash_prefixes(turns: DataFrame, n_tokens: Column) -> DataFrame:
    """Compute the prefix hash for each row of ``turns(conv_id, turn, role, text)`` with a non-null ``conv_id``.

    Returns ``conv_id``, ``n_tokens``, ``depth`` (1-based), ``node`` (the hash of the prefix ending at this
    turn) and ``parent`` (the hash of the preceding prefix).
    """
    serialized_turn = F.concat_ws(
        ":",
        F.octet_length(coalesce_empty("role")),
        coalesce_empty("role"),
        coalesce_empty("text"),
    )
    turn_digests = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        F.substring(F.unhex(F.sha2(serialized_turn, 256)), 1, _NAME_BYTES).alias(
            "digest"
        ),
        F.zeroifnull(n_tokens).cast("long").alias("n_tokens"),
    )
    turn_digests = materialize_with_stats(turn_digests, store)
    sort_keys = ["conv_id", "turn", "digest"]
    n_partitions = estimate_task_count(
        turns.sparkSession, turn_digests.n_rows, _MIN_TURNS_PER_TASK
    )
    partitioned = turn_digests.frame.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    partitioned = materialize(
        partitioned.drop("turn").withColumn("range", F.spark_partition_id())
    )

    # Collect one row per partition to compute the prefix state carried into the next partition.
    tails = partitioned.mapInArrow(
        _hash_trailing_turns, "range int, conv_id bigint, depth bigint, node binary"
    ).collect()
    carried, running_prefix = {}, _Prefix()
    for tail in sorted(tails):
        carried[tail.range] = running_prefix
        running_prefix = running_prefix.then(
            _Prefix(tail.conv_id, tail.depth, int.from_bytes(tail.node))
        )
    schema = "conv_id bigint, n_tokens bigint, range int, depth bigint, node binary, parent binary"
    return partitioned.mapInArrow(partial(_hash_range_prefixes, carried), schema).drop(
        "range"
    )


def _hash_range_prefixes(
    carried: Mapping[int, _Prefix], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the prefixes in one range partition, resuming from its ``carried`` state."""
    running_prefix = None
    for batch in batches:
        current_conv_id, depth, prefix_hash = running_prefix or carried.get(
            batch["range"][0].as_py(), _Prefix()
        )
        depths, nodes, parents = [], [], []
        for conv_id, digest in zip(
            batch["conv_id"].to_pylist(), batch["digest"].to_pylist()
        ):
            if conv_id != current_conv_id:
                current_conv_id = conv_id
                depth = 0
                prefix_hash = 0
            parents.append(prefix_hash.to_bytes(_NAME_BYTES))
            depth = depth + 1
            prefix_hash = (prefix_hash * _BASE + int.from_bytes(digest)) % _PRIME
            depths.append(depth)
            nodes.append(prefix_hash.to_bytes(_NAME_BYTES))
        running_prefix = _Prefix(current_conv_id, depth, prefix_hash)
        passthrough = batch.drop_columns("digest")
        yield pa.record_batch(
            [*passthrough.columns, depths, nodes, parents],
            [*passthrough.schema.names, "depth", "node", "parent"],
        )


def _hash_trailing_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the last conversation in a partition, ignoring any of its turns in other partitions."""
    last_row = None
    for hashed_batch in _hash_range_prefixes({}, batches):
        last_row = hashed_batch.slice(len(hashed_batch) - 1)
    if last_row is not None:
        yield last_row.select(["range", "conv_id", "depth", "node"])
