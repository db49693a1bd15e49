"""Bloom filter joins that avoid shuffling unmatched texts when there are too many join keys to broadcast.

A Bloom filter uses one or two bytes per key, compared with about a hundred for a row, so it can be broadcast
for much larger key sets. Rows that it rejects have no match and skip the shuffle. The filter is a DataFrame
of bitmap blocks, built and probed in the JVM; all bits for a given key are in the same block.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.plans.storage import Measured, materialize
from termloom.settings import get_broadcast_limit

# The size of a bitmap built by bitmap_construct_agg, and of the row that holds it.
_BLOCK_BITS = 1 << 15
_BLOCK_ROW_BYTES = _BLOCK_BITS // 8 + 40
# Four probes at 16 bits per key give a false positive rate of 1 in 400. Below 2 bits per key, it exceeds a third.
_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 2
_MAX_PROBES = 4


class BloomFilter:
    """A blocked Bloom filter over the ``on`` columns of ``keys``, sized to fit the broadcast limit.

    ``keys`` should have few rows per key. Probed rows must have key columns with the same names and types.
    If there are too many keys for a filter of that size to be effective, none is built and every row passes.
    """

    def __init__(self, keys: Measured, on: Sequence[str]):
        self._on = list(on)
        self._types = keys.frame.select(*on).dtypes
        n_keys = max(keys.n_rows, 1)
        max_blocks = get_broadcast_limit(keys.frame.sparkSession) // _BLOCK_ROW_BYTES
        n_blocks = min(math.ceil(n_keys * _BITS_PER_KEY / _BLOCK_BITS), max_blocks)
        bits_per_key = n_blocks * _BLOCK_BITS / n_keys
        self.blocks: DataFrame | None = None
        if bits_per_key < _MIN_BITS_PER_KEY:
            return

        n_probes = min(round(bits_per_key * math.log(2)), _MAX_PROBES)
        key_hash = F.xxhash64(*on)
        block_id = F.pmod(key_hash, F.lit(n_blocks))
        # Repartition by block first so that each task does not build its own copy of every bitmap.
        partitioned = keys.frame.select(
            block_id.alias("_block"), key_hash.alias("code")
        ).repartition("_block")
        positions = partitioned.select(
            "_block",
            F.explode(F.array(*_get_bit_positions(F.col("code"), n_probes))).alias(
                "place"
            ),
        )
        self.blocks = materialize(
            positions.groupBy("_block").agg(
                F.bitmap_construct_agg("place").alias("_bits")
            )
        )
        self._is_held = reduce(
            and_,
            map(_is_bit_set, _get_bit_positions(key_hash, n_probes)),
            block_id == F.col("_block"),
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives. Rows with equal keys get the same result."""
        return df if self.blocks is None else self._probe(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rejects, the complement of :meth:`passing`."""
        return (
            df.where(F.lit(False))
            if self.blocks is None
            else self._probe(df, "left_anti")
        )

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        if (types := df.select(*self._on).dtypes) != self._types:
            raise TypeError(f"keys of {types} do not hash like those of {self._types}")
        return df.join(F.broadcast(self.blocks), self._is_held, how)


def join_sparse(df: DataFrame, lookup: Measured, key: str, how: str) -> DataFrame:
    """Join the wide rows of ``df`` to a selective ``lookup``, shuffling little more than the matching rows.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and the result equals that of a regular join.
    A small lookup is broadcast. Otherwise, ``df`` is scanned twice if the join type keeps unmatched rows.
    """
    if lookup.is_small:
        return df.join(lookup.broadcast_if_small(), key, how)
    bloom_filter = BloomFilter(lookup, [key])
    joined = bloom_filter.passing(df).join(lookup.frame.hint("merge"), key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(bloom_filter.failing(df), allowMissingColumns=True)


def _get_bit_positions(key_hash: Column, n_probes: int) -> list[Column]:
    """Return a key's bit positions within its block, using a second hash because the first selects the block."""
    bit_width = _BLOCK_BITS.bit_length() - 1
    return [
        F.shiftright(F.xxhash64(key_hash), probe * bit_width).bitwiseAND(
            _BLOCK_BITS - 1
        )
        for probe in range(n_probes)
    ]


def _is_bit_set(place: Column) -> Column:
    byte = F.substring(F.col("_bits"), F.shiftright(place, 3).cast("int") + 1, F.lit(1))
    return (
        F.bit_get(
            F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(7).cast("int")
        )
        == 1
    )
