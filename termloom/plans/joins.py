"""Joins for heavily skewed keys, such as words in text or products in reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.common import total
from termloom.plans.parallel import get_shuffle_parallelism, estimate_task_count
from termloom.plans.storage import Measured, materialize_with_stats
from termloom.settings import get_broadcast_limit

_MAX_HOT_KEYS = 1_000_000
_RESCAN_THRESHOLD = 0.25
_SLICES_PER_TASK = 4
_MIN_MATCHES_PER_TASK = 50_000


def join_lookup(
    facts: DataFrame,
    lookup: Measured | DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    load: DataFrame | None = None,
    known: "dict[int, BusyKeys] | None" = None,
) -> DataFrame:
    """Join ``facts``, which may be heavily skewed on the join key, to ``lookup``.

    The strategy depends on measured sizes:

    1. A small lookup is broadcast.
    2. Otherwise, if a small subset of it matches many fact rows, that subset is broadcast and only
       the remaining fact rows are shuffled.
    3. Otherwise both sides are shuffled, with each hot key salted across as many tasks as it needs.
       Duplicate fact rows get the same salt, so callers with many duplicates should pre-aggregate them.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A large lookup requires the fact
    row count per key. If already available, pass it as ``load``: the join key and a ``load`` column.
    ``known`` caches hot keys. Pass the same dict when joining the same facts repeatedly, so that
    hot keys are detected only once for lookups of similar size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup = lookup if isinstance(lookup, Measured) else materialize_with_stats(lookup)
    if not lookup.is_small and how in ("left_semi", "left_anti"):
        lookup = materialize_with_stats(lookup.frame.select(*join_keys).distinct())
    if lookup.is_small:
        return facts.join(F.broadcast(lookup.frame), join_keys, how)

    spark = facts.sparkSession
    load = _count_by_key(facts, join_keys, "load") if load is None else load
    known = {} if known is None else known
    size_class = lookup.n_bytes.bit_length()
    if size_class not in known:
        broadcast_fraction = get_broadcast_limit(spark) / 2**size_class
        known[size_class] = HotKeys(
            facts,
            join_keys,
            load.selectExpr("*", "load AS n_facts"),
            get_shuffle_parallelism(spark),
            broadcast_fraction,
        )
    hot_keys = known[size_class]
    if hot_keys.share_of_load > _RESCAN_THRESHOLD:
        hot_lookup = materialize_with_stats(hot_keys.select(lookup.frame))
        if hot_lookup.is_small:
            broadcast_joined = hot_keys.select(facts).join(
                F.broadcast(hot_lookup.frame), join_keys, how
            )
            return broadcast_joined.unionByName(
                hot_keys.exclude(facts).join(lookup.frame, join_keys, how)
            )
    return hot_keys.salted_join(facts, lookup.frame, how)


def join_with_fanout(
    facts: DataFrame, lookup: Measured, on: str, n_matches: float
) -> DataFrame:
    """Perform a high-fanout inner join, choosing the partition count from the output size.

    ``n_matches`` is the estimated number of output rows.
    """
    n_partitions = estimate_task_count(
        facts.sparkSession, n_matches, _MIN_MATCHES_PER_TASK
    )
    if lookup.is_small:
        return facts.repartition(n_partitions, _deterministic_row_hash(facts)).join(
            F.broadcast(lookup.frame), on
        )
    key_counts = _count_by_key(facts, [on], "n_facts").join(
        _count_by_key(lookup.frame, [on], "n_partners"), on
    )
    load = key_counts.selectExpr("*", "double(n_facts) * n_partners AS load")
    return HotKeys(facts, [on], load, n_partitions).salted_join(
        facts, lookup.frame, "inner"
    )


def _count_by_key(frame: DataFrame, keys: list[str], count_column: str) -> DataFrame:
    return frame.groupBy(*keys).agg(F.count("*").alias(count_column))


def _deterministic_row_hash(frame: DataFrame) -> Column:
    """Return a row hash that keeps partition assignment stable across task retries.

    Random numbers cannot be used, nor can floating-point columns, whose low bits may vary between runs.
    """
    non_float_columns = (
        name
        for name, dtype in frame.dtypes
        if "double" not in dtype and "float" not in dtype
    )
    return F.xxhash64(F.lit(0), *non_float_columns)


class HotKeys:
    """Join keys that each account for more than 1/n of the load, so there are at most n of them.

    Keys are stored as hashes, so the table has fixed-width rows and can always be broadcast. n is
    large enough to detect any key that would overload one of ``width`` tasks, or ``key_fraction``
    of all keys if that is larger. A key's salt count is proportional to its load and capped at its
    fact row count, so replicating lookup rows cannot cost more than the join output.
    """

    def __init__(
        self,
        facts: DataFrame,
        join_keys: list[str],
        load: DataFrame,
        width: int,
        key_fraction: float = 0,
    ):
        self._keys = join_keys
        self._width = width
        key_hash = F.xxhash64(
            *(F.col(k).cast(facts.schema[k].dataType) for k in join_keys)
        )
        self._is_busy = key_hash == F.col("_route")

        key_loads = materialize_with_stats(
            load.select(key_hash.alias("_route"), "load", "n_facts"), load=total("load")
        )
        n_slices = _SLICES_PER_TASK * width
        max_hot_keys = min(
            max(key_fraction * key_loads.n_rows, n_slices), _MAX_HOT_KEYS
        )
        load_fraction = F.col("load") / max(key_loads.totals["load"], 1)
        n_salts = F.least(F.ceil(F.sum(load_fraction) * n_slices), F.sum("n_facts"))
        hot_key_groups = key_loads.frame.where(
            load_fraction > 1 / max_hot_keys
        ).groupBy("_route")
        hot_keys = materialize_with_stats(
            hot_key_groups.agg(
                F.sum(load_fraction).alias("share"), n_salts.alias("_salts")
            ),
            share=total("share"),
        )
        self.share_of_load = hot_keys.totals["share"]
        self._table = F.broadcast(hot_keys.frame.drop("share"))

    def select(self, frame: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return frame.join(self._table, self._is_busy, "left_semi")

    def exclude(self, frame: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return frame.join(self._table, self._is_busy, "left_anti")

    def salted_join(self, facts: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join with hot keys salted: each fact row gets one salt, and lookup rows are replicated for every salt."""
        n_salts = F.coalesce("_salts", F.lit(1))
        salted_facts = self._place(
            facts, F.pmod(_deterministic_row_hash(facts), n_salts)
        )
        replicated_lookup = self._place(
            lookup, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_facts.join(
            replicated_lookup.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")

    def _place(self, frame: DataFrame, salt: Column) -> DataFrame:
        salted = frame.join(self._table, self._is_busy, "left").select(
            *frame.columns, salt.alias("_salt")
        )
        return salted.repartition(self._width, *self._keys, "_salt")
