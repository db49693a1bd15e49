import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from termloom.plans.joins import join_lookup, join_with_fanout
from termloom.plans.ordering import number_rows, top_rows
from termloom.plans.parallel import run_concurrently, estimate_task_count
from termloom.plans.storage import (
    get_checkpoint_root,
    materialize_with_stats,
    new_scratch_path,
)
from termloom.settings import BROADCAST_LIMIT
from tests.support import (
    NO_COALESCE_CONF,
    ZERO_SIZE_LIMITS_CONF,
    configured,
    get_physical_plan,
    rows,
)


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table: a third of the rows have key 0, and some keys are null or missing from the lookup."""
    key_expr = "CASE WHEN id < 1000 THEN 0 WHEN id < 1010 THEN NULL ELSE id DIV 4 END"
    return spark.range(3000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture(scope="module")
def lookup(spark):
    """Build a lookup table with two rows per join key and a narrower key type than the fact table."""
    return materialize_with_stats(
        spark.range(1400).selectExpr("int(id DIV 2) AS key", "id AS value")
    )


def max_partition_rows(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "in_plan"),
    [(1_000_000, "BroadcastHashJoin"), (2000, "Union"), (0, "_salt")],
)
def test_every_join_strategy_matches_plain_join(
    spark, facts, lookup, how, limit, in_plan
):
    with configured(spark, ZERO_SIZE_LIMITS_CONF | {BROADCAST_LIMIT: str(limit)}):
        joined = join_lookup(facts, lookup, "key", how)
        assert in_plan in get_physical_plan(joined)
        assert rows(joined) == rows(facts.join(lookup.frame, "key", how))


def test_hot_key_is_spread_across_partitions(facts, lookup, nothing_fits):
    assert max_partition_rows(join_lookup(facts, lookup, "key").where("key = 0")) < 1000


def test_many_to_many_join_is_partitioned_by_output_size(facts, any_size):
    right = materialize_with_stats(facts.selectExpr("key", "id AS other"))
    joined = join_with_fanout(facts, right, "key", n_matches=1_008_000)
    assert joined.count() == facts.join(right.frame, "key").count()
    assert max_partition_rows(joined) < 500_000


def test_one_to_many_join_does_not_replicate_right_side(spark, table, nothing_fits):
    right = materialize_with_stats(
        spark.range(400_000).selectExpr("0L AS key", "id AS partner")
    )
    joined = join_with_fanout(
        table("key bigint", [[0]]), right, "key", n_matches=400_000
    )
    assert joined.toArrow().num_rows == 400_000
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)",
        get_physical_plan(joined, "formatted"),
    )
    assert max(map(float, shuffle_row_counts)) == 400_000


def test_grouped_row_numbers_span_range_partitions(spark, facts):
    with configured(spark, NO_COALESCE_CONF):
        numbered = number_rows(facts, [F.desc("id")], by=["key"])
    expected = facts.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC)"
    )
    assert rows(numbered) == rows(expected)


def test_global_row_numbering_avoids_single_partition(spark, facts):
    with configured(spark, NO_COALESCE_CONF):
        numbered = number_rows(facts, [F.desc("id")])
    assert "SinglePartition" not in get_physical_plan(numbered)
    assert rows(numbered, "rank", "id") == [
        (rank, 3000 - rank) for rank in range(1, 3001)
    ]


def test_row_numbering_and_stats_handle_empty_input(facts):
    assert number_rows(facts.where("false"), ["id"]).count() == 0
    assert materialize_with_stats(facts.where("false")).n_rows == 0


def test_top_rows_applies_limit_before_shuffle(facts):
    assert "Partial" in get_physical_plan(top_rows(facts, ["id"], 3, by=["key"]))
    assert "TakeOrderedAndProject" in get_physical_plan(top_rows(facts, ["id"], 3))


def test_top_rows_above_limit_pushdown_threshold(facts):
    assert rows(top_rows(facts, ["id"], 1500), "rank", "id") == [
        (i + 1, i) for i in range(1500)
    ]


def test_size_estimate_includes_string_and_array_bytes(table):
    materialized = materialize_with_stats(
        table(
            "text string, xs array<double>", [("é" * 5000, [0.0] * 1000), (None, None)]
        )
    )
    assert materialized.n_rows == 2
    assert 18_000 < materialized.n_bytes < 19_000


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_non_local_master_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_task_count_scales_with_workload(spark):
    cores = spark.sparkContext.defaultParallelism
    assert estimate_task_count(spark, 0, 100) == 1
    assert estimate_task_count(spark, 1000 * cores, 100) == cores
    assert estimate_task_count(spark, 10**9, 100) > cores


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
