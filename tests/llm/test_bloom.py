"""Tests for joins where the key set is too large to broadcast but its Bloom filter is not."""

import pytest
from pyspark.sql import functions as F

from termloom.llm.bloom import BloomFilter, join_sparse
from termloom.plans.storage import materialize_with_stats
from tests.llm.support import override_broadcast_limit
from tests.support import get_physical_plan, rows


@pytest.mark.parametrize(
    ("limit", "most_strangers"), [(1 << 20, 0.005), (13_000, 0.12)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, limit, most_strangers
):
    numbers = spark.range(100_000)
    with override_broadcast_limit(spark, limit):
        bloom = BloomFilter(materialize_with_stats(numbers.where("id % 5 = 0")), ["id"])
        assert materialize_with_stats(bloom.blocks).is_small
    passing = rows(bloom.passing(numbers))
    failing = rows(bloom.failing(numbers))
    assert sorted(passing + failing) == rows(numbers)
    assert all(number % 5 for (number,) in failing)
    assert len(failing) >= 80_000 * (1 - most_strangers)
    assert "Exchange hashpartitioning" not in get_physical_plan(bloom.failing(numbers))


@pytest.mark.parametrize("limit", [0, 5_000])
def test_no_filter_is_built_for_too_many_keys(spark, limit):
    with override_broadcast_limit(spark, limit):
        bloom = BloomFilter(materialize_with_stats(spark.range(20_000)), ["id"])
    absent_keys = spark.range(-9, 0)
    assert (
        bloom.blocks,
        bloom.passing(absent_keys).count(),
        bloom.failing(absent_keys).count(),
    ) == (None, 9, 0)


def test_empty_filter_rejects_all_rows_and_key_type_mismatch_raises(spark):
    bloom = BloomFilter(materialize_with_stats(spark.range(9).where("id > 9")), ["id"])
    assert (
        bloom.passing(spark.range(9)).count(),
        bloom.failing(spark.range(9)).count(),
    ) == (0, 9)
    with pytest.raises(TypeError):
        bloom.passing(spark.range(9).selectExpr("int(id) AS id"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_on_skewed_and_null_keys(spark, how):
    number = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END").alias(
        "number"
    )
    key = F.when(
        F.col("id") % 100 != 2, F.struct(number, F.lit("tag").alias("tag"))
    ).alias("key")
    facts = spark.range(30_000).select("id", key)
    lookup = facts.where("id % 7 < 3").groupBy("key").agg(F.min("id").alias("first"))
    with override_broadcast_limit(spark, 5_000):
        actual = join_sparse(facts, materialize_with_stats(lookup), "key", how)
        expected = facts.join(lookup, "key", how)
    assert actual.dtypes == expected.dtypes and "_bits" in get_physical_plan(actual)
    assert rows(actual, "id", *actual.columns) == rows(
        expected, "id", *expected.columns
    )
