import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from termloom.llm import queries
from termloom.llm.exact_dedup import (
    get_distinct_duplicate_texts,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
    sha256,
)
from tests.compare import assert_same_rows
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    override_broadcast_limit,
    run_sql,
    read_rows,
)
from tests.support import get_physical_plan, rows


def test_query_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    assert_same_rows(
        queries.exact_copy_groups(spark, str(folder)),
        run_sql(queries.EXACT_COPY_GROUPS_SQL, folder),
    )


def test_handles_edge_case_rows_and_digest_collisions(table):
    long_text = "x" * 3_000_000
    documents = table(
        DOCUMENTS_SCHEMA,
        [(5, "a"), (-2, "a"), (None, "a"), (7, "A"), (8, "a "), (9, None), (10, "")]
        + [(11, long_text), (11, long_text), (11, long_text + "y"), (None, "alone")],
    )
    actual = find_exact_duplicates(
        documents, fan_in=2, digest=lambda text: F.lit(b"same")
    )
    assert rows(actual, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, -2, 3, False),
        (-2, -2, 3, True),
        (5, -2, 3, False),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 2, True),
        (10, 9, 2, False),
        (11, 11, 1, True),
        (11, 11, 2, False),
        (11, 11, 2, True),
    ]


@pytest.mark.parametrize(
    ("width", "fan_in", "n_rounds"), [(1, 2, 1), (7, 2, 3), (11, 3, 3), (16, 4, 2)]
)
def test_runs_merge_in_logarithmically_many_rounds(spark, width, fan_in, n_rounds):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 300).cast("string")
    )
    entries = spark.range(3000, numPartitions=13).select(
        sha256(text).alias("digest"),
        F.length(text).alias("n_bytes"),
        F.xxhash64(text).alias("text_tag"),
        F.struct("id").alias("keeper"),
        F.lit(1).alias("size"),
    )
    merged = merge_runs(entries, width, fan_in)
    assert get_physical_plan(merged).count(
        "Exchange"
    ) == n_rounds and "HashAggregate" not in get_physical_plan(merged)
    assert rows(merged, "keeper.id", "size") == [(0, 1000)] + [
        (i, 10) for i in range(300) if i % 3
    ]


@pytest.mark.usefixtures("any_size")
def test_dedup_keeps_one_row_per_text_and_preserves_columns(table):
    schema = f"{DOCUMENTS_SCHEMA}, `row` string, key int, kept boolean, `odd.name` map<string, int>"
    input_rows = [
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (3, "b"),
        (3, "a"),
        (None, "c"),
        (4, None),
    ]
    documents = table(schema, [(*row, "r", 7, False, {"m": 1}) for row in input_rows])
    deduplicated = drop_exact_duplicates(documents, keep="largest")
    assert deduplicated.dtypes == documents.dtypes
    assert rows(deduplicated, "doc_id", "text", "key") == [
        (None, "c", 7),
        (3, "a", 7),
        (3, "b", 7),
        (4, None, 7),
    ]


@pytest.mark.usefixtures("any_size")
def test_verification_deduplicates_before_shuffle_and_detects_collisions(table):
    fingerprint_schema = "digest binary, n_bytes int, text_tag bigint"
    # Simulate a hash collision by giving two different texts the same fingerprint.
    texts = table(
        f"{fingerprint_schema}, text string",
        [(b"same", 1, 0, text) for text in "aaaab"],
    )
    distinct_texts, n_groups = get_distinct_duplicate_texts(
        texts, table(f"{fingerprint_schema}, size bigint", [(b"same", 1, 0, 5)])
    )
    assert get_physical_plan(distinct_texts).count("Exchange hashpartitioning") == 1
    assert (rows(distinct_texts, "text"), n_groups) == ([("a",), ("b",)], 1)


def test_empty_table_and_invalid_arguments(table):
    assert drop_exact_duplicates(table(DOCUMENTS_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError):
        find_exact_duplicates(table(DOCUMENTS_SCHEMA, []), keep="first")


def test_query_matches_python_reference(spark, data_dir):
    ids_by_text = defaultdict(list)
    for doc_id, text in read_rows(data_dir / "sf0.01", "documents", "doc_id", "text"):
        ids_by_text[text or ""].append(doc_id)
    assert rows(queries.exact_copy_groups(spark, str(data_dir / "sf0.01"))) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_unique_texts_are_skipped_when_duplicate_groups_exceed_broadcast_limit(spark):
    text = F.expr("string(if(id < 1000, id % 500, id))")
    fingerprint_cols = {
        "digest": sha256(text),
        "n_bytes": F.length(text),
        "text_tag": F.xxhash64(text),
    }
    # Simulate a hash collision by changing one text while keeping its fingerprint.
    texts = spark.range(9000).withColumns(
        fingerprint_cols | {"text": F.when(F.col("id") == 7, "other").otherwise(text)}
    )
    with override_broadcast_limit(spark, 5_000):
        distinct_texts, n_groups = get_distinct_duplicate_texts(
            texts, texts.groupBy(*fingerprint_cols).agg(F.count("*").alias("size"))
        )
        assert 500 <= n_groups < 550 and distinct_texts.count() == n_groups + 1
