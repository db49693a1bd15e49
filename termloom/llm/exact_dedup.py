"""Exact deduplication by a tree-merge of sorted digest runs.

Each partition starts as one run of text digests. In each round, ``fan_in`` adjacent runs are shuffled and
merged into one sorted run, aggregating identical texts into a single entry with their count and smallest
identifier. A merged run is range-partitioned by digest across its input partitions. As a result, no task
holds an entire run, each task exchanges rows with only ``fan_in`` others, and even a hot key covering a
third of the corpus is reduced to one entry per run after the first round.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.bloom import BloomFilter
from termloom.llm.columns import coalesce_empty, text_tag
from termloom.llm.rows import filter_kept_documents, store
from termloom.plans.parallel import get_shuffle_parallelism
from termloom.plans.storage import materialize_with_stats

_FINGERPRINT_COLUMNS = ["digest", "n_bytes", "text_tag"]
_PREFIX_BYTES = 4


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    fan_in: int = 4,
    digest: Callable[[Column], Column] = sha256,
    compare_texts: bool = True,
) -> DataFrame:
    """Group ``documents(doc_id, text)`` by identical text and select one row to keep per group.

    ``keep`` selects the ``smallest`` or ``largest`` integer id. Entries with the same ``digest`` (at least
    four bytes) are merged only if their length and a second, independent hash also match. If
    ``compare_texts`` is set, a final pass compares each group's texts byte for byte and fails the job on a
    hash collision rather than dropping a distinct text.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and
    ``text_tag``. Null text is treated as empty. A null id is kept only if its group has no non-null ids.
    Duplicate rows are counted individually, and exactly one row per group is ``kept``. Texts are compared in
    full regardless of length. Other columns are ignored, and empty input gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', got {keep!r}")
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in}")
    text = coalesce_empty("text")
    texts = documents.select(
        "doc_id",
        text.alias("text"),
        digest(text).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
        text_tag().alias("text_tag"),
    )
    fingerprints = store(
        texts.drop("text").withColumn("serial", F.monotonically_increasing_id())
    )

    # Bitwise NOT reverses integer order, so the minimum sort key then selects the largest id.
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    sort_key = F.struct(
        rank.isNull().alias("no_id"), rank.alias("rank"), "serial", "doc_id"
    )
    initial_runs = fingerprints.select(
        *_FINGERPRINT_COLUMNS,
        sort_key.alias("keeper"),
        F.lit(1).cast("long").alias("size"),
    )
    groups = store(
        merge_runs(
            initial_runs, get_shuffle_parallelism(documents.sparkSession), fan_in
        )
    )
    if compare_texts:
        distinct_texts, n_groups = get_distinct_duplicate_texts(texts, groups)
        if distinct_texts.count() != n_groups:
            raise RuntimeError(
                "different texts share a fingerprint, or the documents changed during the job"
            )
    return fingerprints.join(groups, _FINGERPRINT_COLUMNS).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("serial") == F.col("keeper.serial")).alias("kept"),
        "digest",
        "text_tag",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: str = "smallest", fan_in: int = 4
) -> DataFrame:
    """Deduplicate ``documents`` by text using :func:`find_exact_duplicates`, preserving all columns."""
    return filter_kept_documents(
        documents, find_exact_duplicates(documents, keep, fan_in)
    )


def merge_runs(entries: DataFrame, n_partitions: int, fan_in: int) -> DataFrame:
    """Merge ``n_partitions`` runs into one, with the minimum ``keeper`` and total ``size`` per fingerprint."""
    digest_prefix = F.conv(F.hex(F.substring("digest", 1, _PREFIX_BYTES)), 16, 10).cast(
        "long"
    )
    runs = entries.withColumn("holder", F.spark_partition_id() % n_partitions)
    partitions_per_run = 1
    while partitions_per_run == 1 or partitions_per_run < n_partitions:
        partitions_per_run *= fan_in
        first_partition = F.col("holder") - F.col("holder") % partitions_per_run
        n_run_partitions = F.least(
            F.lit(partitions_per_run), n_partitions - first_partition
        )
        target_partition = first_partition + F.shiftright(
            digest_prefix * n_run_partitions, 8 * _PREFIX_BYTES
        )
        repartitioned = runs.withColumn(
            "holder", target_partition.cast("int")
        ).repartitionById(n_partitions, "holder")
        # min() over a struct uses a sort-based aggregate, so the run is read and written in digest order.
        runs = repartitioned.groupBy("holder", *_FINGERPRINT_COLUMNS).agg(
            F.min("keeper").alias("keeper"), F.sum("size").alias("size")
        )
    return runs.drop("holder")


def get_distinct_duplicate_texts(
    texts: DataFrame, groups: DataFrame
) -> tuple[DataFrame, int]:
    """Return the distinct ``texts`` of the ``groups`` that contain duplicates, and the number of those groups.

    If those groups are too many to broadcast, a Bloom filter selects them instead, so both results may include
    false positives. Duplicates are then still aggregated map-side, whereas a shuffle join would send an entire
    group to one task.
    """
    duplicate_keys = materialize_with_stats(
        groups.where("size > 1").select(*_FINGERPRINT_COLUMNS)
    )
    keyed_texts = texts.select(*_FINGERPRINT_COLUMNS, "text")
    if not duplicate_keys.is_small:
        bloom_filter = BloomFilter(duplicate_keys, _FINGERPRINT_COLUMNS)
        return (
            bloom_filter.passing(keyed_texts).distinct(),
            bloom_filter.passing(groups).count(),
        )
    return (
        keyed_texts.join(
            duplicate_keys.broadcast_if_small(), _FINGERPRINT_COLUMNS, "left_semi"
        ).distinct(),
        duplicate_keys.n_rows,
    )
