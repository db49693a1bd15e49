"""Helpers for materializing intermediate DataFrames and passing input columns through an operator unchanged."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.common import once
from termloom.llm.bloom import join_sparse
from termloom.llm.columns import text_tag
from termloom.plans.storage import materialize_with_stats, store_step


def store(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared directory as Parquet and let Spark clean up its upstream shuffle files.

    A multi-step job then only needs enough local disk for its largest step, rather than for all steps combined.
    """
    return store_step(frame)


def join_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to ``totals`` that were just aggregated by the same key.

    Spark only splits skewed partitions if both sides are shuffled for the join itself, so the existing
    partitioning of ``totals`` is hidden from the optimizer. The totals grow with the data and are never broadcast.
    """
    return df.join(totals.withColumn(key, once(F.col(key))).hint("merge"), key, how)


def create_constant_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings whose rows are embedded in the query plan as literals."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(records.cast(f"array<struct<{schema}>>"))
    )


def packed(frame: DataFrame, **helper_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct so that ``helper_cols`` can be added without name collisions."""
    return frame.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in helper_cols.items()),
    )


def unpack_rows(frame: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``result_cols``, overwriting any columns with the same name."""
    row = F.col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return frame.select(row.alias("row")).select("row.*")


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` using ``decisions(doc_id, text_tag, kept)``, which has one row per input row.

    Rows with the same id and text are deduplicated. Only keys with rows to drop are joined to the
    documents, so the texts are not shuffled as long as those keys are small enough to broadcast.
    Otherwise, a Bloom filter on the keys keeps unaffected texts out of the shuffle.
    """
    key = F.struct("doc_id", "text_tag").alias("key")
    key_stats = decisions.groupBy(key).agg(
        F.count("*").alias("n_rows"), F.bool_or("kept").alias("one_stays")
    )
    affected_keys = key_stats.where(~F.col("one_stays") | (F.col("n_rows") > 1)).drop(
        "n_rows"
    )
    affected_keys = materialize_with_stats(
        affected_keys, n_repeated=F.count_if("one_stays")
    )

    keyed_docs = packed(documents, key=F.struct("doc_id", text_tag().alias("text_tag")))
    unaffected = join_sparse(keyed_docs, affected_keys, "key", "left_anti")
    if not affected_keys.totals["n_repeated"]:
        return unpack_rows(unaffected)
    duplicates = join_sparse(
        keyed_docs, affected_keys.where(F.col("one_stays")), "key", "left_semi"
    )
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return unpack_rows(
        unaffected.unionByName(
            duplicates.withColumn("copy", row_num).where("copy = 1").drop("copy")
        )
    )
