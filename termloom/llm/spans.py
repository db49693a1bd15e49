"""Helpers for DataFrames of spans, where each row has a ``start`` and an exclusive ``end``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_overlapping_spans(
    spans: DataFrame, group_cols: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans within each group, computing ``aggregations`` for each merged span."""
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    grouped = flagged.withColumn("run", F.count_if("opens").over(window)).groupBy(
        *group_cols, "run"
    )
    return grouped.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *aggregations
    ).drop("run")
