"""Seed document selection for k-means initialization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering.runs import Run, Seeds
from termloom.operators.vectors import Vectors, fingerprint
from termloom.plans.frames import literal_frame, get_sql_type
from termloom.plans.ordering import number_rows
from termloom.plans.storage import Measured


def choose_seeds(documents: Measured, runs: Sequence[Run]) -> Seeds:
    """Select k consecutive seeds per run, starting at offset M // k of the M documents sorted by id."""
    n_documents = documents.n_rows
    for run in runs:
        if run.k >= n_documents:
            raise ValueError(
                f"k = {run.k} needs more than {run.k} vectors, got {n_documents}"
            )
    ranks_by_run = {
        run: [n_documents // run.k + i + 1 for i in range(run.k)] for run in runs
    }
    ranks_sql = ", ".join(
        str(rank) for ranks in ranks_by_run.values() for rank in ranks
    )
    ranked_df = number_rows(documents.frame.select("doc_id"), ["doc_id"])
    doc_id_by_rank = {
        row.rank: row.doc_id
        for row in ranked_df.where(f"rank IN ({ranks_sql})").collect()
    }
    return {
        run: [doc_id_by_rank[rank] for rank in ranks]
        for run, ranks in ranks_by_run.items()
    }


def sample_distinct_seeds(entries_df: DataFrame, k: int) -> list:
    """Return a deterministic, hash-based sample of up to ``k`` document ids.

    Identical vectors are deduplicated first, so a heavily duplicated document yields at most one seed.
    """
    fingerprints_df = entries_df.groupBy("doc_id").agg(fingerprint())
    deduplicated_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    return [
        row.doc_id
        for row in deduplicated_df.orderBy(F.xxhash64("doc_id"), "doc_id").take(k)
    ]


def seed_centroids(vectors: Vectors, seeds: Seeds) -> DataFrame:
    """Return the seed vectors as ``metric``, ``k``, ``cluster``, ``term``, ``weight``."""
    rows = [
        (run.metric, run.k, doc_id, i)
        for run, doc_ids in seeds.items()
        for i, doc_id in enumerate(doc_ids)
    ]
    schema = f"metric string, k int, doc_id {get_sql_type(vectors.raw, 'doc_id')}, cluster int"
    return (
        vectors.entries_of(literal_frame(vectors.spark, rows, schema))
        .where("weight != 0")
        .drop("doc_id")
    )
