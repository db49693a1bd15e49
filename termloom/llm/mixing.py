"""Weighted mixing of data sources using Pfair scheduling.

Each source is randomly ordered and split into blocks, and :mod:`termloom.llm.pfair` assigns each block a slot.
Slots are joined to compact document keys, and the full documents are joined only once, at the end.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.common import total
from termloom.llm.pfair import pfair_schedule
from termloom.llm.rows import create_constant_df, packed, store, unpack_rows
from termloom.plans.parallel import get_shuffle_parallelism
from termloom.plans.storage import Measured, materialize_with_stats

_TICKET_BITS = 62
_SAMPLES_PER_SALT = 1_000
_KEY_COLUMNS = ["number", "draw", "row_tag", "salt"]
_OUTPUT_COLUMNS = ["position", "slot", "release", "deadline", "epoch"]


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 1.0,
    block_size: int = 1,
    n_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave ``documents(doc_id, source)`` into a stream with a target proportion for each source.

    ``weights`` sets each source's relative weight. Unlisted sources are not sampled, and weights for sources
    absent from the data are ignored. By default, weights are proportional to ``size ** (1 / temperature)``. In
    every prefix of the stream, each source deviates from its target by less than one block. The cost per
    block grows with the number of sources, so sources should be datasets rather than individual websites.

    The stream has ``n_blocks`` blocks of ``block_size`` documents, by default enough to match the corpus size.
    A source larger than its quota is randomly downsampled. A smaller one is repeated over multiple epochs, and
    no document repeats until every other document in its source has been used.

    Returns the sampled rows with all input columns plus ``position`` (0-based order in the stream), ``slot``,
    ``release``, ``deadline``, ``epoch`` (0 on first use) and ``target_weight``, replacing any columns with
    those names. Null is a valid source, and deadline ties go to the source that sorts first. Rows with null or
    duplicate ids or texts count as separate documents, and text length does not affect weighting. Empty input
    produces an empty stream.
    """
    if block_size < 1 or temperature <= 0:
        raise ValueError("block_size and temperature must be positive")
    if weights is not None and not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("weights must be finite and not negative")
    n_partitions = get_shuffle_parallelism(documents.sparkSession)
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    random_key = F.xxhash64(F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), row_hash))
    rows = packed(
        documents, source=F.struct("source"), row_tag=row_hash, draw=random_key
    )
    # Split each source into small random buckets ("pile") so that even a large source is ranked by all tasks.
    rows = rows.withColumn("pile", F.shiftright("draw", 64 - n_partitions.bit_length()))
    keys = store(rows.drop("row"))

    buckets = _count_bucket_sizes(keys)
    allocations = _allocate_tickets(
        buckets.frame.where("n_before = 0").select("source", "n_documents"),
        weights,
        temperature,
    )
    n_slots = (
        -(-buckets.totals["n_documents"] // block_size)
        if n_blocks is None
        else n_blocks
    )
    target_weight = F.col("tickets") / max(allocations.totals["n_tickets"], 1)
    max_samples = (target_weight * n_slots + 2) * block_size
    # A document from a tiny source may fill much of the stream, so salt its samples to avoid join skew.
    n_salts = F.least(
        F.ceil(max_samples / F.col("n_documents") / _SAMPLES_PER_SALT),
        F.lit(n_partitions),
    )
    allocations = allocations.select(
        "*", target_weight.alias("target_weight"), n_salts.alias("n_salts")
    )
    sampled_buckets = materialize_with_stats(
        buckets.frame.join(allocations.frame, ["source", "n_documents"]).where(
            F.col("n_before") < max_samples
        )
    )

    def explode_salts(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_salts") - 1))
        )

    bucket_window = Window.partitionBy("number", "pile").orderBy("draw", "row_tag")
    ranked = keys.join(
        sampled_buckets.broadcast_if_small(), ["source", "pile"]
    ).withColumns(
        {
            "rank": F.col("n_before") + F.row_number().over(bucket_window) - 1,
            "is_repeated": F.col("row_tag").isin(
                F.lag("row_tag").over(bucket_window),
                F.lead("row_tag").over(bucket_window),
            ),
        }
    )
    samples = _schedule_samples(allocations, n_slots, block_size).join(
        explode_salts(ranked), ["number", "rank", "salt"]
    )
    samples = materialize_with_stats(
        samples.select(*_KEY_COLUMNS, *_OUTPUT_COLUMNS, "is_repeated"),
        store,
        n_repeated=F.count_if("is_repeated"),
    )

    candidates = explode_salts(
        rows.join(sampled_buckets.broadcast_if_small(), ["source", "pile"])
    ).select("row", "target_weight", *_KEY_COLUMNS)
    if samples.totals["n_repeated"]:
        candidates = candidates.dropDuplicates(_KEY_COLUMNS)
    mixed = candidates.join(samples.broadcast_if_small(), _KEY_COLUMNS)
    return unpack_rows(
        mixed, **{name: F.col(name) for name in (*_OUTPUT_COLUMNS, "target_weight")}
    )


def _schedule_samples(
    allocations: Measured, n_slots: int, block_size: int
) -> DataFrame:
    """Return one row per stream position, with the ``rank`` of the document to sample from its source."""
    slots = pfair_schedule(allocations.frame, n_slots).join(
        allocations.broadcast_if_small(), "number"
    )
    return slots.selectExpr(
        "*", f"explode(sequence(0, {block_size - 1})) AS offset"
    ).selectExpr(
        "number",
        "slot",
        "release",
        "deadline",
        f"slot * {block_size} + offset AS position",
        f"(block * {block_size} + offset) % n_documents AS rank",
        f"(block * {block_size} + offset) div n_documents AS epoch",
        "epoch % n_salts AS salt",
    )


def _count_bucket_sizes(keys: DataFrame) -> Measured:
    source_window = Window.partitionBy("source")
    sizes = keys.groupBy("source", "pile").agg(F.count("*").alias("size"))
    with_offsets = sizes.withColumns(
        {
            "n_before": F.sum("size").over(source_window.orderBy("pile"))
            - F.col("size"),
            "n_documents": F.sum("size").over(source_window),
        }
    )
    return materialize_with_stats(with_offsets, n_documents=total("size"))


def _allocate_tickets(
    sources: DataFrame, weights: Mapping[str | None, float] | None, temperature: float
) -> Measured:
    """Assign each source a ``number`` and ``tickets``, its weight scaled by a power of two to preserve precision."""
    if weights is None:
        weighted = sources.withColumn("weight", F.pow("n_documents", 1 / temperature))
    else:
        weight_rows = [
            (name, float(weight)) for name, weight in weights.items() if weight > 0
        ]
        target_weights = create_constant_df(
            sources.sparkSession, weight_rows, "name string, weight double"
        )
        weighted = sources.join(
            target_weights, F.col("source.source").eqNullSafe(F.col("name"))
        )
    weighted = materialize_with_stats(weighted, heaviest=F.max("weight"))
    _, exponent = math.frexp(weighted.totals["heaviest"] or 1)
    scaled = (
        F.col("weight")
        / math.ldexp(1, exponent - 1)
        * math.ldexp(1, _TICKET_BITS - 1 - weighted.n_rows.bit_length())
    )
    allocations = weighted.frame.select(
        "source",
        "n_documents",
        (F.row_number().over(Window.orderBy("source")) - 1)
        .cast("long")
        .alias("number"),
        F.greatest(scaled.cast("long"), F.lit(1)).alias("tickets"),
    )
    return materialize_with_stats(allocations, n_tickets=total("tickets"))
