import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.llm import pfair, queries
from termloom.llm.mixing import mix_sources
from termloom.llm.pfair import pfair_schedule
from tests.llm.support import read_rows
from tests.support import NO_COALESCE_CONF, configured, get_physical_plan, rows

SCHEMA = "doc_id bigint, text string, source string"


def max_source_lag(sources: list, shares: dict) -> Fraction:
    slot_counts, max_lag = Counter(), Fraction(0)
    for n_slots, source in enumerate(sources, 1):
        slot_counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(slot_counts[name] - share * n_slots)
                for name, share in shares.items()
            ),
        )
    return max_lag


def reference_edf_schedule(weights: dict, n_slots: int) -> list[tuple]:
    """Return an earliest-deadline-first schedule of (slot, source, release, deadline), using exact fractions."""
    periods = {
        name: sum(map(Fraction, weights.values())) / Fraction(weights[name])
        for name in sorted(weights)
    }
    slot_counts, schedule = Counter(), []
    for slot in range(n_slots):
        windows = (
            (
                math.ceil((slot_counts[n] + 1) * period),
                n,
                math.floor(slot_counts[n] * period),
            )
            for n, period in periods.items()
        )
        deadline, source, release = min(
            window for window in windows if window[2] <= slot
        )
        schedule.append((slot, source, release, deadline))
        slot_counts[source] += 1
    return schedule


@pytest.mark.parametrize(
    "tickets",
    [
        [7],
        [150, 1, 1, 2, 37, 37, 73],
        [3] * 5 + [45],
        [2**60, 2**59 + 1, 12_345, 2**49, 2**50 + 7],
        [int(10 ** random.Random(n).uniform(0, 4)) for n in range(25)],
    ],
    ids=len,
)
def test_partitioned_schedule_matches_sequential_reference(table, monkeypatch, tickets):
    monkeypatch.setattr(pfair, "_MIN_SLOTS_PER_STRETCH", 1)
    actual = pfair_schedule(
        table("number int, tickets bigint", enumerate(tickets)), 3_001
    )
    assert rows(
        actual, "slot", "number", "release", "deadline"
    ) == reference_edf_schedule(dict(enumerate(tickets)), 3_001)


def test_query_matches_reference_schedule_with_temperature_scaled_weights(
    spark, data_dir
):
    folder = data_dir / "sf0.01"
    sources = dict(read_rows(folder, "documents", "doc_id", "source"))
    mixture = queries.source_mixture(spark, str(folder))
    expected = reference_edf_schedule(
        {name: math.sqrt(n) for name, n in Counter(sources.values()).items()},
        len(sources),
    )
    assert rows(mixture, "position", "source", "release", "deadline") == expected
    samples = rows(mixture, "doc_id", "source", "epoch")
    assert len(set(samples)) == len(samples) and all(
        sources[doc_id] == source for doc_id, source, _ in samples
    )
    assert "Python" not in get_physical_plan(mixture)


def test_large_mixture_follows_unrounded_weights_and_spreads_tiny_source_across_partitions(
    spark, nothing_fits
):
    weights = {"0": math.pi, "1": math.e, "2": math.sqrt(2), "3": 0.077, "4": 0.00007}
    n_blocks = 300_000
    documents = spark.range(5_000).selectExpr(
        "id AS doc_id", "string(if(id = 0, 0, id % 4 + 1)) AS source"
    )
    with configured(spark, NO_COALESCE_CONF):
        mixture = mix_sources(documents, weights, n_blocks=n_blocks).withColumn(
            "task", F.spark_partition_id()
        )
        mixture = (
            mixture.select("position", "source", "task")
            .toArrow()
            .sort_by("position")
            .to_pandas()
        )
    assert (mixture.position == np.arange(n_blocks)).all()
    for name, weight in weights.items():
        expected_counts = weight / sum(weights.values()) * np.arange(1, n_blocks + 1)
        assert ((mixture.source == name).cumsum() - expected_counts).abs().max() < 1
    assert mixture.task[mixture.source == "0"].nunique() > 2


@pytest.mark.usefixtures("any_size")
def test_every_prefix_is_within_one_block_of_target_shares(table):
    sizes = {"hot": 400, "small": 11, None: 60, "unwanted": 9}
    documents = [
        (i, None, source)
        for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))
    ]
    weights = {"hot": 5, "small": 3, None: 2, "unwanted": 0, "absent": 9}
    mixture = mix_sources(table(SCHEMA, documents), weights, block_size=4, n_blocks=93)
    mixture = sorted(mixture.collect(), key=lambda row: row.position)

    assert [row.position for row in mixture] == list(range(93 * 4))
    assert all(
        row.release <= row.slot < row.deadline
        and row.source == mixture[4 * row.slot].source
        for row in mixture
    )
    shares = {"hot": Fraction(5, 10), "small": Fraction(3, 10), None: Fraction(2, 10)}
    assert max_source_lag([row.source for row in mixture[::4]], shares) < 1
    for source in shares:
        source_rows = [row for row in mixture if row.source == source]
        assert [row.epoch for row in source_rows] == [
            i // sizes[source] for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)


@pytest.mark.usefixtures("any_size")
def test_temperature_with_edge_case_rows_and_conflicting_columns(table):
    big_source_rows = [
        (None, None, "big"),
        (1, "x" * 1_000_000, "big"),
        (2, "", "big"),
        (2, "", "big"),
    ]
    documents = table(
        f"{SCHEMA}, slot string, `rank` int",
        [(*row, "old", 7) for row in [*big_source_rows, (2, "t", "tiny")]],
    )
    mixture = mix_sources(documents, temperature=2, n_blocks=6)
    assert mixture.columns[:5] == documents.columns
    assert rows(mixture, "source", "doc_id", "epoch", "rank") == [
        ("big", None, 0, 7),
        ("big", 1, 0, 7),
        ("big", 2, 0, 7),
        ("big", 2, 0, 7),
        ("tiny", 2, 0, 7),
        ("tiny", 2, 1, 7),
    ]


def test_empty_table_and_invalid_arguments(table):
    assert mix_sources(table(SCHEMA, []), weights={}).count() == 0
    with pytest.raises(ValueError):
        mix_sources(table(SCHEMA, []), {"a": -1})
