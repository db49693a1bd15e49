"""Helpers and synthetic data shared across test modules."""

import random
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.index import Index, build_index
from termloom.operators.vectors import Vectors
from termloom.plans.frames import literal_frame
from termloom.settings import BROADCAST_LIMIT, MODEL_LIMIT

ZERO_SIZE_LIMITS_CONF = {
    BROADCAST_LIMIT: "0",
    MODEL_LIMIT: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

STOP_WORDS = ["the", "and", "of", "don't"]
SAMPLE_FILES = [
    ("f1.txt", "Spark spark SPARK, the data."),
    ("f2.txt", "Spark and cluster data"),
    ("f3.txt", "Cluster cluster of data-sets"),
    ("f4.txt", "Guitar strings, 1,000.50 (the) data"),
    ("f5.txt", "Guitar guitar café don't"),
    ("f6.txt", "Strings and guitar. (don't) data"),
    ("f7.txt", "The and of."),
]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string. After an action, this is the executed plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def write_files(folder: Path, files) -> str:
    """Write (relative path, text) pairs under ``folder`` as UTF-8, without newline translation."""
    for relative_path, text in files:
        path = folder / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def make_stop_words_df(spark: SparkSession, words=STOP_WORDS) -> DataFrame:
    """Create a DataFrame of stop words."""
    return literal_frame(spark, [[word] for word in words], "word string")


def make_index(spark: SparkSession, texts) -> Index:
    """Build an index from (document ID, text) pairs."""
    return build_index(
        literal_frame(spark, texts, "doc_id string, text string"),
        make_stop_words_df(spark),
    )


def make_vectors(spark: SparkSession, points) -> Vectors:
    """Create vectors from dense points, with sequential IDs starting at 0."""
    df = literal_frame(spark, enumerate(points), "id bigint, point array<double>")
    return Vectors.from_arrays(df, "id", "point")


def make_topic_texts(
    n_docs: int, n_topics: int = 3, seed: int = 1
) -> list[tuple[str, str]]:
    """Generate synthetic documents across ``n_topics`` topics, followed by edge cases.

    Document i belongs to topic ``i % n_topics``. Every text contains the word "everywhere", so its
    IDF weight is zero.
    """
    rng = random.Random(seed)

    def generate_text(topic: int, length: int) -> str:
        topic_words = [f"t{topic}w{int(rng.paretovariate(0.6))}" for _ in range(length)]
        return " ".join(
            topic_words + [f"common{rng.randrange(30)}" for _ in range(length // 2)]
        )

    texts = [
        (f"d{i:03}", generate_text(i % n_topics, rng.randint(8, 30)))
        for i in range(n_docs)
    ]
    long_text = " ".join(f"long{i}" for i in range(400))
    texts += [(f"copy{i}", texts[0][1]) for i in range(4)]
    texts += [
        (f"revised{i}", f"{texts[i][1]} {generate_text(i % n_topics, i)}")
        for i in range(1, 9)
    ]
    texts += [
        ("long", long_text),
        ("longer", f"{long_text} {texts[1][1]}"),
        ("zero", ""),
    ]
    texts += [("word", "solitary"), ("word too", "solitary solitary common1")]
    return [(doc_id, f"{text} everywhere") for doc_id, text in texts]
