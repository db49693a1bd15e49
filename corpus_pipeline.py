"""Build a training stream from raw documents: filter by quality, remove exact duplicates, near-duplicates
and benchmark contamination, and interleave the sources.

Every stage takes the Spark session, the previous stage's output, and the table directory. All stages
except the last only filter rows and preserve the input schema. Null, empty and blank texts score 0 and
are dropped by the first stage, and duplicate rows are dropped by the second. Empty input produces empty
output. No stage truncates text, regardless of its length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from termloom.llm.decontamination import drop_contaminated
from termloom.llm.exact_dedup import drop_exact_duplicates
from termloom.llm.jaccard_join import drop_near_duplicates
from termloom.llm.mixing import mix_sources
from termloom.llm.quality import drop_low_quality
from termloom.llm.queries import MIX_TEMPERATURE, build_quality_model
from termloom.llm.rows import store
from termloom.llm.tables import read_table
from termloom.settings import create_session_builder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the line-level quality model on the labelled documents and drop the documents it rejects."""
    return drop_low_quality(docs, build_quality_model(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts connected by a word 5-gram Jaccard similarity >= 0.8, keeping the smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source at its target weight, returning as many rows as the input, in training order.

    Adds ``position``, ``slot``, ``release``, ``deadline``, ``epoch`` and ``target_weight``, overwriting
    any existing columns with those names.
    """
    return mix_sources(docs, temperature=MIX_TEMPERATURE).orderBy("position")


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results as Parquet to the shared directory."""
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    for stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training stream."
    )
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="where to write the stream as Parquet; must not exist yet"
    )
    args = parser.parse_args()
    spark = create_session_builder("corpus pipeline").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
