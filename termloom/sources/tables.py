"""Read and write Parquet tables. Input tables are stored as ``<name>.parquet`` in a data folder; timestamps are UTC."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "review_lines": "line_id bigint, source_file string, raw_line string",
    "metadata_lines": "line_id bigint, source_file string, raw_line string",
    "reviews": (
        "review_id bigint, asin string, reviewer_id string, overall double, review_text string,"
        " review_time timestamp_ntz, received_at timestamp_ntz"
    ),
    "products": "asin string, price double, title string, brand string, category string",
    "corpus_files": "file_path string, file_text string",
    "corpus_changes": (
        "change_id bigint, file_path string, change_kind string, file_text string,"
        " changed_at timestamp_ntz"
    ),
    "stop_words": "word string",
    "query_lines": "line_no bigint, query_line string",
    "saved_queries": "query_id bigint, query_text string",
    "doc_pairs": "pair_id bigint, left_doc string, right_doc string",
    "doc_topics": "doc_id string, topic string, held_out boolean",
    "relevance_labels": "query_id bigint, doc_id string, grade int, held_out boolean",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source requires a folder or a glob; a glob also matches a single-file table.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet and return it read back from storage. The path must not already exist."""
    df.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
