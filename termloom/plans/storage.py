"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Results stored here survive executor loss and have their lineage truncated.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from termloom.settings import get_broadcast_limit

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8
_CHECKPOINT_ROOT_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_ROOT_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="termloom-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory without creating it."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` so that later actions do not recompute it."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def store_columns(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a large table as Parquet: slower to commit than a checkpoint, but smaller and columnar."""
    return _write_parquet(
        frame, new_scratch_path(frame.sparkSession, "table"), compression
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. The setting affects the whole session."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store_step(frame: DataFrame) -> DataFrame:
    """Run :func:`store_columns` with shuffle cleanup, so a multi-step job needs local disk only for its largest step."""
    with shuffles_released(frame.sparkSession):
        return store_columns(frame)


def store_bucketed(frame: DataFrame, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Write ``frame`` as a bucketed table so that later joins on ``keys`` do not shuffle it.

    Bucketing requires a catalog entry, which is dropped as soon as the table has been resolved.
    """
    return _write_bucketed(
        frame, keys, n_buckets, new_scratch_path(frame.sparkSession, "buckets")
    )


class StagingArea:
    """A dedicated directory for intermediate tables that can be deleted once a later step replaces them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "draft")

    def store(self, frame: DataFrame) -> DataFrame:
        """Like :func:`store_step`, but write to the staging directory."""
        with shuffles_released(self._spark):
            return _write_parquet(frame, f"{self._folder}/{uuid.uuid4().hex}")

    def store_bucketed(
        self, frame: DataFrame, keys: Sequence[str], n_buckets: int
    ) -> DataFrame:
        """Like :func:`store_bucketed`, but write to the staging directory and clean up shuffle files."""
        with shuffles_released(self._spark):
            return _write_bucketed(
                frame, keys, n_buckets, f"{self._folder}/{uuid.uuid4().hex}"
            )

    def discard(self) -> None:
        """Delete all staged tables. They must not be read afterwards."""
        staging_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        staging_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            staging_path, True
        )


def _write_parquet(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _write_bucketed(
    frame: DataFrame, keys: Sequence[str], n_buckets: int, path: str
) -> DataFrame:
    spark = frame.sparkSession
    table_name = f"termloom_{uuid.uuid4().hex}"
    writer = (
        frame.repartition(n_buckets, *keys)
        .write.format("parquet")
        .bucketBy(n_buckets, *keys)
    )
    writer.option("path", path).saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its size statistics."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast size limit."""
        return self.n_bytes <= get_broadcast_limit(self.frame.sparkSession)

    def broadcast_if_small(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if small. The other side of the join must have no hot keys."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns. The measured size remains valid as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> "Measured":
        """Filter rows. Small tables keep their statistics as upper bounds; others are materialized and remeasured."""
        filtered = self.frame.where(condition)
        return (
            replace(self, frame=filtered)
            if self.is_small
            else materialize_with_stats(filtered)
        )


def materialize_with_stats(
    frame: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **totals: Column,
) -> Measured:
    """Materialize ``frame`` using ``keep``, collecting its size and any named aggregates in the same pass."""
    row_size_sql = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, frame.schema)]
    )
    observation = Observation()
    observed = frame.observe(
        observation,
        F.expr("count(*) AS n_rows"),
        F.expr(f"coalesce(sum({row_size_sql}), 0) AS n_bytes"),
        *(aggregate.alias(name) for name, aggregate in totals.items()),
    )
    materialized = keep(observed)
    metrics = dict(observation.get)
    return Measured(
        materialized, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
    )


def _field_size_sql(field: StructField) -> str:
    quoted_name = f"`{field.name}`"
    dtype = field.dataType
    if isinstance(dtype, (StringType, BinaryType)):
        payload_size_sql = f"octet_length({quoted_name})"
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        payload_size_sql = f"{_FIELD_BYTES}L * array_size({quoted_name})"
    elif isinstance(dtype, (ArrayType, MapType, StructType)):
        payload_size_sql = f"2L * octet_length(CAST({quoted_name} AS STRING))"
    else:
        return str(_FIELD_BYTES)
    return f"{_FIELD_BYTES} + coalesce({payload_size_sql}, 0)"
