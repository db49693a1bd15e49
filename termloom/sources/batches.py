"""Parquet tables written incrementally in batches, with support for resuming after an interruption.

Each batch attempt writes to its own folder, and a commit marker records the attempt that succeeded.
A partially written batch has no marker and is never read. Nothing is overwritten or deleted.
A folder supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termloom.sources.filesystem import resolve_filesystem, publish, qualify_path

_MARKERS = "_finished"
_MAX_INCREMENTS = 16


class BatchLog:
    """Commit log of the batches under one folder and the tables they wrote."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self._markers = dict(sorted(_read_commit_markers(f"{self.folder}/{_MARKERS}")))

    @property
    def finished(self) -> list[int]:
        """The IDs of the committed batches, in ascending order."""
        return sorted(self._markers)

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest committed batch, or an empty dict if there is none."""
        return self._markers[self.finished[-1]]["notes"] if self._markers else {}

    def read(
        self,
        table: str,
        like: DataFrame | None = None,
        noted: Callable[[dict], bool] = lambda metadata: True,
    ) -> DataFrame:
        """Read a table, falling back to an empty DataFrame with the schema of ``like`` if no batch matches.

        ``noted`` is a predicate on batch metadata. Batches that fail it are pruned without listing their files.
        """
        batches = [
            batch_id
            for batch_id in self.increments(table)
            if noted(self._markers[batch_id]["notes"])
        ]
        if batches:
            return self._read(table, batches)
        if like is None:
            raise FileNotFoundError(
                f"no finished batch in {self.folder} has written {table!r}"
            )
        return like.limit(0)

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        """Read the rows that a single batch wrote to a table."""
        return self._read(table, [batch_id])

    def increments(self, table: str) -> list[int]:
        """Return the IDs of the batches that make up a table: its latest full snapshot and any later appends."""
        batches = []
        for batch_id in self.finished:
            entry = self._markers[batch_id]["tables"].get(table)
            if entry and entry["whole"]:
                batches.clear()
            if entry:
                batches.append(batch_id)
        return batches

    @contextmanager
    def writing(self, batch_id: int) -> Iterator["BatchWriter"]:
        """Yield a writer for a batch. Its tables are committed atomically if the block exits without error."""
        if batch_id in self._markers:
            raise FileExistsError(
                f"batch {batch_id} is already finished in {self.folder}"
            )
        attempt = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        writer = BatchWriter(self, f"{self.folder}/{attempt}")
        yield writer
        marker = {"attempt": attempt, "tables": writer.tables, "notes": writer.notes}
        publish(f"{self.folder}/{_MARKERS}/{batch_id}.json", [json.dumps(marker)])
        self._markers[batch_id] = marker

    def _read(self, table: str, batches: list[int]) -> DataFrame:
        markers = [self._markers[batch_id] for batch_id in batches]
        schema = StructType.fromJson(markers[-1]["tables"][table]["schema"])
        paths = [f"{self.folder}/{marker['attempt']}/{table}" for marker in markers]
        return self.spark.read.schema(schema).parquet(*paths)


class BatchWriter:
    """Writer for one batch attempt. ``notes`` holds small JSON-serializable metadata to commit with it."""

    def __init__(self, log: BatchLog, folder: str):
        self._log = log
        self._folder = folder
        self.tables: dict[str, Any] = {}
        self.notes: dict[str, Any] = {}

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them read back from storage."""
        return self._write(table, df, whole=False)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write a new full snapshot of a table and return it read back from storage."""
        return self._write(table, df, whole=True)

    def merge(
        self, table: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert into a merge-on-read table resolved by ``merge_fn``, such as a sum or last-write-wins.

        Each batch writes only its own rows. The table is periodically compacted into a full snapshot
        to limit the number of increments that readers must merge.
        """
        if len(self._log.increments(table)) < _MAX_INCREMENTS:
            self.append(table, df)
        else:
            self.replace(table, merge_fn(self._log.read(table).unionByName(df)))

    def _write(self, table: str, df: DataFrame, whole: bool) -> DataFrame:
        path = f"{self._folder}/{table}"
        df.write.parquet(path)
        self.tables[table] = {"schema": df.schema.jsonValue(), "whole": whole}
        return self._log.spark.read.schema(df.schema).parquet(path)


def _read_commit_markers(folder: str) -> Iterator[tuple[int, dict[str, Any]]]:
    filesystem, path = resolve_filesystem(folder)
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if entry.extension == "json":
            with filesystem.open_input_file(entry.path) as file:
                yield int(entry.base_name.removesuffix(".json")), json.loads(
                    file.read()
                )
