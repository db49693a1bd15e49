"""Read a folder tree of text files into a DataFrame with one row per file.

Spark's built-in file sources are unsuitable here. They skip empty files and names that start with ``_`` or
``.``, all of which count towards the corpus size and so affect every weight, and they keep the entire
listing on the driver. This module stores the listing as a DataFrame and reads the listed files in tasks.
"""

import hashlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.common import total
from termloom.functions.text import document_id
from termloom.plans.joins import join_lookup
from termloom.plans.parallel import estimate_task_count
from termloom.plans.storage import materialize_with_stats
from termloom.sources.filesystem import (
    exists,
    resolve_filesystem,
    is_arrow_accessible,
    qualify_path,
)
from termloom.sources.listing import Listing, from_manifest, list_tree, reading_cost
from termloom.sources.stores import CONTENTS, StorageFolder

_MIN_BYTES_PER_TASK = 4 << 20
_BYTES_PER_BATCH = 32 << 20
_PARALLEL_REMOTE_READS = 16


class CorpusFolder:
    """A folder tree on any storage system that Spark can access, listed once.

    If ``manifest(file_path, n_bytes)`` is given, listing is skipped and the corpus consists of the files it names.
    """

    def __init__(
        self, spark: SparkSession, folder: str, manifest: DataFrame | None = None
    ):
        self._spark = spark
        self._root = qualify_path(spark, folder)
        if not exists(spark, self._root):
            raise FileNotFoundError(f"no such document folder: {folder}")
        self._listed = (
            list_tree(spark, self._root)
            if manifest is None
            else from_manifest(manifest)
        )

    @property
    def listing(self) -> DataFrame:
        """Each file's ``file_path`` relative to the folder, ``n_bytes`` and ``modified_at``."""
        return self._listed.files

    @property
    def n_files(self) -> int:
        """The number of files, including empty ones."""
        return self._listed.n_files

    @property
    def n_tasks(self) -> int:
        """The number of read tasks, estimated from the file sizes."""
        return estimate_task_count(self._spark, self._listed.cost, _MIN_BYTES_PER_TASK)

    def part(self, listing: Listing) -> "CorpusFolder":
        """Return a view of this folder restricted to the files in ``listing``."""
        subset = copy(self)
        subset._listed = listing
        return subset

    def split_by_name(self) -> tuple["CorpusFolder", "CorpusFolder"]:
        """Split the corpus into files with unique names and files with duplicate names."""
        files = self.listing.withColumn("doc_id", document_id("file_path"))
        name_stats = files.groupBy("doc_id").agg(
            F.count("*").alias("n"), reading_cost().alias("cost")
        )
        duplicate_names = materialize_with_stats(
            name_stats.where("n > 1"), n_files=total("n"), cost=total("cost")
        )
        n_files = duplicate_names.totals["n_files"]
        cost = duplicate_names.totals["cost"]
        unique_name_files, duplicate_name_files = (
            join_lookup(files, duplicate_names, "doc_id", how)
            for how in ("left_anti", "left_semi")
        )
        return (
            self.part(
                Listing(
                    unique_name_files, self.n_files - n_files, self._listed.cost - cost
                )
            ),
            self.part(Listing(duplicate_name_files, n_files, cost)),
        )

    def contents(self) -> DataFrame:
        """Read each file as ``file_path`` and binary ``content``. Fails if a listed file no longer exists."""
        if is_arrow_accessible(self._root):
            return self._map_files(_read_files, CONTENTS)
        return StorageFolder(self._spark, self._root).fetch(self.listing)

    def read(self) -> DataFrame:
        """Read each file as ``file_path``, ``doc_id``, ``n_bytes``, ``file_text``.

        File names, line endings and byte order marks are preserved. Files are decoded as UTF-8.
        """
        return self.contents().select(
            "file_path",
            document_id("file_path").alias("doc_id"),
            F.expr("bigint(octet_length(content)) AS n_bytes"),
            F.expr("make_valid_utf8(string(content)) AS file_text"),
        )

    def checksums(self) -> DataFrame:
        """Return each file's ``file_path``, ``n_bytes`` and ``sha256``. Arrow-accessible files have no size limit."""
        if is_arrow_accessible(self._root):
            return self._map_files(
                _hash_files, "file_path string, n_bytes bigint, sha256 string"
            )
        checksum_exprs = (
            "bigint(octet_length(content)) AS n_bytes",
            "sha2(content, 256) AS sha256",
        )
        return self.contents().selectExpr("file_path", *checksum_exprs)

    def manifest(self) -> DataFrame:
        """Return a snapshot of the folder's state: the :meth:`checksums` plus each file's ``modified_at``."""
        return self.checksums().join(
            self.listing.select("file_path", "modified_at"), "file_path"
        )

    def _map_files(self, map_fn: Callable, schema: str) -> DataFrame:
        partitioned_files = self.listing.select("file_path", "n_bytes").repartition(
            self.n_tasks, "file_path"
        )
        return partitioned_files.mapInArrow(partial(map_fn, self._root), schema)


def as_documents(files: DataFrame) -> DataFrame:
    """Convert files to the indexing input schema: ``file_path``, ``doc_id``, ``text``."""
    return files.select(
        "file_path",
        document_id("file_path").alias("doc_id"),
        F.col("file_text").alias("text"),
    )


def _hash_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)

    def hash_file(path: str) -> str:
        with filesystem.open_input_file(f"{base_path}/{path}") as file:
            return hashlib.file_digest(file, "sha256").hexdigest()

    for batch in batches:
        yield batch.append_column(
            "sha256",
            pa.array(map(hash_file, batch["file_path"].to_pylist()), pa.string()),
        )


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)

    def read_file(path: str) -> bytes:
        with filesystem.open_input_file(f"{base_path}/{path}") as file:
            return file.read()

    with ThreadPoolExecutor(_PARALLEL_REMOTE_READS) as pool:
        map_fn = map if isinstance(filesystem, fs.LocalFileSystem) else pool.map
        for batch in batches:
            chunk_ids = np.cumsum(batch["n_bytes"].to_numpy()) // _BYTES_PER_BATCH
            for chunk_id in np.unique(chunk_ids):
                paths = batch["file_path"].filter(chunk_ids == chunk_id)
                contents = pa.array(
                    list(map_fn(read_file, paths.to_pylist())), pa.binary()
                )
                yield pa.record_batch({"file_path": paths, "content": contents})
