"""An on-disk inverted index, partitioned and sorted so that a term lookup scans only a small part of it."""

import json
import math
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.plans.joins import join_lookup
from termloom.plans.storage import Measured
from termloom.sources.filesystem import resolve_filesystem, publish, qualify_path

_LAYOUT_FILE = "_layout.json"
_MIN_SHARDS = 16
_POSTINGS_PER_SHARD = 100_000_000
_MAX_PUSHDOWN_TERMS = 10_000


@dataclass(frozen=True)
class PostingFiles:
    """Posting blocks hash-partitioned by term into ``n_shards`` folders and sorted by term within each file.

    Lookups use partition pruning and, unless there are too many terms, predicate pushdown to skip Parquet pages.
    """

    path: str
    n_shards: int = 16
    id_type: str = "string"

    _COLUMNS: ClassVar[str] = (
        "block int, df bigint, doc_ids array<{id_type}>, weights array<double>"
    )
    _ORDER_WITHIN_TERM: ClassVar[str] = "block"

    @classmethod
    def sized_for(cls, path: str, n_postings: int, id_type: str = "string") -> Self:
        """Create the layout for a new index, deriving the shard count from ``n_postings``."""
        return cls(
            path, max(math.ceil(n_postings / _POSTINGS_PER_SHARD), _MIN_SHARDS), id_type
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing index by reading its layout file."""
        filesystem, layout_path = resolve_filesystem(
            f"{qualify_path(spark, path)}/{_LAYOUT_FILE}"
        )
        with filesystem.open_input_file(layout_path) as file:
            return cls(path, **json.loads(file.read()))

    def write(self, blocks: DataFrame) -> DataFrame:
        """Write the blocks and return them read back from storage. The path must not already exist."""
        sharded_blocks = blocks.withColumn("shard", self._shard())
        # Rebalancing splits a large shard across multiple tasks, and therefore multiple files.
        sorted_blocks = sharded_blocks.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "term", self._ORDER_WITHIN_TERM
        )
        sorted_blocks.write.partitionBy("shard").parquet(self.path)
        layout_json = json.dumps({"n_shards": self.n_shards, "id_type": self.id_type})
        publish(
            f"{qualify_path(blocks.sparkSession, self.path)}/{_LAYOUT_FILE}",
            [layout_json],
        )
        return self._read(blocks.sparkSession).drop("shard")

    def lookup(self, terms: Measured) -> DataFrame:
        """Return the blocks for each ``term`` in ``terms``, joined with that table's other columns."""
        spark = terms.frame.sparkSession
        (shards,) = terms.frame.agg(F.collect_set(self._shard())).first()
        blocks = self._read(spark).where(F.col("shard").isin(shards)).drop("shard")
        if terms.is_small and terms.n_rows <= _MAX_PUSHDOWN_TERMS:
            pushdown_terms = {
                term for (term,) in terms.frame.select("term").dropna().collect()
            }
            blocks = blocks.where(F.col("term").isin(sorted(pushdown_terms)))
        return join_lookup(blocks, terms, "term")

    def _read(self, spark: SparkSession) -> DataFrame:
        columns = self._COLUMNS.format(id_type=self.id_type)
        return spark.read.schema(f"term string, {columns}, shard int").parquet(
            self.path
        )

    def _shard(self) -> Column:
        return F.pmod(F.hash("term"), F.lit(self.n_shards))


class PositionFiles(PostingFiles):
    """A positional index with the same layout, storing each term's ``positions`` per ``file_path``."""

    _COLUMNS = "file_path {id_type}, positions array<int>"
    _ORDER_WITHIN_TERM = "file_path"
