"""Detect files added, modified or deleted in a folder since a previous manifest."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.storage import store_columns
from termloom.sources.corpus import CorpusFolder
from termloom.sources.listing import Listing


@dataclass(frozen=True)
class FolderChanges:
    """The ``changes`` used to refresh a stored index, and the updated ``manifest`` for the next comparison."""

    changes: DataFrame
    manifest: DataFrame


def detect_folder_changes(
    folder: CorpusFolder, previous_manifest: DataFrame, changed_at: datetime
) -> FolderChanges:
    """Compare a folder with its previous :meth:`~CorpusFolder.manifest`.

    Only files that are new, or whose size or modification time differs or is unknown, are read. Those with an
    unchanged checksum produce no change record. A moved file is reported as a delete and a put.

    The changes have ``change_id``, ``file_path``, ``change_kind`` (``put`` or ``delete``), ``file_text`` (null
    for a deletion) and ``changed_at``. ``changed_at`` is the supplied UTC timestamp rather than the file's
    modification time, since a restored file may be older than the one it replaces.
    """
    previous_files = previous_manifest.select(
        "file_path", F.struct("n_bytes", "modified_at", "sha256").alias("earlier")
    )
    joined_files = store_columns(
        folder.listing.join(previous_files, "file_path", "full")
    )
    current_files = joined_files.where("n_bytes IS NOT NULL")
    metadata_matches = F.expr(
        "(n_bytes = earlier.n_bytes AND modified_at = earlier.modified_at) IS TRUE"
    )

    candidates = Listing.of(current_files.where(~metadata_matches))
    contents = store_columns(
        folder.part(candidates).contents().withColumn("sha256", F.sha2("content", 256))
    )
    hashed_files = store_columns(
        candidates.files.join(contents.drop("content"), "file_path")
    )
    checksum_matches = hashed_files.where("sha256 = earlier.sha256")
    upserts = contents.join(checksum_matches, "file_path", "left_anti").selectExpr(
        "file_path",
        "'put' AS change_kind",
        "make_valid_utf8(string(content)) AS file_text",
    )
    deletions = joined_files.where("n_bytes IS NULL").selectExpr(
        "file_path", "'delete'", "NULL"
    )

    change_timestamp = F.lit(changed_at.isoformat()).cast("timestamp_ntz")
    change_id = F.xxhash64("file_path", change_timestamp).alias("change_id")
    unmodified_files = current_files.where(metadata_matches).withColumn(
        "sha256", F.col("earlier.sha256")
    )
    return FolderChanges(
        upserts.union(deletions).select(
            change_id, "*", change_timestamp.alias("changed_at")
        ),
        unmodified_files.unionByName(hashed_files).select(
            "file_path", "n_bytes", "sha256", "modified_at"
        ),
    )
