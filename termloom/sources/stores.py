"""Access folders in remote storage using Spark's own Hadoop file systems and credentials.

Hadoop's ``listStatusIterator`` paginates folder listings from HDFS or an object store. Only the driver can
call it, so everything fetched here is written to shared scratch storage one bounded page at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import cached_property, partial
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.plans.frames import literal_frame, union_all
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import new_scratch_path

CONTENTS = "file_path string, content binary"

_PARALLEL_REQUESTS = 8
_FILES_PER_PAGE = 2_000
_BYTES_PER_PAGE = 32 << 20
# Without these settings, Spark launches one listing task per path and one read task for every few files.
_SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "2",
    "spark.sql.files.openCostInBytes": str(32 << 10),
    "spark.sql.files.minPartitionNum": "2",
}
# Spark's readers skip files with these names and treat these characters as glob syntax.
_HIDDEN_NAME = r"(^|/)[._][^/]*\z|\._COPYING_\z"
_PATTERN_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# Fetches a page in one Py4J call instead of seven per entry. Names cannot contain "/", so it is a safe delimiter.
_PAGER = """
import org.apache.hadoop.fs.FileStatus;
import org.apache.hadoop.fs.RemoteIterator;

public class Pager {
    public String next(RemoteIterator entries, int n) throws java.io.IOException {
        StringBuilder page = new StringBuilder();
        for (int i = 0; i < n && entries.hasNext(); i++) {
            FileStatus entry = (FileStatus) entries.next();
            page.append(entry.getPath().getName() + "/" + entry.isDirectory() + "/");
            page.append(entry.getLen() + "/" + entry.getModificationTime() + "/");
        }
        return page.toString();
    }
}
"""


class StorageFolder:
    """The folder tree at the qualified URI ``root``. All paths are relative to it and treated literally."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._prefix = root.rstrip("/") + "/"

    def pages(
        self, folder: str, size: int
    ) -> Iterator[list[tuple[str, bool, int, int]]]:
        """List a folder in pages of ``size`` entries, each ``(name, is_folder, n_bytes, mtime_ms)``."""
        filesystem, path = self._locate(folder)
        if self._prefix.startswith("viewfs:"):
            # ViewFS returns the whole listing at once, even if the underlying file system supports pagination.
            filesystem, path = self._with_filesystem(filesystem.resolvePath(path))
        entries = filesystem.listStatusIterator(path)
        while page := self._pager.next(entries, size):
            fields = batched(page.split("/")[:-1], 4)
            yield [
                (name, is_folder == "true", int(n_bytes), int(mtime_ms))
                for name, is_folder, n_bytes, mtime_ms in fields
            ]

    def fetch(self, files: DataFrame) -> DataFrame:
        """Stage ``files(file_path, n_bytes)`` in shared scratch storage and return ``file_path`` and ``content``.

        Use this for storage that tasks cannot access from Python. Spark reads the files one page of paths at a
        time. It skips empty files, which need no read, and hidden files, which are read on the driver.
        """
        is_hidden = F.col("file_path").rlike(_HIDDEN_NAME)
        non_empty_files = files.where("n_bytes > 0")
        return union_all(
            [
                files.where("n_bytes = 0").select(
                    "file_path", F.lit(b"").alias("content")
                ),
                materialize_pages(
                    non_empty_files.where(~is_hidden),
                    _FILES_PER_PAGE,
                    self._read_with_spark,
                    CONTENTS,
                ),
                materialize_pages(
                    non_empty_files.where(is_hidden),
                    _FILES_PER_PAGE,
                    self._read_directly,
                    CONTENTS,
                ),
            ]
        )

    def _read_with_spark(self, paths: Sequence[str]) -> Iterator[DataFrame]:
        escaped_paths = [
            _PATTERN_CHARACTER.sub(r"\\\g<0>", self._prefix + path) for path in paths
        ]
        files = self._reading_session.read.load(
            escaped_paths, "binaryFile", recursiveFileLookup=True
        )
        yield files.select(
            F.substr("path", F.lit(len(self._prefix) + 1)).alias("file_path"), "content"
        )

    def _read_directly(self, paths: Sequence[str]) -> Iterator[DataFrame]:
        page, n_bytes = [], 0
        for file_path in paths:
            filesystem, path = self._locate(file_path)
            stream = filesystem.open(path)
            try:
                page.append((file_path, bytes(stream.readAllBytes())))
            finally:
                stream.close()
            n_bytes += len(page[-1][1])
            if n_bytes >= _BYTES_PER_PAGE or file_path == paths[-1]:
                yield literal_frame(self.spark, page, CONTENTS)
                page, n_bytes = [], 0

    def _locate(self, relative_path: str) -> tuple:
        return self._with_filesystem(
            self.spark._jvm.org.apache.hadoop.fs.Path(self._prefix + relative_path)
        )

    def _with_filesystem(self, path) -> tuple:
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @cached_property
    def _reading_session(self) -> SparkSession:
        """A separate session with the caller's settings, such as credentials, plus the small-file overrides."""
        session = self.spark.newSession()
        inherited_conf = session.conf.getAll
        for key, value in (self.spark.conf.getAll | _SMALL_FILE_SETTINGS).items():
            if inherited_conf.get(key) != value:
                # Application-level settings cannot be set on a session, but already apply to all sessions.
                with suppress(AnalysisException):
                    session.conf.set(key, value)
        return session

    @cached_property
    def _pager(self):
        compiler = self.spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(_PAGER)
        return compiler.getClassLoader().loadClass("Pager").newInstance()


def materialize_pages(
    paths: DataFrame,
    batch_size: int,
    fetch_pages: Callable[[Sequence[str]], Iterable[DataFrame]],
    schema: str,
) -> DataFrame:
    """Call ``fetch_pages`` on batches of ``file_path`` values and materialize all pages as one DataFrame.

    Several batches run concurrently. Within a batch, each page is written before the next one is fetched.
    """
    spark = paths.sparkSession
    scratch_path = new_scratch_path(spark, "pages")

    def write_batch(batch: Sequence[str]) -> int:
        n_pages = 0
        for n_pages, page in enumerate(fetch_pages(batch), 1):
            page.write.parquet(f"{scratch_path}/{uuid.uuid4().hex}")
        return n_pages

    batches = batched(
        (path for (path,) in paths.select("file_path").toLocalIterator()), batch_size
    )
    write_groups = (
        [partial(write_batch, batch) for batch in group]
        for group in batched(batches, _PARALLEL_REQUESTS)
    )
    if not sum(sum(run_concurrently(spark, *group)) for group in write_groups):
        return literal_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(scratch_path, recursiveFileLookup=True)
