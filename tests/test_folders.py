"""Tests for remote folders, manifests, and change detection between folder snapshots."""

import hashlib
import os
import uuid
from datetime import datetime

import pytest

from termloom.__main__ import main
from termloom.operators.incremental import IndexStore
from termloom.sources import stores
from termloom.sources.changes import detect_folder_changes
from termloom.sources.corpus import CorpusFolder
from termloom.sources.filesystem import is_arrow_accessible
from tests.support import SAMPLE_FILES, STOP_WORDS, make_index, rows, write_files

MANIFEST_SCHEMA = "file_path string, n_bytes bigint"
EDGE_CASE_FILES = [
    ("top.txt", "at the root"),
    ("a/empty.txt", ""),
    ("a/b/c/top.txt", "\N{ZERO WIDTH NO-BREAK SPACE}marked\r\nlines \n\n"),
    ("a/_underscore", "kept"),
    ("a/half._COPYING_", "kept as well"),
    (".hidden/.dot", "kept too"),
    ("_hidden/plain", "and this"),
    ("day=1/q+a %20 (v2) [x]{y,z}*?.txt", "naïve \N{GUITAR}"),
    ("a/not really.gz", "plain text"),
]


@pytest.fixture
def remote(spark, tmp_path):
    """Provide a factory that writes files and returns a folder URI that only Hadoop file systems can open."""

    def mount(files) -> str:
        name = f"m{uuid.uuid4().hex}"
        write_files(tmp_path / name / "my corpus", files)
        (tmp_path / name / "my corpus").mkdir(parents=True, exist_ok=True)
        spark._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.{name}.link./data", (tmp_path / name).as_uri()
        )
        return f"viewfs://{name}/data/my corpus"

    return mount


def test_remote_read_preserves_all_files_and_contents(spark, remote, monkeypatch):
    monkeypatch.setattr(stores, "_FILES_PER_PAGE", 2)
    monkeypatch.setattr(stores, "_BYTES_PER_PAGE", 5)
    folder = remote(EDGE_CASE_FILES)
    assert not is_arrow_accessible(folder)
    corpus = CorpusFolder(spark, folder)
    assert rows(corpus.read(), "file_path", "file_text") == sorted(EDGE_CASE_FILES)
    checksums = [
        (path, len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        for path, text in EDGE_CASE_FILES
    ]
    assert rows(corpus.checksums()) == sorted(checksums)


def test_remote_and_local_listings_match(spark, remote, tmp_path):
    folder = remote(EDGE_CASE_FILES)
    (local_folder,) = tmp_path.glob("*/my corpus")
    assert rows(CorpusFolder(spark, folder).listing) == rows(
        CorpusFolder(spark, str(local_folder)).listing
    )


def test_empty_remote_folder_has_no_files_and_missing_folder_raises(spark, remote):
    folder = remote([])
    assert CorpusFolder(spark, folder).read().count() == 0
    with pytest.raises(FileNotFoundError):
        CorpusFolder(spark, f"{folder}/missing")


def test_manifest_replaces_directory_listing(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr("termloom.sources.corpus.list_tree", None)
    folder = write_files(
        tmp_path,
        [("a/one", "1"), ("a/empty", ""), ("a/..two", "22"), ("unnamed", "left out")],
    )
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 1, 2)
    entries = [
        ("a/", 0, old_ts),
        ("a/one", 7, old_ts),
        ("a/one", 1, new_ts),
        ("a/empty", 0, None),
        ("a/..two", 2, old_ts),
    ]
    corpus = CorpusFolder(
        spark, folder, table(f"{MANIFEST_SCHEMA}, modified_at timestamp_ntz", entries)
    )
    assert corpus.n_files == 3
    assert rows(corpus.listing, "file_path", "n_bytes") == [
        ("a/..two", 2),
        ("a/empty", 0),
        ("a/one", 1),
    ]
    assert rows(corpus.read(), "file_text") == [("",), ("1",), ("22",)]


def test_manifest_rejects_path_traversal_and_invalid_entries(spark, table, tmp_path):
    invalid_entries = [
        ("../up", 1),
        ("/absolute", 1),
        ("a/../../up", 1),
        ("a//b", 1),
        ("", 1),
        (None, 1),
        ("c", None),
        ("d", -1),
    ]
    with pytest.raises(ValueError, match="8 unusable"):
        CorpusFolder(
            spark,
            str(tmp_path),
            table(MANIFEST_SCHEMA, [*invalid_entries, ("fine", 1)]),
        )


def test_reads_only_files_with_changed_metadata_and_reports_only_content_changes(
    spark, tmp_path
):
    names = ["same", "touched", "rewritten", "emptied", "deleted", "disguised"]
    folder = write_files(tmp_path, [(name, "old") for name in names])
    for name in names:
        os.utime(tmp_path / name, (1_000, 1_000))
    old_manifest = CorpusFolder(spark, folder).manifest().checkpoint()

    updates = {
        "touched": "old",
        "rewritten": "new",
        "emptied": "",
        "a/new": "",
        "disguised": "new",
    }
    write_files(tmp_path, updates.items())
    os.utime(tmp_path / "disguised", (1_000, 1_000))
    (tmp_path / "deleted").unlink()
    change_ts = datetime(2025, 3, 4, 5, 6)
    result = detect_folder_changes(CorpusFolder(spark, folder), old_manifest, change_ts)
    assert rows(result.changes.drop("change_id")) == [
        ("a/new", "put", "", change_ts),
        ("deleted", "delete", None, change_ts),
        ("emptied", "put", "", change_ts),
        ("rewritten", "put", "new", change_ts),
    ]
    rerun = detect_folder_changes(
        CorpusFolder(spark, folder), result.manifest, change_ts
    )
    assert rerun.changes.isEmpty() and rows(rerun.manifest) == rows(result.manifest)


def test_cli_refreshes_stored_index_from_folder_changes(spark, tmp_path):
    folder = write_files(tmp_path / "corpus", SAMPLE_FILES)
    stop_words_path = write_files(
        tmp_path / "stop", [("words.txt", "\n".join(STOP_WORDS))]
    )
    old_manifest, new_manifest, documents_path, store_path, changes_path = (
        str(tmp_path / name) for name in "abcde"
    )
    main(["list-corpus", folder, old_manifest])
    main(["ingest-corpus", folder, documents_path, "--manifest", old_manifest])
    main(["create-index", documents_path, stop_words_path, store_path])

    current_files = [("f1.txt", "guitar data"), ("f8.txt", "spark"), *SAMPLE_FILES[2:]]
    write_files(tmp_path / "corpus", current_files[:2])
    (tmp_path / "corpus" / "f2.txt").unlink()
    main(["detect-changes", folder, old_manifest, changes_path, new_manifest])
    main(["refresh-index", changes_path, store_path])
    index = IndexStore(spark, store_path).open()
    assert (index.n_files, rows(index.postings)) == (
        7,
        rows(make_index(spark, current_files).postings),
    )


def test_remote_read_batches_multiple_files_per_task(spark, remote):
    corpus = CorpusFolder(spark, remote([(f"{n}.txt", "text") for n in range(300)]))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
    try:
        assert corpus.read().where("file_text = 'text'").count() == 300
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) < 100


def test_remote_read_succeeds_when_setting_cannot_be_propagated(
    spark, remote, monkeypatch
):
    monkeypatch.setitem(
        stores._SMALL_FILE_SETTINGS, "spark.checkpoint.dir", "elsewhere"
    )
    assert rows(
        CorpusFolder(spark, remote([("a.txt", "text")])).read(), "file_text"
    ) == [("text",)]
