import gzip

import pytest
from pyspark.sql import functions as F
from termloom.operators.terms import StopList, count_terms_without_shuffle
from termloom.operators.vectors import build_posting_blocks
from termloom.plans.storage import materialize_with_stats
from termloom.sources import batches
from termloom.sources.batches import BatchLog
from termloom.sources.corpus import CorpusFolder
from termloom.sources.postings import PostingFiles
from tests.compare import assert_same_rows
from tests.support import (
    ZERO_SIZE_LIMITS_CONF,
    SAMPLE_FILES,
    STOP_WORDS,
    configured,
    make_index,
    get_physical_plan,
    rows,
    make_stop_words_df,
    write_files,
)


def test_corpus_folder_reads_all_files_recursively_and_losslessly(spark, tmp_path):
    files = [
        ("top.txt", "at the root"),
        ("a/empty.txt", ""),
        ("a/b/c/top.txt", "\N{ZERO WIDTH NO-BREAK SPACE}marked\r\nlines \n\n"),
        ("a/_underscore", "kept"),
        (".hidden/.dot", "kept too"),
        ("day=1/q+a %20 (v2) [x]*:é.txt", "naïve \N{GUITAR}"),
        ("a/not really.gz", "plain text"),
    ]
    corpus = CorpusFolder(spark, write_files(tmp_path / "my 100% corpus", files))
    expected = [
        (path, path.split("/")[-1], len(text.encode()), text) for path, text in files
    ]
    assert rows(corpus.read()) == sorted(expected)


def test_counts_terms_in_whole_documents_without_shuffle(spark, table):
    documents = table("doc_id string, text string", SAMPLE_FILES)
    assert "Exchange" not in get_physical_plan(
        count_terms_without_shuffle(documents, StopList(make_stop_words_df(spark)), 7)
    )


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert CorpusFolder(spark, str(tmp_path)).read().count() == 0
    with pytest.raises(FileNotFoundError):
        CorpusFolder(spark, str(tmp_path / "missing"))


def test_uncommitted_batch_is_never_read(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with log.writing(0) as batch:
        batch.append("numbers", spark.range(2))
    with pytest.raises(InterruptedError), log.writing(1) as batch:
        batch.append("numbers", spark.range(100, 200))
        raise InterruptedError

    reopened = BatchLog(spark, str(tmp_path))
    assert reopened.finished == [0]
    with reopened.writing(1) as batch:
        batch.append("numbers", spark.range(2, 4))
    assert rows(reopened.read("numbers")) == [(0,), (1,), (2,), (3,)]
    with pytest.raises(FileExistsError), reopened.writing(1):
        pass


def test_read_filters_batches_by_metadata(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    for batch_id in range(2):
        with log.writing(batch_id) as batch:
            batch.notes["first"] = 10 * batch_id
            batch.append("numbers", spark.range(10 * batch_id, 10 * batch_id + 1))
    assert rows(log.read("numbers", noted=lambda metadata: metadata["first"] > 0)) == [
        (10,)
    ]
    assert (
        rows(log.read("numbers", like=spark.range(5), noted=lambda metadata: False))
        == []
    )


def test_merged_increments_are_compacted_periodically(
    spark, table, tmp_path, monkeypatch
):
    def sum_counts(increments):
        return increments.groupBy("key").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(batches, "_MAX_INCREMENTS", 2)
    log = BatchLog(spark, str(tmp_path))
    for batch_id in range(4):
        with log.writing(batch_id) as batch:
            batch.merge(
                "counts",
                table("key int, n bigint", [(-1, 1), (batch_id, 5)]),
                sum_counts,
            )
    assert log.increments("counts") == [2, 3]
    assert rows(sum_counts(log.read("counts"))) == [
        (-1, 4),
        (0, 5),
        (1, 5),
        (2, 5),
        (3, 5),
    ]


def test_inverted_index_lookup_prunes_partitions_and_pushes_down_terms(
    spark, table, tmp_path
):
    files = PostingFiles(str(tmp_path / "index"), n_shards=4)
    files.write(
        build_posting_blocks(make_index(spark, SAMPLE_FILES).vectors(), block_size=3)
    )
    assert PostingFiles.open(spark, files.path) == files
    actual = files.lookup(
        materialize_with_stats(table("term string", [["data"], ["caf"], ["missing"]]))
    )
    assert "PartitionFilters: [shard" in get_physical_plan(
        actual
    ) and "In(term, [caf,data,missing])" in get_physical_plan(actual)
    assert rows(actual, "term", "block", "df", "doc_ids") == [
        ("caf", 0, 1, ["f5.txt"]),
        ("data", 0, 4, ["f1.txt", "f2.txt", "f4.txt"]),
        ("data", 1, 4, ["f6.txt"]),
    ]


def test_posting_blocks_match_with_and_without_broadcast(spark):
    def collect_blocks():
        return build_posting_blocks(
            make_index(spark, SAMPLE_FILES).vectors(), block_size=3
        ).toArrow()

    with configured(spark, ZERO_SIZE_LIMITS_CONF):
        without_broadcast = collect_blocks()
    assert_same_rows(without_broadcast, collect_blocks())
