"""End-to-end job tests, from synthetic input files to written output."""

import gzip
from datetime import datetime

import pytest

from termloom.__main__ import main
from termloom.functions.distances import METRICS
from termloom.jobs.ranking import rank_products
from termloom.jobs.search import search_folder
from termloom.operators.records import BadRecordsError
from termloom.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import SAMPLE_FILES, STOP_WORDS, rows, write_files


@pytest.fixture
def at(tmp_path):
    """Write the input files and return a function that resolves names to paths under tmp_path."""

    def make_reviews_jsonl(*pairs):
        return "".join(
            f'{{"reviewerID": "{reviewer_id}", "asin": "{asin}"}}\n'
            for asin, reviewer_id in pairs
        )

    write_files(
        tmp_path,
        [
            ("reviews/b.json", make_reviews_jsonl("A1", "B1", "D1", "D2", "D3")),
            (
                "metadata/m.json",
                "{'asin': 'A', 'price': 19.5}\n{'asin': 'B'}\n{'asin': 'B', 'price': 4}\n",
            ),
            ("query.txt", "spark, data\nGuitar missing spark\n"),
            ("stop.txt", "\n".join(STOP_WORDS)),
            *((f"docs/{len(text)}/{name}", text) for name, text in SAMPLE_FILES),
        ],
    )
    (tmp_path / "reviews/a.json.gz").write_bytes(
        gzip.compress(make_reviews_jsonl("B1", "B2").encode())
    )
    return lambda *names: [str(tmp_path / name) for name in names]


def read_report_lines(output_dir) -> list[str]:
    (part_file,) = output_dir.glob("part-*")
    return part_file.read_text().splitlines()


def test_rank_cli_writes_report_and_refuses_overwrite(spark, at, tmp_path):
    main(["rank", *at("reviews", "metadata", "out")])
    assert read_report_lines(tmp_path / "out") == [
        "<B> <2> <[4.0, 'N/A']>",
        "<A> <1> <[19.5]>",
    ]
    with pytest.raises(FileExistsError):
        main(["rank", *at("reviews", "metadata", "out")])


def test_malformed_record_fails_ranking_unless_quarantined(spark, at, tmp_path):
    (tmp_path / "reviews/c.json").write_text('{"asin": "A", "reviewerID": "cut of')
    with pytest.raises(BadRecordsError, match="c.json"):
        rank_products(spark, *at("reviews", "metadata", "out"))
    assert not (tmp_path / "out").exists()

    (quarantine_path,) = at("bad")
    rank_products(
        spark, *at("reviews", "metadata", "out"), n=1, quarantine=quarantine_path
    )
    assert read_report_lines(tmp_path / "out") == ["<B> <2> <[4.0, 'N/A']>"]
    quarantined_rows = rows(
        spark.read.parquet(quarantine_path), "dataset", "source_file", "reason"
    )
    assert quarantined_rows == [("reviews", "c.json", "malformed")]


def test_search_cli_writes_report_and_refuses_overwrite(spark, at, tmp_path):
    main(
        [
            "search",
            *at("query.txt", "stop.txt", "docs", "out"),
            "-n",
            "3",
            "--scheme",
            "df_floor",
        ]
    )
    expected = [
        "<f1.txt> <0.707106781>",
        "<f2.txt> <0.500000000>",
        "<f3.txt> <0.000000000>",
    ]
    assert read_report_lines(tmp_path / "out") == expected
    with pytest.raises(FileExistsError):
        search_folder(spark, *at("query.txt", "stop.txt", "docs", "out"))


def test_weights_account_for_empty_files_and_duplicate_file_names(spark, at, tmp_path):
    extra_files = [("empty.txt", ""), ("f1.txt", "more data")]
    write_files(tmp_path / "docs", extra_files)
    report = search_folder(
        spark, *at("query.txt", "stop.txt", "docs", "out"), scheme=["tfidf", "df"]
    )
    query = {"spark": 0.5**0.5, "data": 0.5**0.5}
    vectors = brute_force.unit_vectors(SAMPLE_FILES + extra_files, STOP_WORDS)
    expected = {
        doc_id: brute_force.dot(vector, query) for doc_id, vector in vectors.items()
    }
    assert dict(
        rows(report.where("scheme = 'tfidf'"), "doc_id", "score")
    ) == pytest.approx(expected)
    assert len(read_report_lines(tmp_path / "out/df")) == 6


def test_clustering_writes_every_iteration_and_overwrites_only_its_own_files(
    spark, at, tmp_path
):
    write_files(
        tmp_path / "out", [("Euclidean_k2_iter0.txt", "stale"), ("notes.txt", "mine")]
    )
    main(["cluster", *at("stop.txt", "docs", "out"), "--ks", "2", "3"])

    expected = {"notes.txt": "mine"}
    for metric, k in ((metric, k) for metric in METRICS for k in (2, 3)):
        history, _ = brute_force.kmeans(
            brute_force.unit_vectors(SAMPLE_FILES, STOP_WORDS), metric, k
        )
        for iteration, assignments in enumerate(history):
            members = brute_force.groups(assignments)
            lines = (
                f"group_{cluster} : {sorted(members[cluster])}\n"
                for cluster in range(k)
            )
            expected[f"{metric}_k{k}_iter{iteration}.txt"] = "".join(lines)
    assert {
        path.name: path.read_text() for path in (tmp_path / "out").iterdir()
    } == expected


def test_refreshed_index_search_matches_updated_folder_search(
    spark, table, at, tmp_path
):
    changes = [(1, "f1.txt", "delete", None), (2, "new.txt", "put", "spark guitar")]
    timestamped_changes = [(*change, datetime(2025, 1, 1)) for change in changes]
    table(SCHEMAS["corpus_changes"], timestamped_changes).write.parquet(*at("changes"))
    table(SCHEMAS["corpus_files"], SAMPLE_FILES).write.parquet(*at("files"))
    main(["create-index", *at("files", "stop.txt", "store")])
    main(["refresh-index", *at("changes", "store"), "--compact"])
    main(["search-index", *at("query.txt", "store", "from index")])

    write_files(tmp_path / "changed", [*SAMPLE_FILES[1:], ("new.txt", "spark guitar")])
    expected = search_folder(
        spark, *at("query.txt", "stop.txt", "changed", "from folder")
    )
    (report,) = (tmp_path / "from index").glob("part-*")
    assert report.read_text().splitlines() == [
        line for _, line in rows(expected, "rank", "report_line")
    ]
