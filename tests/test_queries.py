"""Check that every query with reference SQL returns the same rows as that SQL does in DuckDB.

Both run on the smallest tables, extended with synthetic edge-case rows.
"""

import importlib
import math
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import termloom.queries
from termloom.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, run_sql
from tests.support import get_physical_plan

NEW_YEAR = datetime(2024, 1, 1)
A_WEEK_ON = datetime(2024, 1, 8)

EDGE_CASE_ROWS = {
    "review_lines": [
        (-1, "odd.json", "  "),
        (-2, "odd.json", '{"asin": 7, "reviewerID": "u"}'),
        (
            -3,
            "odd.json",
            '{"asin": "", "reviewerID": "", "overall": "5", "unixReviewTime": 1.5}',
        ),
        (-4, "odd.json", '{"asin": "A", "reviewerID": "u"} trailing'),
    ],
    "metadata_lines": [
        (-1, "odd.json", "{'asin': '', 'price': 0}"),
        (-2, "odd.json", "{'asin': '', 'price': '1'}"),
    ],
    "reviews": [
        *[(-1, "", "", math.nan, "", NEW_YEAR, A_WEEK_ON)] * 2,
        (-2, "anonymous", None, None, "dristetra", None, NEW_YEAR),
        (-3, None, None, None, None, None, NEW_YEAR),
        (-4, "wordless", "", 5.0, None, A_WEEK_ON, NEW_YEAR),
    ],
    "products": [
        ("", None, None, None, None),
        ("", 0.0, "", "", ""),
        ("anonymous", 1.0, None, "b", None),
        (None, None, None, None, None),
    ],
    "corpus_files": [
        (
            "rootless",
            "mela\N{ARABIC-INDIC DIGIT THREE},5 \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}T",
        ),
        ("a/b/rootless", "mela dristetra"),
        ("a/\N{GUITAR}", "botawam"),
        ("a/\N{FULLWIDTH TILDE}", "botawam"),
        ("a/empty", ""),
    ],
    "corpus_changes": [
        (-1, "rootless", "delete", "text of a deletion", NEW_YEAR),
        *[(-2, "a/new", "Delete", "lobrafo", NEW_YEAR)] * 2,
        (-3, "a/new", "put", None, NEW_YEAR),
    ],
    "saved_queries": [(-1, "botawam"), (-2, "-- ?")],
    "doc_pairs": [
        (-1, None, None),
        (-2, "empty", "rootless"),
        (-3, "rootless", "rootless"),
    ],
    "doc_topics": [("rootless", None, False), ("rootless", "", True)],
    "relevance_labels": [
        (-1, "\N{GUITAR}", 2, False),
        (-1, "rootless", -1, True),
        (-9, "rootless", 3, False),
    ],
    "documents": [(-1, None), (-2, "erin erin")],
    "embeddings": [
        (-1, None),
        (-2, []),
        (-3, [0.0]),
        (-4, [1.0, None]),
        (-5, [math.inf]),
        (-6, [0.5]),
    ],
}


def collect_queries_with_sql() -> dict:
    """Map each query name to its function and the reference SQL from the same module."""
    modules = pkgutil.iter_modules(termloom.queries.__path__, "termloom.queries.")
    return {
        name: (query, getattr(module, f"{name.upper()}_SQL"))
        for module in (
            importlib.import_module(module_info.name) for module_info in modules
        )
        for name, query in vars(module).items()
        if hasattr(module, f"{name.upper()}_SQL")
    }


QUERIES = collect_queries_with_sql()


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        base_table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        extra_rows = [
            dict(zip(base_table.column_names, row))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        extended_table = pa.concat_tables(
            [base_table, pa.Table.from_pylist(extra_rows, base_table.schema)]
        )
        pq.write_table(extended_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since one query on tables this small leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES[name][0](spark, folder)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in (item.callspec.params["name"] for item in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folder, name):
    actual, plan = results[name].result()
    assert_same_rows(actual, run_sql(QUERIES[name][1], folder))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
