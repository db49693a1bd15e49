import pytest

from termloom.llm import queries
from termloom.llm.tables import read_table

INPUT_TABLE_BY_QUERY = {
    queries.personal_data: "documents",
    queries.benchmark_leaks: "documents",
    queries.quality_scores: "documents",
    queries.source_mixture: "documents",
    queries.near_copy_classes: "documents",
    queries.exact_copy_groups: "documents",
    queries.repeated_passages: "documents",
    queries.url_verdicts: "pages",
    queries.page_texts: "pages",
}


@pytest.mark.parametrize("folder", ["odd"], indirect=True)
@pytest.mark.parametrize("query", INPUT_TABLE_BY_QUERY)
def test_query_preserves_row_count_on_edge_case_data(spark, folder, query):
    assert (
        query(spark, str(folder)).toArrow().num_rows
        == read_table(spark, str(folder), INPUT_TABLE_BY_QUERY[query]).count()
    )
