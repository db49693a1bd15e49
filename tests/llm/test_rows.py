from pyspark.sql import functions as F

from termloom.llm.columns import text_tag
from termloom.llm.rows import filter_kept_documents
from tests.llm.support import DOCUMENTS_SCHEMA, override_broadcast_limit
from tests.support import get_physical_plan, rows


def test_kept_rows_are_unchanged_when_dropped_keys_exceed_broadcast_limit(spark, table):
    unique_rows = [(None, None, True), (None, "no id", False)] + [
        (n, f"text {n}", n % 3 > 0) for n in range(3000)
    ]
    duplicate_rows = [(doc_id, text, False) for doc_id, text, _ in unique_rows[::5]]
    documents = table(f"{DOCUMENTS_SCHEMA}, kept boolean", unique_rows + duplicate_rows)
    decisions = documents.select("doc_id", text_tag().alias("text_tag"), "kept")
    documents = documents.drop("kept").withColumns(
        {"_block": F.lit(7), "key": F.create_map(F.lit("m"), F.lit(1))}
    )
    with override_broadcast_limit(spark, 5_000):
        result = filter_kept_documents(documents, decisions)
        assert result.dtypes == documents.dtypes and "_bits" in get_physical_plan(
            result
        )
        assert rows(result, "doc_id", "text", "_block") == [
            (doc_id, text, 7) for doc_id, text, is_kept in unique_rows if is_kept
        ]
