"""The keyword search job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.weights import validate_scheme
from termloom.jobs.ingest import index_folder
from termloom.plans.storage import materialize
from termloom.search.single import top_documents_by_scheme, with_report_line
from termloom.sources.filesystem import require_path_absent
from termloom.sources.lines import read_query
from termloom.sources.reports import write_report


def search_folder(
    spark: SparkSession,
    query_file: str,
    stop_list: str,
    folder: str,
    output: str,
    *,
    n: int = 10,
    scheme: str | Sequence[str] = "tfidf",
    normalize: bool = False,
    manifest: str | None = None,
) -> DataFrame:
    """Search ``folder`` for a query and write the ``n`` most relevant documents to ``output``.

    With multiple schemes, the folder is read once and each scheme is written to its own subfolder of
    ``output``. Fails if ``output`` already exists. Returns ``scheme``, ``rank``, ``doc_id``, ``score``
    and the ``report_line`` that was written.
    """
    output_paths = (
        {scheme: output}
        if isinstance(scheme, str)
        else {name: f"{output}/{name}" for name in scheme}
    )
    for name in output_paths:
        validate_scheme(name)
    require_path_absent(spark, output)
    query = read_query(spark, query_file)
    index = index_folder(spark, folder, stop_list, manifest)
    report = materialize(
        with_report_line(
            top_documents_by_scheme(index, query, list(output_paths), n, normalize)
        )
    )
    for name, path in output_paths.items():
        write_report(report.where(report.scheme == name), path)
    return report
