"""Run a predefined query as a job."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termloom import queries
from termloom.sources.filesystem import require_path_absent
from termloom.sources.tables import write_table

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find the public functions in :mod:`termloom.queries` that build a DataFrame from a folder of tables."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), _is_query
        )
    }


def run_query(spark: SparkSession, name: str, tables: str, output: str) -> DataFrame:
    """Run a predefined query over a folder of Parquet ``tables`` and write the result to ``output``.

    Fails if ``output`` already exists.
    """
    available_queries = discover_queries()
    if name not in available_queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(available_queries))}"
        )
    require_path_absent(spark, output)
    return write_table(available_queries[name](spark, tables), output)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "sf_dir"]
        and signature.return_annotation is DataFrame
    )
