"""Synthetic text generators and helpers for the corpus operator tests."""

import random
from contextlib import AbstractContextManager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from termloom.llm.tables import SCHEMAS
from termloom.settings import BROADCAST_LIMIT
from tests.support import configured

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ko mi tu ren sal vé do lin gra the an er ü pos ti".split()


def words(chance: random.Random, n: int) -> list[str]:
    """Generate ``n`` synthetic words."""
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4))) for _ in range(n)
    ]


def prose(chance: random.Random, n: int) -> str:
    """Generate a synthetic sentence of ``n`` words."""
    return " ".join(words(chance, n)).capitalize() + "."


def edited(chance: random.Random, original: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``original`` with ``n_edits`` random word substitutions, insertions or deletions."""
    edited_words = list(original)
    for _ in range(n_edits):
        position = chance.randrange(len(edited_words))
        new_word = f"edit{chance.randrange(10**6)}"
        edited_words[position : position + 1] = chance.choice(
            [[new_word], [new_word, edited_words[position]], []]
        )
    return edited_words


def read_rows(folder: Path, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``folder`` as row tuples."""
    return list(
        zip(
            *pq.read_table(folder / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(statement: str, folder: Path) -> pa.Table:
    """Run a DuckDB statement against the corpus tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def override_broadcast_limit(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager:
    """Return a context manager that caps broadcasts at ``n_bytes`` and disables automatic broadcast joins."""
    return configured(
        spark,
        {BROADCAST_LIMIT: str(n_bytes), "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
