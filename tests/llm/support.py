"""Synthetic corpus helpers for testing the corpus operators."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ka lo mi ne su ta ri po ve da zu hé gu fa bo ñi".split()


def words(rng: Random, n_words: int) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, n_words))


def create_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs or plain texts indexed from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_df(spark, pairs, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: lit("clutter") for name in (*names, "odd.name")})


def run_sql(query: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the given tables."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))
