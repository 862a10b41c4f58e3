from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from jobtriage.llm.queries import get_report_sql
from jobtriage.sources.storage import Scratch, get_checkpoint_folder


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample(sample_tables):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda table: pq.read_table(f"{sample_tables}/{table}.parquet").to_pylist()


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def left_behind(spark):
    """Return a function that lists data files added to the shared checkpoint folder since the test began."""
    folder = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_files = set(folder.rglob("part-*"))
    return lambda: set(folder.rglob("part-*")) - existing_files


@pytest.fixture
def documents(spark):
    """Return a factory for `(doc_id, text)` DataFrames. Texts without an ID use their zero-based index."""

    def make_documents(rows):
        rows = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make_documents


@pytest.fixture
def embeddings(spark):
    """Return a factory for `(vec_id, embedding, label)` DataFrames.

    Extra columns deliberately collide with the operators' internal column names.
    """

    def make_embeddings(rows, label_type="int"):
        df = spark.createDataFrame(
            rows, f"vec_id long, embedding array<double>, label {label_type}"
        )
        return df.selectExpr(
            "*", "'x' AS code", "'x' AS score", "'x' AS contest", "'x' AS vector"
        )

    return make_embeddings


@pytest.fixture(scope="session")
def stated_in_sql(sample_tables):
    """Yield a function that runs a report's SQL on the sample embeddings and returns the sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_tables}/embeddings.parquet'"
        )
        yield lambda report: sorted(
            connection.sql(get_report_sql(report.__name__)).fetchall()
        )
