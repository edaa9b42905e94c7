"""Sample corpus fixtures, including plain rows for the brute-force reference implementations."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

pytest.register_assert_rewrite("tests.llm.corpora")


@pytest.fixture(scope="session")
def sample_rows(medium_tables: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    ]


@pytest.fixture(scope="session")
def large_tables(medium_tables: str) -> str:
    return str(Path(medium_tables).with_name("sf0.1"))
