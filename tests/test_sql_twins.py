"""Compare every query that can be expressed in plain SQL with its reference SQL in DuckDB."""

import re

import pytest

from mansard.catalog import all_queries
from mansard.sql_twins import twin_files
from tests.compare import DuckDBClient

QUERIES = all_queries()
CLEAN_TABLES = ("sales", "rents", "social_housing", "population", "income")

# Queries that switch execution strategy when a table or group is large.
SIZE_DEPENDENT_QUERIES = (
    "rolling_price_trend",
    "sales_cube",
    "sale_price_percentile",
    "sales_release_diff",
    "link_addresses_fuzzy",
    "sale_reference_rent",
    "repair_sale_positions",
    "nearest_social_housing",
    "social_units_nearby",
)


@pytest.fixture(scope="module")
def duck(odd_tables):
    return DuckDBClient(odd_tables)


def test_every_sql_file_is_covered():
    included = {
        name
        for file in twin_files().values()
        for name in re.findall(r"@(\w+)", file.read_text("utf-8"))
    }
    assert set(twin_files()) <= {
        *QUERIES,
        *included,
        *(f"clean_{dataset}" for dataset in CLEAN_TABLES),
    }
