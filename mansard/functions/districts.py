"""Derive the district join key shared by all datasets.

Sales and social housing use postal codes (75001 to 75020), while population, income, boundaries and
rents use INSEE statistical codes (75101 to 75120). The INSEE code is the common join key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from mansard.functions.text import code_prefix

# Prefix shared by the INSEE codes of the city's districts and census blocks.
INSEE_CODE_PREFIX = "751"
DISTRICT_CODES = tuple(f"{INSEE_CODE_PREFIX}{number:02d}" for number in range(1, 21))

_DISTRICT_NUMBER_PATTERN = "(?:0[1-9]|1[0-9]|20)"


def district_of_postal_code(c: Column) -> Column:
    """Map a leading Paris postal code to its district code, or null. The 16th district also uses 75116."""
    is_paris_code = c.rlike(rf"\A(?:750{_DISTRICT_NUMBER_PATTERN}|75116)")
    return when(is_paris_code, concat(lit(INSEE_CODE_PREFIX), c.substr(4, 2)))


def district_of_statistical_code(c: Column) -> Column:
    """Extract the district prefix from a district, neighbourhood or census block code, or null if it has none."""
    code = c.cast("string")
    return when(
        code.rlike(rf"\A{INSEE_CODE_PREFIX}{_DISTRICT_NUMBER_PATTERN}"),
        code_prefix(code),
    )
