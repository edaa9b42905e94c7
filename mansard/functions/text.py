"""String cleaning: null tokens, whitespace trimming and address normalization."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    trim,
    upper,
)

# Placeholder strings that spreadsheets and statistics tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Maps street types to the abbreviations used in the sales register.
STREET_TYPE_ABBREVIATIONS = {
    "AVENUE": "AV",
    "BOULEVARD": "BD",
    "IMPASSE": "IMP",
    "PLACE": "PL",
    "ALLEE": "ALL",
}

# Code points whose canonical decomposition can start with an ASCII letter: U+00C0 to U+212B (angstrom sign).
_ACCENTED_RANGE = range(0x00C0, 0x212C)


def nullify_missing_sql(expression: str) -> str:
    """Build a SQL expression that returns null if ``expression`` is in ``NULL_TOKENS``, and its value otherwise.

    Returning SQL lets a wide table be processed in one ``selectExpr`` instead of hundreds of JVM calls.
    """
    quoted_tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"if({expression} IN ({quoted_tokens}), NULL, {expression})"


def trimmed_text(c: Column) -> Column:
    """Cast to string and strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return regexp_replace(c.cast("string"), r"(?U)\A\s+|(?<!\s)\s++\z", "")


def code_prefix(c: Column, n: int = 5) -> Column:
    """Return the first ``n`` characters of an area code, or the whole code if it is shorter."""
    return substring(c, 1, n)


def street_name(c: Column) -> Column:
    """Normalize a street name by uppercasing it and collapsing whitespace. Accents are preserved."""
    return trim(regexp_replace(upper(c), r"\s+", " "))


def address_key(c: Column) -> Column:
    """Normalize an address into a join key, or null if the result is empty.

    The key is uppercase, has no accents or punctuation, and uses abbreviated street types:
    '12, Allée de l'Étang' gives '12 ALL DE L ETANG'.
    """
    unaccented = regexp_replace(
        translate(c, *_build_accent_translation()), r"\p{M}", ""
    )
    key = upper(trim(regexp_replace(unaccented, "[^A-Za-z0-9]+", " ")))
    for street_type, abbreviation in STREET_TYPE_ABBREVIATIONS.items():
        key = regexp_replace(key, rf"\b{street_type}\b", abbreviation)
    return nullif(key, lit(""))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map precomposed characters to their ASCII base letters."""
    base_chars = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
        for code_point in _ACCENTED_RANGE
    }
    accent_map = {
        accented: base
        for accented, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(accent_map), "".join(accent_map.values())
