"""Recovery of rejected register lines through more lenient parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, initcap, lit, regexp_replace, replace, when

from mansard.cleaning.sales import clean_sales, with_cleaning_outcome
from mansard.functions.text import trimmed_text

_UNIT_SUFFIX_PATTERN = r"(?:€|m²|m2)\z"
# A space, a no-break space or a narrow no-break space.
_GROUP_SEPARATOR = r"[ \x{A0}\x{202F}]"
_SPACE_THOUSANDS_PATTERN = (
    rf"\A[1-9][0-9]{{0,2}}(?:{_GROUP_SEPARATOR}[0-9]{{3}}){{1,4}}(?:[.,][0-9]+)?\z"
)
# Dots count as thousands separators only before a decimal comma; '1.234' alone could be a decimal.
_DOT_THOUSANDS_PATTERN = r"\A[1-9][0-9]{0,2}(?:\.[0-9]{3}){1,4},[0-9]+\z"


def recover_rejected_sales(lines: DataFrame) -> DataFrame:
    """Return the lines rejected only for their formatting as clean sales, with the reason in ``rejected_as``.

    Normalizes case and padding in the nature and type, and strips units and thousands separators from price and area.
    Nothing is imputed and all cleaning rules still apply, so the result can be appended to the clean sales.
    """
    rejected = with_cleaning_outcome(lines).filter(
        ~col("outcome").isin("kept", "no_year")
    )
    categories = {
        name: initcap(trimmed_text(col(name)))
        for name in ("nature_mutation", "type_local")
    }
    amounts = {
        name: _normalize_amount(col(name))
        for name in ("valeur_fonciere", "surface_reelle_bati")
    }
    recovered = clean_sales(
        rejected.withColumns({**categories, **amounts}), carry=["outcome"]
    )
    return recovered.withColumn("rejected_as", col("outcome")).drop("outcome")


def _normalize_amount(column: Column) -> Column:
    amount = trimmed_text(
        regexp_replace(trimmed_text(column), _UNIT_SUFFIX_PATTERN, "")
    )
    return (
        when(
            amount.rlike(_SPACE_THOUSANDS_PATTERN),
            regexp_replace(amount, _GROUP_SEPARATOR, ""),
        )
        .when(amount.rlike(_DOT_THOUSANDS_PATTERN), replace(amount, lit(".")))
        .otherwise(amount)
    )
