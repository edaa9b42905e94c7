"""Composite and hash keys for joining or grouping on multiple columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, struct

DIGEST_COLUMNS = ("digest_1", "digest_2")


def null_safe_key(cols: Sequence[str]) -> Column:
    """Combine the columns into a non-null struct key, so that null values match each other in a join.

    If ``cols`` is empty, all rows get the same key.
    """
    return struct(*cols, lit(True).alias("_all"))


def row_digest(cols: Sequence[str]) -> list[Column]:
    """Hash string columns into two 64-bit ``DIGEST_COLUMNS`` that can be shuffled instead of the full row.

    Nulls are hashed as empty strings. The probability of any collision among a trillion distinct rows is about 10^-15.
    """
    hash_inputs = ", ".join(f"coalesce({name}, '')" for name in cols)
    return [
        expr(f"xxhash64({seed}, {hash_inputs}) AS {name}")
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
