"""Skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from mansard.operators.bitmaps import build_bitmap, filter_by_bitmap
from mansard.operators.columns import quoted
from mansard.workspace import checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000_000
# The largest Bloom filter whose bitmap fits in a broadcast.
BLOOM_FILTER_BITS = 2**27

_ROW_OVERHEAD = 16


def row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates the uncompressed in-memory size of each row of ``df``."""
    widths_sql = " + ".join(
        _width_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return F.expr(f"{_ROW_OVERHEAD}L + {widths_sql}")


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that sums :func:`row_bytes` over all rows."""
    return zeroifnull(F.sum(row_bytes(df)))


def _width_sql(expr: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        field_widths = [
            _width_sql(f"{expr}.{quoted(field.name)}", field.dataType) for field in kind
        ]
        return " + ".join([str(_ROW_OVERHEAD), *field_widths])
    if isinstance(kind, ArrayType):
        element_width = _width_sql("item", kind.elementType)
        return f"coalesce(aggregate({expr}, {_ROW_OVERHEAD}L, (total, item) -> total + {element_width}), 8)"
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _width_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(kind, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    return "8"


def fits_broadcast(size: int) -> bool:
    """Return whether a table of ``size`` bytes is within the broadcast threshold."""
    return size <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    lookup_size: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` table that has one narrow row per key.

    The lookup is checkpointed and measured first, unless the caller has done so and passes ``lookup_size``.
    A small lookup is broadcast. For a large one, only the entries for the ``HOT_KEYS`` most frequent keys are
    broadcast, so every shuffled key accounts for less than 1 / ``HOT_KEYS`` of the rows.
    That path scans ``rows`` three times, so it should be cheap to recompute. For an inner join, a Bloom filter on
    the lookup's keys drops most unmatched rows before the shuffle.
    """
    keys = list(on)
    if lookup_size is None:
        lookup, metrics = checkpoint_with_metrics(lookup, size=size_in_bytes(lookup))
        lookup_size = metrics["size"]
    if fits_broadcast(lookup_size):
        return rows.join(broadcast(lookup), keys, how)

    if how == "inner":
        rows = _bloom_prefilter(rows, lookup, keys, min(lookup_size, BLOOM_FILTER_BITS))
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_hot_rows"))
    hot_keys = broadcast(
        checkpoint(key_counts.orderBy(desc("_hot_rows")).limit(HOT_KEYS))
    )
    flagged_df = rows.join(hot_keys, keys, "left")
    # Null keys never match, even against the hot keys, but a shuffle would send them all to one task.
    is_hot_or_null = isnotnull("_hot_rows") | F.expr(
        " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    )
    hot_df = flagged_df.filter(is_hot_or_null).join(
        broadcast(lookup.join(hot_keys, keys, "left_semi")), keys, how
    )
    cold_df = flagged_df.filter(~is_hot_or_null).join(lookup.hint("merge"), keys, how)
    return hot_df.unionByName(cold_df).drop("_hot_rows")


def _bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], n_bits: int
) -> DataFrame:
    """Keep rows with a key in ``lookup``, plus false positives. No-op if key types differ, as their hashes would too."""
    key_cols = [quoted(key) for key in keys]
    if rows.select(key_cols).dtypes != lookup.select(key_cols).dtypes:
        return rows
    bit_position = pmod(xxhash64(*key_cols), lit(n_bits))
    return filter_by_bitmap(
        rows, bit_position, broadcast(checkpoint(build_bitmap(lookup, bit_position)))
    )


def join_wide(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    counted: Sequence[str] | None = None,
) -> DataFrame:
    """Left join like :func:`join_lookup`, for ``rows`` that are expensive to scan and may contain exact duplicates.

    ``rows`` is scanned in full only once. If the lookup is too large to broadcast, hot keys are salted.
    """
    lookup, metrics = checkpoint_with_metrics(lookup, size=size_in_bytes(lookup))
    if fits_broadcast(metrics["size"]):
        return rows.join(broadcast(lookup), list(on), "left")
    return join_salted(
        rows, lookup, on, "left", counted=counted, spread=spark_partition_id()
    )


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    counted: Sequence[str] | None = None,
    spread: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a table of any size, salting hot keys to spread them over several tasks.

    Keys with more than ``ROWS_PER_SALT`` rows get a salt derived from the integer ``spread``, and only their matches
    in ``other`` are replicated for each salt. The default, a row hash, suits distinct rows. ``rows`` is scanned
    twice, but the first scan reads only the ``counted`` key columns, which default to all join keys.
    """
    keys = list(counted or on)
    salt_counts = rows.groupBy(*keys).agg(
        F.expr(f"int(ceil(count(*) / {ROWS_PER_SALT})) AS _shares")
    )
    hot_keys, metrics = checkpoint_with_metrics(
        salt_counts.filter("_shares > 1").orderBy(desc("_shares")).limit(HOT_KEYS)
    )
    if not metrics["rows"]:
        return rows.join(other.hint("merge"), list(on), how)

    n_salts = coalesce("_shares", lit(1))
    salt = pmod(F.hash(*rows.columns) if spread is None else spread, n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_df = (
        rows.join(broadcast(hot_keys), keys, "left")
        .withColumn("_salt", salt)
        .drop("_shares")
    )
    replicated_df = (
        other.join(broadcast(hot_keys), keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_shares")
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
