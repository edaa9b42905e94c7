"""Integer bitmaps, at about one bit per value, for filtering a table on the map side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from mansard.operators.columns import quoted

# Each row stores 1,024 consecutive positions as 16 64-bit words, which take about 200 bytes in a broadcast.
POSITIONS_PER_BYTE = 5

_WORDS_PER_BLOCK = 16
_BLOCK_INDEX_SQL = f"_position DIV {_WORDS_PER_BLOCK * 64} AS _block"
_WORD_INDEX_SQL = f"int(_position DIV 64 % {_WORDS_PER_BLOCK})"
_BIT_MASK_SQL = "shiftleft(1L, int(_position % 64))"


def build_bitmap(df: DataFrame, position: Column) -> DataFrame:
    """Build a sparse bitmap of the ``position`` values, which must be non-negative. Empty blocks are not stored."""
    word_exprs = (
        f"bit_or(if({_WORD_INDEX_SQL} = {i}, {_BIT_MASK_SQL}, 0L))"
        for i in range(_WORDS_PER_BLOCK)
    )
    # Repartition first: scattered positions barely combine on the map side, and are smaller to shuffle than blocks.
    positions_df = (
        df.select(position.alias("_position"))
        .selectExpr("*", _BLOCK_INDEX_SQL)
        .repartition("_block")
    )
    return positions_df.groupBy("_block").agg(
        expr(f"array({', '.join(word_exprs)}) AS _words")
    )


def filter_by_bitmap(df: DataFrame, position: Column, bitmap: DataFrame) -> DataFrame:
    """Keep rows whose position is set in a :func:`build_bitmap` result. Broadcast ``bitmap`` to avoid a shuffle."""
    joined_df = (
        df.withColumn("_position", position)
        .selectExpr("*", _BLOCK_INDEX_SQL)
        .join(bitmap, "_block")
    )
    return joined_df.filter(
        f"(_words[{_WORD_INDEX_SQL}] & {_BIT_MASK_SQL}) != 0"
    ).select(*map(quoted, df.columns))
