"""An exact similarity join for a Levenshtein distance of two, without comparing all pairs.

A text is cut into five segments. Two edits touch at most two of them, so the other three appear unchanged in
any close text: those before the edits at its start, those after at its end, and those between shifted by at
most one place. Both sides are keyed by such remainders and meet in an equi-join. Three fifths of a text must
agree, so a shared word such as 'RUE' does not make two addresses candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from mansard.operators.joins import join_salted

_PROBES_PER_TASK = 20_000
_N_SEGMENTS = 5
_EDITED_SEGMENT_PAIRS = tuple(combinations(range(_N_SEGMENTS), 2))


def pairs_within_two_edits(
    probes: DataFrame, texts: DataFrame, keys: Sequence[str], col: str
) -> DataFrame:
    """Every probe with every ``match`` among the texts that has equal keys and an ``edit_distance`` of at most 2.

    Both tables hold ``keys`` and ``col``, without repeats. The probes are read three times and have seven times
    as many signatures, so they should be stored, and be the smaller table.
    """
    # Partitions are sized by their bytes, which says nothing of the work that the signatures will be.
    probes = probes.repartition(probes.count() // _PROBES_PER_TASK + 1, *keys, col)
    stored = _signatures(
        texts,
        keys,
        col,
        ((first, second, 0, 0) for first, second in _EDITED_SEGMENT_PAIRS),
    )
    sought = _signatures(probes, keys, col, _possible_edits())
    candidates = join_salted(
        sought, stored.withColumnRenamed(col, "match"), [*keys, "_signature"]
    )
    close = candidates.select(
        *keys, col, "match", levenshtein(col, "match", 2).alias("edit_distance")
    )
    return close.filter("edit_distance >= 0").distinct()


def _possible_edits() -> set[tuple[int, int, int, int]]:
    """The two edited segments, how far the text between them has moved, and how much longer the probe is."""
    return {
        (first, second, 0 if second == first + 1 else shift, shift + further)
        for (first, second), shift, further in product(
            _EDITED_SEGMENT_PAIRS, (-1, 0, 1), (-1, 0, 1)
        )
    }


def _signatures(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    edits: Iterable[tuple[int, int, int, int]],
) -> DataFrame:
    """One row per text and edit, with a hash of the unedited text's length and of its three other segments."""
    cases = ", ".join(f"struct{edit}" for edit in sorted(edits))
    cuts = df.selectExpr(
        *keys, col, f"inline(array({cases})) AS (i, j, shift, growth)"
    ).selectExpr(
        "*",
        f"length({col}) - growth AS n",
        f"int(n * i DIV {_N_SEGMENTS}) AS head_end",
        f"int(n * (i + 1) DIV {_N_SEGMENTS}) AS middle_start",
        f"int(n * j DIV {_N_SEGMENTS}) AS middle_end",
        f"int(n * (j + 1) DIV {_N_SEGMENTS}) AS tail_start",
    )
    middle = f"substring({col}, middle_start + shift + 1, middle_end - middle_start)"
    return cuts.selectExpr(
        *keys,
        col,
        f"xxhash64(n, i, j, left({col}, head_end), {middle}, right({col}, n - tail_start)) AS _signature",
    )
