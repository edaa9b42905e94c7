"""Sampling a corpus so that its tokens meet target shares of source, language and topic at once.

The documents are reduced to cells, one per combination of values. Iterative proportional fitting (raking) scales
the cells to one dimension's targets after another, until all hold. Of all mixes that meet the targets, this gives
the one closest to the corpus in relative entropy. Built-in functions only; the cells never leave the cluster.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from mansard.llm.documents import unwrap_rows, deterministic_uniform
from mansard.llm.lambdas import let
from mansard.operators.columns import quoted
from mansard.operators.joins import join_lookup, size_in_bytes
from mansard.workspace import (
    ScratchSpace,
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
)

UNKNOWN_CATEGORY = "unknown"
# Up to so many cells are swept many times by one job, which spares a small table a job for every sweep.
CELLS_IN_ONE_ROW = 50_000

_CELLS_PER_TASK = 1_000_000
_INITIAL_SWEEPS = 64
_CELL_SWEEPS_PER_JOB = 20_000_000
_ROUNDING_TOLERANCE = 1e-13
_MARGIN_LINK_TYPE = "struct<leader: int, members: array<int>, target: double>"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperedTarget:
    """Target weights that are each value's tokens to a power: 1 keeps the natural shares, and 0 makes them equal.

    Values with less than the ``negligible`` share of the tokens are pooled and tempered as one. If even the pool is
    negligible, it keeps its natural share, so a stray value is not blown up. ``within`` names an earlier dimension,
    inside each value of which the tempering is done; the two sets of targets then cannot contradict each other.
    """

    exponent: float
    negligible: float = 0.005
    within: str | None = None


# Weights by value are scaled to sum to 1 over the values that can be drawn. An unlisted value has weight 0.
Target = Mapping[str, float] | TemperedTarget

# Evens out sources strongly, languages less and each language's topics a little.
BALANCED_TARGETS: Mapping[str, Target] = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.9, within="lang"),
}
# The size of a production mix, as a share of the corpus's tokens.
DEFAULT_BUDGET_FRACTION = 0.5


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target] = BALANCED_TARGETS,
    *,
    tolerance: float = 1e-4,
    max_sweeps: int | None = None,
) -> DataFrame:
    """Fit the mix of documents that have ``n_tokens`` and a column for each dimension of ``targets``.

    The result has a row per cell that can be drawn: ``cell``, the array of its values, its ``tokens`` in the corpus,
    its ``share`` of the mix, and as ``misfit`` the most by which one of its values misses its target, relatively.
    Null is the value ``unknown``. Sweeps go on until none corrects a share by more than the relative ``tolerance``,
    however many that takes, unless ``max_sweeps`` is given. Empty cells can make targets contradict each other. Once
    that is proven and the shares have settled, the sweeps end with a warning, and the last dimension is met.
    """
    if not targets or (max_sweeps is not None and max_sweeps < 1):
        raise ValueError("Raking needs at least one dimension and one sweep.")
    values = [f"value_{axis}" for axis in range(len(targets))]
    cells = (
        docs.select(_cell_key(targets), _tokens())
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
    )
    cells = cells.withColumns(
        {value: col("cell")[axis] for axis, value in enumerate(values)}
    )

    with ScratchSpace(docs.sparkSession, "raking") as scratch:
        cells, measured = checkpoint_with_metrics(
            cells.withColumn("share", col("tokens").cast("double"))
        )
        n_tasks = measured["rows"] // _CELLS_PER_TASK + 1
        cells, margin_sizes = _with_target_shares(
            scratch.table(cells.coalesce(n_tasks)), targets, values
        )
        measures = {
            "misfit": F.max("misfit"),
            "growth": F.max("growth"),
            "needed": F.sum("needed"),
        }
        n_sweeps, n_cells = 0, measured["rows"]
        while True:
            remaining = (max_sweeps or math.inf) - n_sweeps - 1
            unmeasured = min(
                _INITIAL_SWEEPS + 3 * n_sweeps,
                _CELL_SWEEPS_PER_JOB // max(n_cells, 1),
                remaining,
            )
            if unmeasured and n_cells <= CELLS_IN_ONE_ROW:
                cells = scratch.table(
                    _run_sweeps_in_single_row(cells, values, unmeasured)
                )
                n_sweeps += unmeasured
            n_sweeps += 1
            cells, measured = scratch.measured(
                _sweep(cells.coalesce(n_tasks), margin_sizes), **measures
            )
            misfit = measured["misfit"] or 0.0
            if misfit <= tolerance:
                break
            if n_sweeps == max_sweeps or _is_provably_infeasible(
                measured["growth"], measured["needed"], tolerance
            ):
                _log.warning(
                    "Raking has ended with a target still missed by %.3g%%.",
                    100 * misfit,
                )
                break
        cells = _with_max_relative_error(cells.coalesce(n_tasks), margin_sizes)
        return materialize_to_parquet(
            cells.select("cell", "tokens", "share", "misfit"), "mix"
        )


def plan_mix(
    docs: DataFrame,
    targets: Mapping[str, Target] = BALANCED_TARGETS,
    *,
    token_budget: float | None = None,
    budget_share: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Every row with its calibrated ``rate``, the copies to expect of it, and the ``n_copies`` that were drawn.

    The mix has ``token_budget`` tokens in expectation, or ``budget_share`` of the tokens that can be drawn, and
    documents of rare cells repeat to fill it. Without either it is the largest that repeats no document, so that
    every rate is a probability, but then a single rare document can make it tiny.

    No text is read, so its length matters only through ``n_tokens``. Other columns pass through.
    A draw depends only on the seed and the row's id, cell and token count; repeated rows draw alike. A null or
    negative token count is 0. Rows of a cell without tokens or without target weight get rate 0. An empty table stays
    empty. The documents are read twice, and only shuffled if the cells are too many to broadcast. Each row also gets
    the ``misfit`` that :func:`rake` has left in its cell.
    """
    if token_budget is not None and budget_share is not None:
        raise ValueError("Give the budget in tokens or as a share, not both.")
    cells = rake(docs, targets)
    if budget_share is not None:
        token_budget = budget_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    if token_budget is None:
        largest = cells.agg(F.min(try_divide("tokens", "share"))).first()[0] or 0.0
        rate = least(col("share") * largest / col("tokens"), lit(1.0))
    else:
        rate = col("share") * float(token_budget) / col("tokens")

    boxed = docs.select(
        struct("*").alias("row"), "doc_id", _cell_key(targets), _tokens()
    )
    rates = cells.select("cell", rate.alias("rate"), "misfit")
    rated = join_lookup(boxed, rates, ["cell"], "left").fillna(
        {"rate": 0.0, "misfit": 0.0}
    )
    draw = deterministic_uniform(seed, "doc_id", "cell", "tokens")
    return unwrap_rows(
        rated,
        {
            "rate": col("rate"),
            "n_copies": ceil(col("rate") - draw),
            "misfit": col("misfit"),
        },
    )


def sample_mix(
    docs: DataFrame,
    targets: Mapping[str, Target] = BALANCED_TARGETS,
    *,
    token_budget: float | None = None,
    budget_share: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mix that :func:`plan_mix` draws: each row once per copy, with its ``rate``, ``n_copies`` and ``misfit``."""
    planned = plan_mix(
        docs, targets, token_budget=token_budget, budget_share=budget_share, seed=seed
    )
    copies = explode(array_repeat(lit(0), col("n_copies").cast("int")))
    return unwrap_rows(planned.select(struct("*").alias("row"), copies))


def _cell_key(targets: Mapping[str, Target]) -> Column:
    return array(
        *(
            coalesce(col(quoted(name)).cast("string"), lit(UNKNOWN_CATEGORY))
            for name in targets
        )
    ).alias("cell")


def _tokens() -> Column:
    return greatest(col("n_tokens").cast("long"), lit(0)).alias("tokens")


def _lookup_weight(weights: Mapping[str, float], value: str) -> Column:
    listed = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (str(name), float(weight))
        )
    )
    return coalesce(
        try_element_at(listed.cast("map<string, double>"), col(value)), lit(0.0)
    )


def _with_target_shares(
    cells: DataFrame, targets: Mapping[str, Target], values: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """The cells that can be drawn, with the target share of each of their values, and the bytes of each margin."""
    cells = cells.filter("tokens > 0")
    earlier = {}
    sizes = {}
    for value, target in zip(values, targets.values(), strict=True):
        if not isinstance(target, TemperedTarget):
            cells = cells.filter(_lookup_weight(target, value) > 0)

    for value, (name, target) in zip(values, targets.items(), strict=True):
        if not isinstance(target, TemperedTarget):
            weights = cells.select(
                value, _lookup_weight(target, value).alias("weight")
            ).distinct()
            shares = weights.select(
                value, col("weight") / (weights.agg(F.sum("weight")).first()[0] or 1.0)
            )
        elif target.within is None or target.within in earlier:
            shares = _tempered_shares(cells, value, target, earlier.get(target.within))
        else:
            raise ValueError(
                f"{name} is tempered within {target.within}, which is not an earlier dimension."
            )
        shares = shares.toDF(value, f"target_of_{value}")
        shares, measured = checkpoint_with_metrics(shares, size=size_in_bytes(shares))
        earlier[name], sizes[value] = value, measured["size"]
        cells = join_lookup(cells, shares, [value], lookup_size=sizes[value])
    return cells, sizes


def _tempered_shares(
    cells: DataFrame, value: str, target: TemperedTarget, within: str | None
) -> DataFrame:
    """Each value with its target share. It is a part of a ``whole``: the corpus, or a value that it is ``within``."""
    whole, room = (
        (col(within), col(f"target_of_{within}")) if within else (lit(""), lit(1.0))
    )
    parts = cells.groupBy(whole.alias("whole"), room.alias("room"), value).agg(
        F.sum("tokens").alias("tokens")
    )
    parts = checkpoint(
        parts.coalesce(cells.sparkSession.sparkContext.defaultParallelism)
    )
    parts = join_lookup(
        parts, parts.groupBy("whole").agg(F.sum("tokens").alias("total")), ["whole"]
    )

    natural = col("tokens") / col("total")
    pool = col("pool")
    others = col("others")
    is_pooled = natural < target.negligible
    weight = natural**target.exponent
    pool_weight = pool**target.exponent
    sums = parts.groupBy("whole").agg(
        F.sum(when(is_pooled, natural).otherwise(0.0)).alias("pool"),
        F.sum(when(is_pooled, 0.0).otherwise(weight)).alias("others"),
    )
    for_pool = when(pool <= target.negligible, pool).otherwise(
        pool_weight / (pool_weight + others)
    )
    share = when(is_pooled, for_pool * natural / pool).otherwise(
        (1 - for_pool) * weight / others
    )
    return (
        join_lookup(parts, sums, ["whole"])
        .groupBy(value)
        .agg(F.sum(share * col("room")))
    )


def _run_sweeps_in_single_row(
    cells: DataFrame, values: Sequence[str], n_sweeps: int
) -> DataFrame:
    """The cells after so many sweeps, which fold over an array of their shares.

    A value's first cell is its ``leader``. It lists the places of the value's ``members`` and works out their factor.
    """
    place, links = col("place"), []
    for value in values:
        alike = Window.partitionBy(value)
        leader = F.min(place).over(alike)
        members = when(place == leader, collect_list(place).over(alike))
        links.append(
            struct(leader, members, f"target_of_{value}").cast(_MARGIN_LINK_TYPE)
        )
    numbered = cells.withColumns(
        {"row": struct("*"), "place": row_number().over(Window.orderBy("cell")) - 1}
    )
    linked = numbered.select(
        struct(place, "row", array(*links).alias("links")).alias("cell")
    )
    gathered = linked.agg(sort_array(collect_list("cell")).alias("cells"))

    def scaled(shares: Column, axis: Column) -> Column:
        def factor(link: Column) -> Column:
            return link["target"] / aggregate(
                link["members"], lit(0.0), lambda total, own: total + shares[own]
            )

        return let(
            transform(axis, factor),
            lambda factors: zip_with(
                shares, axis, lambda share, link: share * factors[link["leader"]]
            ),
        )

    def swept(axes: Column) -> Column:
        sweeps = array_repeat(lit(0), n_sweeps)
        return aggregate(
            sweeps,
            expr("cells.row.share"),
            lambda shares, _: aggregate(axes, shares, scaled),
        )

    axes = array(
        *(
            expr(f"transform(cells, cell -> cell.links[{axis}])")
            for axis in range(len(values))
        )
    )
    rows = zip_with(
        "cells.row", let(axes, swept), lambda row, share: row.withField("share", share)
    )
    return gathered.select(inline(rows))


def _sweep(cells: DataFrame, margin_sizes: Mapping[str, int]) -> DataFrame:
    """Scale the cells to each dimension's targets in turn, noting the largest correction as ``misfit``.

    ``growth`` is the logarithm of a cell's whole change. ``needed`` sums, over all cells, to the logarithms of the
    values' factors weighted by their targets.
    """
    cells = cells.withColumns(dict.fromkeys(("misfit", "growth", "needed"), lit(0.0)))
    scaled = {
        "share": expr("share * factor"),
        "misfit": expr("greatest(misfit, abs(factor - 1))"),
        "growth": expr("growth + ln(factor)"),
        "needed": expr("needed + share * factor * ln(factor)"),
    }
    for value, size in margin_sizes.items():
        cells = (
            _with_scaling_factor(cells, value, size).withColumns(scaled).drop("factor")
        )
    return cells


def _is_provably_infeasible(growth: float, needed: float, tolerance: float) -> bool:
    """Whether the cells have stopped growing, and a sweep proves that no mix of them meets the targets.

    In any mix that meets them, the cells' mean growth is ``needed``. So there is none if even the largest ``growth``
    is less (Farkas' lemma), or nil although corrections remain. A flat misfit proves nothing: it is also flat while
    tiny cells grow.
    """
    return abs(growth) <= _ROUNDING_TOLERANCE or (
        abs(growth) <= tolerance and growth < needed - _ROUNDING_TOLERANCE
    )


def _with_max_relative_error(
    cells: DataFrame, margin_sizes: Mapping[str, int]
) -> DataFrame:
    """The cells with the largest relative miss of a target that their present shares leave."""
    cells = cells.withColumn("misfit", lit(0.0))
    larger = expr("greatest(misfit, abs(1 / factor - 1))")
    for value, size in margin_sizes.items():
        cells = (
            _with_scaling_factor(cells, value, size)
            .withColumn("misfit", larger)
            .drop("factor")
        )
    return cells


def _with_scaling_factor(cells: DataFrame, value: str, margin_size: int) -> DataFrame:
    factors = cells.groupBy(value).agg(
        (F.max(f"target_of_{value}") / F.sum("share")).alias("factor")
    )
    return join_lookup(cells, factors, [value], lookup_size=margin_size)
