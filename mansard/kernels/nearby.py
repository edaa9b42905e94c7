"""Nearest-neighbour and distance-band searches between the query points (probes) and sites of one map tile.

Probes are split recursively. Each half prunes the sites that cannot affect any probe in its bounding circle, so
distances are computed for a few hundred sites per probe instead of all of them. The nearest-neighbour search also
prefilters by chord length and computes exact distances only for the few sites that can reach the top k.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mansard.functions.geometry import EARTH_RADIUS_M

PAIRS_PER_BLOCK = 20_000

_DISTANCE_TOLERANCE_M = 1e-6
# Only sites that are valid for every probe can be used to prune others. Below this ratio, probes are split by time.
_ALWAYS_VALID_RATIO_THRESHOLD = 0.2
# Number of pairs that can be prefiltered by chord length for the cost of one exact distance computation.
_PREFILTER_PAIR_RATIO = 4
_SQUARED_CHORD_SENTINEL = np.uint8(8)
_DOT_PRODUCT_TOLERANCE = 1e-14


def find_nearest(
    queries: pa.Table, sites: pa.Table, k: int, whole_metres: bool
) -> pa.Table:
    """Append a ``nearest`` column with the ``k`` closest sites valid at each query's time, ordered by distance."""
    sites = _sort_by_tiebreakers(sites)
    query_xyz = _to_unit_vectors(queries)
    time = queries["time"].to_numpy()
    site_xyz = _to_unit_vectors(sites)
    valid_from = sites["valid_from"].to_numpy()
    valid_to = sites["valid_to"].to_numpy()
    chosen = np.zeros((len(queries), k), dtype=np.int64)
    costs = np.full((len(queries), k), np.inf)

    def compute_cost(metres: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the ranking cost. With ``whole_metres``, the fractional part encodes the site's tie-break order."""
        return (
            np.floor(metres + 0.5) + candidates / len(sites) if whole_metres else metres
        )

    stack = [(np.arange(len(queries)), np.arange(len(sites)))] if len(queries) else []
    while stack:
        probes, candidates = stack.pop()
        earliest = time[probes].min()
        latest = time[probes].max()
        candidates = candidates[
            (valid_from[candidates] <= latest) & (valid_to[candidates] >= earliest)
        ]
        always_valid = (valid_from[candidates] <= earliest) & (
            valid_to[candidates] >= latest
        )
        if np.count_nonzero(always_valid) >= k:
            min_dist, max_dist = _distance_bounds(
                query_xyz[:, probes], site_xyz[:, candidates]
            )
            cost_threshold = np.partition(
                compute_cost(max_dist, candidates)[always_valid], k - 1
            )[k - 1]
            within_threshold = compute_cost(min_dist, candidates) <= cost_threshold
            candidates, always_valid = (
                candidates[within_threshold],
                always_valid[within_threshold],
            )

        if _exceeds_pair_limit(probes, candidates, _PREFILTER_PAIR_RATIO):
            axis = (
                time[probes]
                if always_valid.mean() < _ALWAYS_VALID_RATIO_THRESHOLD
                else _widest_axis_values(query_xyz[:, probes])
            )
            stack += [(half, candidates) for half in _split_at_median(probes, axis)]
        elif len(candidates):
            probe_times = time[probes, None]
            invalid = (probe_times < valid_from[candidates]) | (
                probe_times > valid_to[candidates]
            )
            rows, columns = _find_candidate_pairs(
                query_xyz[:, probes],
                site_xyz[:, candidates],
                invalid,
                k,
                1.0 if whole_metres else 0.0,
            )
            query_idx = probes[rows]
            site_idx = candidates[columns]
            pair_costs = compute_cost(
                _metres(query_xyz[:, query_idx], site_xyz[:, site_idx]), site_idx
            )
            # Pairs are ordered by row and then by tie-break order, which the stable sort preserves.
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            top_k = np.lexsort((pair_costs, rows))[ranks < k]
            ranks = ranks[ranks < k]
            chosen[query_idx[top_k], ranks], costs[query_idx[top_k], ranks] = (
                site_idx[top_k],
                pair_costs[top_k],
            )

    distances = np.floor(costs) if whole_metres else costs
    return queries.append_column(
        "nearest", _build_match_lists(distances, chosen, sites["site"].combine_chunks())
    )


def sum_in_bands(
    queries: pa.Table, sites: pa.Table, weights: Sequence[str]
) -> pa.Table:
    """Append the sum of each ``weights`` column over the sites in each query's distance band and valid at its time."""
    query_xyz = _to_unit_vectors(queries)
    site_xyz = _to_unit_vectors(sites)
    values = np.column_stack([sites[name].to_numpy() for name in weights])
    sums = np.zeros((len(queries), len(weights)), dtype=values.dtype)

    indexed = queries.append_column("_row", pa.array(np.arange(len(queries))))
    for group in (
        indexed.group_by(["time", "beyond_m", "within_m"])
        .aggregate([("_row", "list")])
        .to_pylist()
    ):
        inner_radius = group["beyond_m"]
        outer_radius = group["within_m"]
        time = group["time"]
        valid = (sites["valid_from"].to_numpy() <= time) & (
            time <= sites["valid_to"].to_numpy()
        )
        stack = [(np.array(group["_row_list"]), np.flatnonzero(valid))]
        while stack:
            probes, candidates = stack.pop()
            min_dist, max_dist = _distance_bounds(
                query_xyz[:, probes], site_xyz[:, candidates]
            )
            always_in_band = (min_dist > inner_radius) & (max_dist <= outer_radius)
            sums[probes] += values[candidates[always_in_band]].sum(axis=0)
            candidates = candidates[
                (max_dist > inner_radius) & (min_dist <= outer_radius) & ~always_in_band
            ]
            if _exceeds_pair_limit(probes, candidates):
                stack += [
                    (half, candidates)
                    for half in _split_at_median(
                        probes, _widest_axis_values(query_xyz[:, probes])
                    )
                ]
            else:
                metres = _metres(
                    query_xyz[:, probes, None], site_xyz[:, None, candidates]
                )
                sums[probes] += (
                    (metres > inner_radius) & (metres <= outer_radius)
                ) @ values[candidates]

    for name, column in zip(weights, sums.T, strict=True):
        queries = queries.append_column(name, pa.array(column).cast(sites[name].type))
    return queries


def _sort_by_tiebreakers(sites: pa.Table) -> pa.Table:
    fields = pa.Table.from_struct_array(sites["site"])
    return sites.take(
        pc.sort_indices(fields, [(name, "ascending") for name in fields.column_names])
    )


def _build_match_lists(
    distances: np.ndarray, chosen: np.ndarray, sites: pa.Array
) -> pa.ListArray:
    """Build a list of ``(distance_m, site)`` structs for each row, omitting unfilled slots."""
    found = np.isfinite(distances)
    offsets = pa.array(np.concatenate([[0], found.sum(axis=1).cumsum()]), pa.int32())
    fields = [pa.array(distances[found]), sites.take(chosen[found])]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["distance_m", "site"])
    )


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    """Convert positions to a ``(3, n)`` array of x, y and z coordinates on the unit sphere."""
    longitude = np.radians(table["longitude"].to_numpy())
    latitude = np.radians(table["latitude"].to_numpy())
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def _metres(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    chord = np.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2)
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / 2, 1))


def _distance_bounds(
    probes: np.ndarray, sites: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each site's distance to any probe, using the triangle inequality."""
    midpoint = (probes.min(axis=1) + probes.max(axis=1)) / 2
    norm = np.linalg.norm(midpoint)
    centre = midpoint / norm if norm > 0.1 else probes[:, 0]
    radius = _metres(probes, centre).max() + _DISTANCE_TOLERANCE_M
    distance = _metres(sites, centre)
    return np.maximum(distance - radius, 0), distance + radius


def _find_candidate_pairs(
    probes: np.ndarray,
    sites: np.ndarray,
    invalid: np.ndarray,
    k: int,
    tie_tolerance_m: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid (probe, site) index pairs that may be within ``tie_tolerance_m`` of the probe's ``k`` nearest.

    One matrix product gives all squared chord lengths. Using a probe as the origin keeps the rounding error small.
    """
    a = probes - probes[:, :1]
    b = sites - probes[:, :1]
    a_squared = (a * a).sum(axis=0)
    b_squared = (b * b).sum(axis=0)
    left = np.vstack([-2 * a, a_squared, np.ones_like(a_squared)])
    squared_chords = left.T @ np.vstack([b, np.ones_like(b_squared), b_squared])
    squared_chords += invalid * _SQUARED_CHORD_SENTINEL
    error = _DOT_PRODUCT_TOLERANCE * (a_squared.max() + b_squared.max())
    kth = min(k, len(b_squared)) - 1
    radius = (
        np.sqrt(np.partition(squared_chords, kth, axis=1)[:, kth] + error)
        + (tie_tolerance_m + _DISTANCE_TOLERANCE_M) / EARTH_RADIUS_M
    )
    return np.divmod(
        np.flatnonzero(
            (squared_chords <= (radius * radius + error)[:, None]) & ~invalid
        ),
        len(b_squared),
    )


def _exceeds_pair_limit(
    probes: np.ndarray, candidates: np.ndarray, n_blocks: int = 1
) -> bool:
    return (
        len(probes) > 1 and len(probes) * len(candidates) > n_blocks * PAIRS_PER_BLOCK
    )


def _widest_axis_values(points: np.ndarray) -> np.ndarray:
    return points[np.ptp(points, axis=1).argmax()]


def _split_at_median(rows: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    middle = len(rows) // 2
    return np.split(rows[np.argpartition(values, middle)], [middle])
