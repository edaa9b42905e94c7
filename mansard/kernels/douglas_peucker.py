"""Candidate shortcuts for Douglas-Peucker line simplification."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

SHORTCUTS_TYPE = "array<struct<first: int, last: int, depth: int, error: double>>"

_MAX_MERCATOR_LATITUDE = 85.0


def shortcuts_of_paths(paths: pd.Series) -> pd.Series:
    """Apply :func:`nested_shortcuts` to a batch of paths."""
    return paths.map(nested_shortcuts)


def nested_shortcuts(path: Sequence[Sequence[float]]) -> list[dict]:
    """Return every span of the recursion with the path's maximum deviation from its chord, in Web Mercator degrees."""
    longitude, latitude = np.array([position[:2] for position in path]).T
    northing = np.degrees(
        np.arcsinh(
            np.tan(
                np.radians(
                    latitude.clip(-_MAX_MERCATOR_LATITUDE, _MAX_MERCATOR_LATITUDE)
                )
            )
        )
    )
    points = longitude + 1j * northing
    shortcuts, stack = [], [(0, len(points) - 1, 0)]
    while stack:
        first, last, depth = stack.pop()
        if last - first > 1:
            chord = points[last] - points[first]
            offsets = points[first + 1 : last] - points[first]
            nearest_on_chord = chord * (offsets / chord).real.clip(0, 1) if chord else 0
            errors = np.abs(offsets - nearest_on_chord)
            farthest = first + 1 + int(errors.argmax())
            shortcuts.append(
                {"first": first, "last": last, "depth": depth, "error": errors.max()}
            )
            stack += [(first, farthest, depth + 1), (farthest, last, depth + 1)]
    return shortcuts
