"""Brute-force reference implementations in plain Python, used as test oracles."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import pairwise

from mansard.functions.text import NULL_TOKENS
from tests.builders import BYTE_ORDER_MARK

ASCII_SPACE = " \t\n\v\f\r"


def number(text: str | None) -> float | None:
    stripped = (text or "").strip(ASCII_SPACE)
    if not re.fullmatch("[0-9+.eE-]+", stripped):
        return None
    try:
        value = float(stripped)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_whole_number(text: str | None) -> int | None:
    value = number(text)
    return (
        int(value)
        if value is not None and value.is_integer() and abs(value) <= 2**53
        else None
    )


def parse_csv(
    text: str, sep: str
) -> tuple[str | None, list[str] | None, list[list[str]] | None]:
    """Parse CSV text character by character and return its error code, header and records."""
    if sep not in (",", ";"):
        return "bad_sep", None, None
    rows, fields, value, state = [], [], "", "start"
    for token in [
        *re.findall(r"\r\n|.", text.removeprefix(BYTE_ORDER_MARK), re.DOTALL),
        "\n",
    ]:
        if state == "quoted":
            value, state = (
                (value, "closed") if token == '"' else (value + token, "quoted")
            )
        elif token == '"' and state != "plain":
            value = value + '"' if state == "closed" else ""
            state = "quoted"
        elif token == sep:
            fields = [*fields, value]
            value = ""
            state = "start"
        elif token in ("\n", "\r\n"):
            if fields or state != "start":
                rows.append([*fields, value])
            fields, value, state = [], "", "start"
        elif state == "closed":
            return "bad_quote", None, None
        else:
            value, state = value + token, "plain"
    if state == "quoted":
        return "bad_quote", None, None
    if not rows:
        return "no_header", None, None
    if max(map(len, rows)) > len(rows[0]):
        return "long_record", None, None
    return None, rows[0], rows[1:]


def expected_landing_result(
    content: bytes, sep: str
) -> tuple[str, int | None, int | None, int | None]:
    """Return a file's expected landing status, first invalid byte offset, record count and character count."""
    try:
        error_code, _, records = parse_csv(content.decode(), sep)
    except UnicodeDecodeError as error:
        return "not_utf8", error.start, None, None
    if error_code:
        return "broken", None, None, None
    return (
        "landed",
        None,
        len(records),
        sum(len(field) for row in records for field in row if field not in NULL_TOKENS),
    )


def components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence[Hashable]]
) -> dict[Hashable, set]:
    """Map each node to its connected component, using breadth-first search."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            members, frontier = set(), {node}
            while frontier:
                members |= frontier
                frontier = {
                    neighbor for member in frontier for neighbor in adjacency[member]
                } - members
            component_by_node |= dict.fromkeys(members, members)
    return component_by_node


def distance_metres(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the haversine distance between two (longitude, latitude) points."""
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(math.sqrt(haversine), 1))


def is_inside(point: Sequence[float], polygons: Sequence) -> bool:
    """Return whether the point lies inside any polygon, excluding its holes, using the winding number test."""

    def ring_contains_point(ring: Sequence) -> bool:
        angles = [math.atan2(y - point[1], x - point[0]) for x, y in ring]
        return (
            abs(sum(math.remainder(b - a, math.tau) for a, b in pairwise(angles)))
            > math.pi
        )

    return any(
        ring_contains_point(exterior) and not any(map(ring_contains_point, holes))
        for exterior, *holes in polygons
    )
