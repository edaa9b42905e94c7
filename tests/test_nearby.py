"""Compare nearest-neighbour search within one tile against brute force, using synthetic points with many ties."""

import numpy as np
import pyarrow as pa
import pytest

from mansard.kernels import nearby


@pytest.mark.parametrize("whole_metres", [False, True])
@pytest.mark.parametrize("step", [1e-5, 1e-3, 1.0])
def test_find_nearest_matches_brute_force_with_few_distance_computations(
    monkeypatch, step, whole_metres
):
    rng, n, k = np.random.default_rng(3), 1500, 5
    time = rng.integers(0, 1000, n)
    coords = {
        "longitude": 2 + rng.integers(-40, 40, n) * step,
        "latitude": 48 + rng.integers(-40, 40, n) * step,
    }
    queries = pa.table(coords | {"time": time})
    sites = pa.table(
        coords
        | {
            "valid_from": time + 1,
            "valid_to": time + 365,
            "site": [{"id": i} for i in range(n)],
        }
    )

    points = nearby._to_unit_vectors(sites)
    distance_fn = nearby._metres
    computed = []
    distances = distance_fn(points[:, :, None], points[:, None, :])
    distances = np.floor(distances + 0.5) if whole_metres else distances
    distances[(time[:, None] <= time) | (time[:, None] > time + 365)] = np.inf
    expected = [
        [
            {"distance_m": row[i], "site": {"id": i}}
            for i in np.argsort(row, kind="stable")[:k]
            if row[i] < np.inf
        ]
        for row in distances
    ]

    monkeypatch.setattr(
        nearby,
        "_metres",
        lambda a, b: computed.append(distance_fn(a, b)) or computed[-1],
    )
    assert (
        nearby.find_nearest(queries, sites, k, whole_metres)["nearest"].to_pylist()
        == expected
    )
    assert sum(batch.size for batch in computed) < 60 * n
