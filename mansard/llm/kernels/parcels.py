"""Pack rows into serialised payloads for an all-to-all shuffle.

With one shuffle row per sender-receiver pair, the row count would grow quadratically with the input. Instead, each
sender emits at most ``fan_out`` payloads. If there are more receivers than that, relay tasks unpack the payloads of
many senders and repack them for the next level, as in a radix sort. The number of payloads per level then grows
linearly with the number of senders, and payloads never become tiny.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mansard.llm.kernels.arrays import mix, find_runs

SHUFFLE_PAYLOAD_SCHEMA = "route long, sender long, size long, data binary"


@dataclass(frozen=True)
class Exchange:
    """A multi-level shuffle of ``schema`` rows. ``sender`` and ``receiver`` name the source and target id columns."""

    schema: pa.Schema
    sender: str
    receiver: str
    n_senders: int
    n_receivers: int
    fan_out: int

    @property
    def n_levels(self) -> int:
        """The number of shuffles needed to reach the receivers."""
        return max(math.ceil(math.log(self.n_receivers, self.fan_out)), 1)

    def n_routes(self, level: int) -> int:
        """Return the number of routes at a 1-based level. All routes split by the same factor at the next level."""
        return math.ceil(self.n_receivers ** (1 / self.n_levels)) ** level

    def pack(self, table: pa.Table, level: int = 1) -> pa.Table:
        """Serialise the rows into one payload per ``route``. At the last level, the route is the receiver id."""
        routes = table[self.receiver].to_numpy().astype(np.int64)
        if level < self.n_levels:
            routes = (mix(routes.view(np.uint64)) % self.n_routes(level)).astype(
                np.int64
            )
        order = np.argsort(routes)
        table, (run_starts, run_lengths) = table.cast(self.schema).take(
            order
        ).combine_chunks(), find_runs(routes[order])
        batches = [
            table.slice(*run).to_batches()[0]
            for run in zip(run_starts, run_lengths, strict=True)
        ]
        return pa.table(
            {
                "route": routes[order[run_starts]],
                # The sender selects the next relay, so it must not depend on the input row order of a retried task.
                "sender": np.minimum.reduceat(
                    table[self.sender].to_numpy(), run_starts
                ),
                "size": pa.array([batch.nbytes for batch in batches], pa.int64()),
                "data": pa.array(
                    [batch.serialize().to_pybytes() for batch in batches], pa.binary()
                ),
            }
        )

    def open(self, payloads: pa.Table) -> pa.Table:
        """Deserialise payloads into a single table of rows."""
        batches = [
            pa.ipc.read_record_batch(data, self.schema)
            for data in payloads["data"].to_pylist()
        ]
        return pa.Table.from_batches(batches, self.schema).combine_chunks()
