"""Task kernels for substring deduplication; see ``mansard.llm.substring_dedup`` for the overall pipeline.

Each block sends one row of arrays to each shard and receives one row in response. Rows are shuffled in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mansard.llm.kernels.anchored_segments import (
    DocumentBlock,
    DuplicateSegments,
    Segments,
    concat_segments,
)
from mansard.llm.kernels.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    flattened,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    iter_chunk_slices,
    find_true_spans,
)
from mansard.llm.kernels.bucket_refinement import sort_suffixes

BLOCKS_SCHEMA = (
    "doc_ids array<long>, orders array<long>, lengths array<long>, data binary"
)
DOCUMENTS_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_ROUTING_FIELDS = {"block": pa.int64(), "shard": pa.int64()}
_INTS = pa.list_(pa.int32())
_SHORTS = pa.list_(pa.int16())
ANCHORS_SCHEMA = pa.schema(_ROUTING_FIELDS | {"tags": _INTS, "counts": _SHORTS})
SHARED_ANCHORS_SCHEMA = pa.schema(
    _ROUTING_FIELDS | {"tags": _INTS, "crowded": pa.list_(pa.bool_())}
)
SEGMENTS_SCHEMA = pa.schema(
    _ROUTING_FIELDS
    | {
        "tags": _SHORTS,
        "counts": _SHORTS,
        "orders": pa.list_(pa.int64()),
        "data": pa.binary(),
    }
)
DUPLICATE_FLAGS_SCHEMA = pa.schema(_ROUTING_FIELDS | {"bits": pa.binary()})

MAX_COUNT = 2**15 - 1

_CODEC = "zstd"
_SEGMENTS_PER_SORT = 512


@dataclass(frozen=True)
class SubstringTasks:
    """Substring deduplication kernels and the configuration that all tasks must share."""

    width: int
    block_bytes: int
    crowded_above: int
    anchor_shards: int = 1
    segment_shards: int = 1

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack consecutive documents into compressed blocks."""
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"], self.block_bytes):
                texts = batch["text"][row_slice].to_pylist()
                list_values = {
                    "doc_ids": batch["doc_id"][row_slice],
                    "orders": batch["order"][row_slice],
                }
                list_values["lengths"] = pa.array(map(len, texts), pa.int64())
                columns = {
                    name: to_list_array([0, len(texts)], values)
                    for name, values in list_values.items()
                }
                yield pa.record_batch(
                    columns
                    | {"data": [pa.compress(b"".join(texts), _CODEC, asbytes=True)]}
                )

    def list_anchors(self, block_row: pa.RecordBatch) -> pa.Table:
        """Return a block's anchors and their segment counts, grouped into one row per shard."""
        routing_keys, counts = distinct(self._routes(self._open(block_row).segments()))
        run_starts, run_lengths = find_runs(routing_keys >> 32)
        list_values = {
            "tags": routing_keys.astype(np.int32),
            "counts": np.minimum(counts, MAX_COUNT).astype(np.int16),
        }
        columns = {
            name: to_list_array(lengths_to_offsets(run_lengths), values)
            for name, values in list_values.items()
        }
        return pa.table(
            _build_routing_columns(block_row, routing_keys[run_starts] >> 32) | columns
        )

    def find_shared(self, anchors: pa.Table) -> pa.Table:
        """Return, for each block, the anchors that occur more than once in the corpus."""
        (tags, offsets), (counts, _) = flattened(anchors["tags"]), flattened(
            anchors["counts"]
        )
        tag_ids = pc.dictionary_encode(tags).indices.to_numpy()
        totals = np.bincount(tag_ids, counts)[tag_ids]
        shared_indices = np.flatnonzero(totals > 1)
        list_values = {
            "tags": tags[shared_indices],
            "crowded": totals[shared_indices] > self.crowded_above,
        }
        columns = {
            name: to_list_array(np.searchsorted(shared_indices, offsets), values)
            for name, values in list_values.items()
        }
        shared_anchors = pa.table(
            {"block": anchors["block"], "shard": anchors["shard"]} | columns
        )
        return shared_anchors.filter(
            pc.greater(pc.list_value_length(shared_anchors["tags"]), 0)
        )

    def send_segments(self, block_row: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Partition the segments around a block's shared anchors by the shard that will sort them."""
        block = self._open(block_row)
        segments, _ = self._outgoing(block, shared_anchors)
        shards = self._shards(segments)
        run_starts, run_lengths = find_runs(shards)
        partitions = (
            segments.take(slice(*bounds))
            for bounds in pairwise(lengths_to_offsets(run_lengths))
        )
        texts = (
            block.data[
                concat_ranges(partition.starts, partition.counts + self.width - 1)
            ]
            for partition in partitions
        )
        list_values = {
            "tags": segments.keys.astype(np.int16),
            "counts": segments.counts.astype(np.int16),
            "orders": block.order_at(segments.starts),
        }
        columns = {
            name: to_list_array(lengths_to_offsets(run_lengths), values)
            for name, values in list_values.items()
        }
        data = pa.array(
            [pa.compress(text, _CODEC, asbytes=True) for text in texts], pa.binary()
        )
        return pa.table(
            _build_routing_columns(block_row, shards[run_starts])
            | columns
            | {"data": data}
        )

    def judge_windows(self, segments: pa.Table) -> pa.Table:
        """Return a bitmap per block that flags each window whose suffix bucket also contains an earlier document."""
        (tags, row_offsets), (orders, _) = flattened(segments["tags"]), flattened(
            segments["orders"]
        )
        counts = flattened(segments["counts"])[0].astype(np.int64)
        lengths = counts + self.width - 1
        byte_offsets = lengths_to_offsets(lengths)
        window_offsets = lengths_to_offsets(counts)
        data = np.concatenate(
            [*map(_decompress, segments["data"], np.diff(byte_offsets[row_offsets]))]
        )

        is_duplicate = np.zeros(window_offsets[-1], bool)
        for batch in _batch_segments_by_tag(tags):
            text = data[concat_ranges(byte_offsets[batch], lengths[batch])]
            suffixes, bucket_pointers = sort_suffixes(text, lengths[batch], self.width)
            suffix_orders = np.repeat(orders[batch], lengths[batch])[suffixes]
            bucket_starts, bucket_sizes = find_runs(bucket_pointers)
            is_later = np.zeros(len(text), bool)
            is_later[suffixes] = suffix_orders > np.repeat(
                np.minimum.reduceat(suffix_orders, bucket_starts), bucket_sizes
            )
            windows = concat_ranges(
                lengths_to_offsets(lengths[batch])[:-1], counts[batch]
            )
            is_duplicate[concat_ranges(window_offsets[batch], counts[batch])] = (
                is_later[windows]
            )
        bitmaps = [
            np.packbits(is_duplicate[start:end]).tobytes()
            for start, end in pairwise(window_offsets[row_offsets])
        ]
        return pa.table(
            {"block": segments["block"], "shard": segments["shard"], "bits": bitmaps}
        )

    def remove_windows(
        self, block_row: pa.Table, shared_anchors: pa.Table, duplicate_flags: pa.Table
    ) -> pa.Table:
        """Remove duplicate windows from a block's documents, given its shared anchors and duplicate flags."""
        block = self._open(block_row)
        segments, local_duplicates = self._outgoing(block, shared_anchors)
        bitmaps = duplicate_flags.sort_by("shard")["bits"].to_pylist()
        is_duplicate = np.zeros(len(block.data), bool)
        for bounds, bitmap in zip(
            pairwise(lengths_to_offsets(find_runs(self._shards(segments))[1])),
            bitmaps,
            strict=True,
        ):
            windows = segments.take(slice(*bounds)).windows()
            is_duplicate[windows] = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=len(windows)
            )
        for duplicates in reversed(local_duplicates):
            block.unfold(is_duplicate, duplicates)
        return pa.table(
            {"doc_id": block_row["doc_ids"][0].values, "n_bytes": np.diff(block.bounds)}
            | _remove_repeated_spans(block, is_duplicate)
        )

    def _open(self, block_row: pa.Table | pa.RecordBatch) -> DocumentBlock:
        lengths, orders = (
            block_row[name][0].values.to_numpy() for name in ("lengths", "orders")
        )
        return DocumentBlock(
            _decompress(block_row["data"][0], lengths.sum()),
            lengths,
            orders,
            self.width,
        )

    def _routes(self, segments: Segments) -> np.ndarray:
        """Pack each anchor's shard (high 32 bits) and tag (low 32 bits). A collision only adds a candidate."""
        return (
            (segments.keys >> 32) % self.anchor_shards << 32
            | segments.keys & 0xFFFFFFFF
        ).astype(np.int64)

    def _shards(self, segments: Segments) -> np.ndarray:
        return ((segments.keys >> 32) % self.segment_shards).astype(np.int64)

    def _outgoing(
        self, block: DocumentBlock, shared_anchors: pa.Table
    ) -> tuple[Segments, list[DuplicateSegments]]:
        """Return the segments to shuffle, sorted by shard, and the duplicates within the block that they represent.

        To avoid skew, the windows of a hot (``crowded``) anchor are routed individually across all shards.
        """
        tags, offsets = flattened(shared_anchors["tags"])
        routing_keys = np.repeat(
            shared_anchors["shard"].to_numpy(), np.diff(offsets)
        ) << 32 | tags.view(np.uint32)

        def has_routing_key(segments: Segments, keys: np.ndarray) -> np.ndarray:
            return np.asarray(pc.is_in(self._routes(segments), pa.array(keys)))

        segments = block.segments()
        segments, segment_duplicates = block.fold(
            segments.take(has_routing_key(segments, routing_keys))
        )
        is_hot = has_routing_key(
            segments, routing_keys[flattened(shared_anchors["crowded"])[0]]
        )
        hot_windows, window_duplicates = block.fold(
            block.single_windows(segments.take(is_hot))
        )
        segments = concat_segments(segments.take(~is_hot), hot_windows)
        return segments.take(
            np.argsort(self._shards(segments) << 32 | segments.starts)
        ), [segment_duplicates, window_duplicates]


def _build_routing_columns(
    block_row: pa.Table | pa.RecordBatch, shards: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "block": np.full(len(shards), block_row["block"][0].as_py()),
        "shard": shards,
    }


def _decompress(data: pa.BinaryScalar, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data.as_buffer(), int(size), _CODEC), np.uint8)


def _batch_segments_by_tag(tags: np.ndarray) -> list[np.ndarray]:
    """Split segment indices into batches small enough to sort in CPU cache, keeping equal tags together."""
    order = np.argsort(tags, kind="stable")
    run_starts, _ = find_runs(tags[order])
    return np.split(
        order, run_starts[find_runs(run_starts // _SEGMENTS_PER_SORT)[0]][1:]
    )


def _remove_repeated_spans(
    block: DocumentBlock, is_duplicate: np.ndarray
) -> dict[str, pa.Array]:
    """Return each document's maximal byte spans covered by duplicate windows, and the remaining bytes."""
    starts, ends = find_true_spans(is_duplicate)
    ends = ends + block.width - 1
    doc_indices = np.searchsorted(block.bounds, starts, side="right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]

    span_offsets = np.searchsorted(starts, block.bounds)
    remaining_texts = []
    for (doc_start, doc_end), (low, high) in zip(
        pairwise(block.bounds), pairwise(span_offsets), strict=True
    ):
        gaps = zip(
            [doc_start, *ends[low:high]], [*starts[low:high], doc_end], strict=True
        )
        remaining_texts.append(b"".join(block.data[left:right] for left, right in gaps))
    spans = to_struct_array(
        start=starts - block.bounds[doc_indices], end=ends - block.bounds[doc_indices]
    )
    return {
        "spans": to_list_array(span_offsets, spans),
        "kept": pa.array(remaining_texts, pa.binary()),
    }
