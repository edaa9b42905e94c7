"""Exact substring deduplication across documents, using sharded suffix arrays.

A single suffix array would be eight times the size of the corpus. However, only the order of suffixes with a common
prefix matters, and those share an anchor, so the array can be split into independently sorted shards:

1. Pack documents into blocks of bounded size.
2. Count anchors across the corpus. Text around a unique anchor cannot be a duplicate, so it is not shuffled.
3. Shuffle the text around the remaining anchors by anchor. Identical segments are sent once per block, and the windows
   of a hot anchor are spread across all shards.
4. Sort each shard's suffixes by bucket-pointer refinement and find the earliest document in each bucket.
5. Send the duplicate flags back to the blocks, which remove the flagged spans from their documents.

Each block and shard sends a bounded number of messages, through relays if necessary, so the number of shuffled rows
grows linearly with the corpus. Hashes are used only for routing, never for equality checks, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from mansard.llm.documents import doc_order, text_or_empty
from mansard.llm.kernels import substring_tasks as schemas
from mansard.llm.kernels.bucket_refinement import GRAM_BYTES
from mansard.llm.kernels.parcels import SHUFFLE_PAYLOAD_SCHEMA, Exchange
from mansard.llm.kernels.substring_tasks import MAX_COUNT, SubstringTasks
from mansard.workspace import ScratchSpace

_TEXT_BYTES_PER_ANCHOR_SHARD = 32 * 2**20
_SEGMENT_BYTES_PER_SHARD = 16 * 2**20
_TAG_BYTES = 4
_MAX_TASKS = 100_000


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = 4 * 2**20,
    crowded_above: int = 4096,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs in an earlier document.

    Substrings are matched against the original input and never span documents. Returns one row per input row, with
    ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte offsets, the ``kept`` bytes, and
    those bytes decoded as ``text``, where partially removed characters become U+FFFD.

    Null text is treated as empty, and a very long text gets its own block. Repeats within a document are retained, and
    rows with the same id are not deduplicated against each other. Other columns are ignored. Empty input gives empty
    output. ``block_bytes``, ``crowded_above`` (the segment count above which an anchor is spread across shards) and
    ``fan_out`` (the maximum number of messages a block or shard sends) only affect how the work is partitioned.
    """
    if not GRAM_BYTES <= min_bytes <= MAX_COUNT or crowded_above >= MAX_COUNT:
        raise ValueError(
            f"min_bytes must be at least {GRAM_BYTES}; it and crowded_above must be below {MAX_COUNT}."
        )
    if fan_out < 2:
        raise ValueError(
            "A sender needs at least two parcels to reach several receivers."
        )
    scratch = ScratchSpace(docs.sparkSession, "substrings")
    min_shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = SubstringTasks(min_bytes, block_bytes, crowded_above)

    texts = docs.select(
        col("doc_id").cast("long"),
        doc_order().alias("order"),
        text_or_empty().cast("binary").alias("text"),
    )
    packed = texts.mapInArrow(tasks.pack, schemas.BLOCKS_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks, metrics = scratch.measured(
        packed, size=expr("sum(aggregate(lengths, 0L, (total, n) -> total + n))")
    )
    tasks = replace(
        tasks,
        anchor_shards=max(
            min_shards, (metrics["size"] or 0) // _TEXT_BYTES_PER_ANCHOR_SHARD
        ),
    )

    n_blocks = max(metrics["rows"], 1)

    def create_exchanges(
        n_shards: int, request_schema: pa.Schema, response_schema: pa.Schema
    ) -> tuple[Exchange, Exchange]:
        request_exchange = Exchange(
            request_schema, "block", "shard", n_blocks, n_shards, fan_out
        )
        return request_exchange, Exchange(
            response_schema, "shard", "block", n_shards, n_blocks, fan_out
        )

    anchor_exchange, shared_exchange = create_exchanges(
        tasks.anchor_shards, schemas.ANCHORS_SCHEMA, schemas.SHARED_ANCHORS_SCHEMA
    )
    anchors = blocks.mapInArrow(
        _make_row_mapper(tasks.list_anchors, anchor_exchange), SHUFFLE_PAYLOAD_SCHEMA
    )
    shared_anchors, metrics = scratch.measured(
        _query_shards(anchors, anchor_exchange, tasks.find_shared, shared_exchange),
        size=F.sum("size"),
    )
    segment_bytes = (metrics["size"] or 0) // _TAG_BYTES * min_bytes
    tasks = replace(
        tasks, segment_shards=max(min_shards, segment_bytes // _SEGMENT_BYTES_PER_SHARD)
    )
    segment_exchange, flag_exchange = create_exchanges(
        tasks.segment_shards, schemas.SEGMENTS_SCHEMA, schemas.DUPLICATE_FLAGS_SCHEMA
    )

    def emit_segments(block: pa.Table, messages: pa.Table) -> pa.Table:
        return segment_exchange.pack(
            tasks.send_segments(block, shared_exchange.open(messages))
        )

    def remove_duplicates(block: pa.Table, messages: pa.Table) -> pa.Table:
        anchor_messages = messages.filter(~pc.field("is_verdict"))
        flag_messages = messages.filter(pc.field("is_verdict"))
        return tasks.remove_windows(
            block,
            shared_exchange.open(anchor_messages),
            flag_exchange.open(flag_messages),
        )

    duplicate_flags = _query_shards(
        _cogroup_by_block(
            blocks, shared_anchors, emit_segments, SHUFFLE_PAYLOAD_SCHEMA
        ),
        segment_exchange,
        tasks.judge_windows,
        flag_exchange,
    )
    responses = shared_anchors.withColumn("is_verdict", lit(False)).union(
        duplicate_flags.withColumn("is_verdict", lit(True))
    )
    deduped_docs = _cogroup_by_block(
        blocks, responses, remove_duplicates, schemas.DOCUMENTS_SCHEMA
    )
    return deduped_docs.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        "spans",
        "kept",
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def _make_row_mapper(
    task: Callable[[pa.RecordBatch], pa.Table], exchange: Exchange
) -> Callable:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from exchange.pack(task(batch.slice(index, 1))).to_batches()

    return map_batches


def _query_shards(
    messages: DataFrame,
    request_exchange: Exchange,
    task: Callable[[pa.Table], pa.Table],
    response_exchange: Exchange,
) -> DataFrame:
    """Route messages to their shards, process each shard in its own Spark task, and route responses to their blocks."""
    requests = _relay_messages(messages, request_exchange).withColumn(
        "shard", col("route").cast("int")
    )
    shards = requests.repartitionById(
        min(request_exchange.n_receivers, _MAX_TASKS), "shard"
    ).groupBy("shard")
    return _relay_messages(
        shards.applyInArrow(
            lambda group: response_exchange.pack(task(request_exchange.open(group))),
            SHUFFLE_PAYLOAD_SCHEMA,
        ),
        response_exchange,
    )


def _relay_messages(
    messages: DataFrame, exchange: Exchange, level: int = 1
) -> DataFrame:
    """Forward messages to the last level of the exchange. Each relay handles about one sender's worth of bytes."""
    if level == exchange.n_levels:
        return messages
    relay_id = pmod(
        xxhash64("sender"),
        lit(math.ceil(exchange.n_senders / exchange.n_routes(level))),
    )
    relay_groups = messages.withColumn("relay", relay_id).groupBy("route", "relay")
    repacked = relay_groups.applyInArrow(
        lambda group: exchange.pack(exchange.open(group), level + 1),
        SHUFFLE_PAYLOAD_SCHEMA,
    )
    return _relay_messages(repacked, exchange, level + 1)


def _cogroup_by_block(
    blocks: DataFrame,
    messages: DataFrame,
    task: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        blocks.groupBy("block")
        .cogroup(messages.groupBy("route"))
        .applyInArrow(task, schema)
    )
