"""Build a prefix trie over conversation turns to measure the savings from sharing common prefixes.

1. Encode each conversation as a path of turn digests, and range-partition the paths into shards by sampled splitters.
2. A node's members are contiguous in sort order, so a node can span shards only if it lies on a splitter's path.
   The trie of those paths, the splitter trie, is broadcast; its size is bounded by the size of the splitters.
3. Each shard scans its sorted paths once and finalizes every node that is not in the splitter trie.
4. For nodes in the splitter trie, shards emit partial sums that are merged in a single aggregation.

Identical paths are ordered by id, which prevents skew: a prefix or full conversation shared by a third of the rows is
spread over a third of the shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    left,
    lit,
    lpad,
    octet_length,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mansard.llm.kernels.trie_shards import (
    DIGESTS_SCHEMA,
    SHARD_ROWS_SCHEMA,
    SUM_COLUMNS,
    TURN_HASH_LENGTH,
    digest_endings,
    build_splitter_trie,
    walk_shards,
)
from mansard.llm.splitters import RangeSplitters
from mansard.operators.joins import join_lookup
from mansard.workspace import ScratchSpace, materialize_to_parquet

NODE_COLUMNS = (
    "node",
    "parent",
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_tokens",
    *SUM_COLUMNS,
)

# A splitter holds up to 64 turns plus an id. Conversations with a longer common prefix stay in the same shard.
_MAX_SPLITTER_LENGTH = 65 * TURN_HASH_LENGTH


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two DataFrames.

    ``nodes`` has one row per distinct prefix of turns, including the empty prefix at the root. A node's members are
    the conversations that start with its prefix. Each row has the ``node`` and ``parent`` ids, the smallest member id
    of each (``conv_id`` and ``parent_conv_id``), ``depth``, the last turn's word count as ``n_tokens``, ``n_convs``
    and ``n_children``. ``n_leaves`` and ``saved_tokens``, the number of words saved by processing each node only once,
    cover the node's entire subtree.

    ``endings`` has the ``conv_ids`` that end at each ``node`` in ascending order, split over multiple rows if needed.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each node.

        SHA-256 cannot be computed in parallel, so each node's chunks of ids are hashed sequentially.
        """
        id_chunks = self.endings.select("node", "conv_ids").repartition("node")
        sorted_chunks = id_chunks.sortWithinPartitions(
            "node", col("conv_ids")[0], element_at("conv_ids", -1)
        )
        id_strings = sorted_chunks.select(
            "node", array_join(col("conv_ids").cast("array<string>"), ",").alias("ids")
        )
        digests = id_strings.mapInArrow(
            digest_endings, from_arrow_schema(DIGESTS_SCHEMA)
        )
        nodes = self.nodes.join(digests.hint("merge"), "node", "left")
        return nodes.withColumn(
            "ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256))
        )


def collect_turns(turns: DataFrame) -> DataFrame:
    """Return one row per ``conv_id``, with ``turns`` as an array of ``role`` and ``text`` structs sorted by ``turn``.

    A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by role and text.
    Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` are ignored, as are other columns.
    """
    turn_fields = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    sorted_turns = sort_array(collect_list(struct("turn", *turn_fields)))
    turns_col = transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(
        "turns"
    )
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns_col)


def build_prefix_trie(
    conversations: DataFrame, *, n_shards: int | None = None
) -> PrefixTrie:
    """Build a trie from rows with an integer ``conv_id`` and ``turns``, as returned by :func:`collect_turns`.

    Turns are compared by a 128-bit digest of their role and full text, with nulls treated as empty. Words are split
    on ASCII whitespace. A conversation with empty or null ``turns`` ends at the root, and long conversations are never
    truncated. Every row counts as a member, including duplicates. Rows with a null id are ignored, as are other
    columns. Empty input produces no nodes, not even a root. ``n_shards`` defaults to the number of shuffle partitions
    and only affects partitioning.
    """
    spark = conversations.sparkSession
    with ScratchSpace(spark, "paths") as scratch:
        paths = scratch.table(_encode_paths(conversations))
        splitters = RangeSplitters.sample(
            paths, col("key"), size("tokens") + 1, _MAX_SPLITTER_LENGTH, n_shards
        )
        broadcast_splitters = spark.sparkContext.broadcast(
            (build_splitter_trie(splitters.keys), splitters.keys)
        )
        shards = splitters.partition(paths, col("key")).sortWithinPartitions(
            "range", "key"
        )
        shard_rows = shards.mapInArrow(
            lambda batches: walk_shards(*broadcast_splitters.value, batches),
            from_arrow_schema(SHARD_ROWS_SCHEMA),
        )
        shard_rows = materialize_to_parquet(shard_rows, "trie")

    partial_nodes = shard_rows.where("is_part").groupBy(
        "node", "parent", "depth", "n_tokens"
    )
    merged_nodes = partial_nodes.agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    )
    nodes = shard_rows.where("NOT is_part").unionByName(
        merged_nodes, allowMissingColumns=True
    )
    with_parents = join_lookup(
        nodes,
        merged_nodes.selectExpr("node AS parent", "conv_id AS in_skeleton"),
        ["parent"],
        "left",
    )
    with_parents = with_parents.withColumn(
        "parent_conv_id", coalesce("parent_conv_id", "in_skeleton")
    )
    return PrefixTrie(
        with_parents.select(*NODE_COLUMNS),
        shard_rows.where("is_part IS NULL").select("node", "conv_ids"),
    )


def _encode_paths(conversations: DataFrame) -> DataFrame:
    """Return each conversation's word count per turn and a sort ``key`` that orders by path, then by id."""

    def hash_turn(turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        return left(
            sha2(concat_ws(":", octet_length(role), role, text), 256),
            lit(TURN_HASH_LENGTH),
        )

    conv_id = col("conv_id").cast("long")
    turns = coalesce("turns", array())
    sortable_id = lpad(F.hex(conv_id.bitwiseXOR(-(2**63))), 16, "0")
    return conversations.where("conv_id IS NOT NULL").select(
        conv_id,
        concat_ws(" ", array_join(transform(turns, hash_turn), ""), sortable_id).alias(
            "key"
        ),
        transform(
            turns, lambda turn: zeroifnull(regexp_count(turn["text"], lit(r"\S+")))
        ).alias("tokens"),
    )
