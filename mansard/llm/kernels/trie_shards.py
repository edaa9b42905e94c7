"""Stack-based traversal of sorted paths that emits their trie nodes bottom-up."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

# A path is a concatenation of turn hashes. It is terminated by a space so that it sorts before its extensions.
TURN_HASH_LENGTH = 32
ENDINGS_PER_ROW = 2**16
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

# Each row is a complete node, one shard's partial aggregate for a splitter trie node, or a chunk of the
# conversation IDs that end at a node.
SHARD_ROWS_SCHEMA = pa.schema(
    [
        ("node", pa.binary()),
        ("parent", pa.binary()),
        ("is_part", pa.bool_()),
        *(
            (name, pa.int64())
            for name in ("conv_id", "depth", "parent_conv_id", "n_tokens", *SUM_COLUMNS)
        ),
        ("conv_ids", pa.list_(pa.int64())),
    ]
)
DIGESTS_SCHEMA = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

_BATCH_ROWS = 1024
_NODE_BYTES = 16


def build_splitter_trie(splitters: Iterable[str]) -> dict:
    """Build a trie of the splitter paths as nested dicts keyed by turn. Only these nodes can span multiple shards."""
    trie: dict = {}
    for key in splitters:
        node = trie
        for turn in _split_turns(key):
            node = node.setdefault(turn, {})
    return trie


@dataclass
class _OpenNode:
    """A node on the current conversation's path, with running aggregates for its subtree within this shard."""

    node: bytes
    turn: str
    n_tokens: int
    in_skeleton: dict | None
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    endings: list[int] = field(default_factory=list)
    finished_children: list[dict] = field(default_factory=list)

    def child(self, turn: str, n_tokens: int, conv_id: int) -> _OpenNode:
        node_id = hashlib.blake2b(
            self.node + turn.encode(), digest_size=_NODE_BYTES
        ).digest()
        return _OpenNode(
            node_id, turn, n_tokens, (self.in_skeleton or {}).get(turn), conv_id
        )

    def take_endings(self) -> dict:
        conv_ids, self.endings = self.endings, []
        return {"node": self.node, "conv_ids": conv_ids}


def walk_shards(
    splitter_trie: dict, splitters: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``SHARD_ROWS_SCHEMA`` batches from conversations sorted by shard (``range``) and then by ``key``."""
    for shard, paths in groupby(_iter_rows(batches), itemgetter("range")):
        next_splitter = splitters[shard] if shard < len(splitters) else None
        yield from _iter_record_batches(
            _walk_shard(splitter_trie, next_splitter, paths), SHARD_ROWS_SCHEMA
        )


def digest_endings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 of each node's comma-joined ``ids``, streaming the ordered chunks to bound memory use."""

    def hash_chunks(node_id: bytes, chunks: Iterable[dict]) -> dict:
        digest = hashlib.sha256()
        for index, chunk in enumerate(chunks):
            digest.update((b"," if index else b"") + chunk["ids"].encode())
        return {"node": node_id, "ends_sha256": digest.hexdigest()}

    return _iter_record_batches(
        (
            hash_chunks(*group)
            for group in groupby(_iter_rows(batches), itemgetter("node"))
        ),
        DIGESTS_SCHEMA,
    )


def _walk_shard(
    splitter_trie: dict, next_splitter: str | None, paths: Iterable[dict]
) -> Iterator[dict]:
    stack: list[_OpenNode] = []
    for path in paths:
        conv_id = path["conv_id"]
        turns = _split_turns(path["key"])
        stack = stack or [_OpenNode(bytes(_NODE_BYTES), "", 0, splitter_trie, conv_id)]
        prefix_depth = _common_prefix_depth(stack, turns)
        while len(stack) > prefix_depth + 1:
            yield from _pop_node(stack, is_last=True)
        for turn, n_tokens in zip(
            turns[prefix_depth:], path["tokens"][prefix_depth:], strict=True
        ):
            stack.append(stack[-1].child(turn, n_tokens, conv_id))
        stack[-1].n_convs += 1
        stack[-1].endings.append(conv_id)
        if len(stack[-1].endings) == ENDINGS_PER_ROW:
            yield stack[-1].take_endings()

    # The next shard starts at its splitter's path, so exactly the nodes on that path continue into it.
    n_continuing = (
        0
        if next_splitter is None
        else _common_prefix_depth(stack, _split_turns(next_splitter)) + 1
    )
    while stack:
        yield from _pop_node(stack, is_last=len(stack) > n_continuing)


def _pop_node(stack: list[_OpenNode], is_last: bool) -> Iterator[dict]:
    """Finalize the deepest node and merge its aggregates into its parent.

    Only the shard with a node's last conversation counts the node itself, so partial aggregates can be summed.
    """
    node = stack.pop()
    node.n_leaves += is_last and not node.n_children
    node.saved_tokens += node.n_tokens * (node.n_convs - is_last)
    if node.endings:
        yield node.take_endings()
    for child in node.finished_children:
        yield child | {"parent_conv_id": node.conv_id}

    row = {
        name: getattr(node, name)
        for name in ("node", "conv_id", "n_tokens", *SUM_COLUMNS)
    }
    row.update(depth=len(stack), is_part=node.in_skeleton is not None)
    if not stack:
        yield row
        return
    parent = stack[-1]
    parent.conv_id = min(parent.conv_id, node.conv_id)
    parent.n_convs += node.n_convs
    parent.n_children += is_last
    parent.n_leaves += node.n_leaves
    parent.saved_tokens += node.saved_tokens
    row["parent"] = parent.node
    if parent.in_skeleton is None:
        parent.finished_children.append(row)
    else:
        yield row


def _common_prefix_depth(stack: list[_OpenNode], turns: list[str]) -> int:
    """Return the length of the common prefix of ``turns`` and the path on the stack."""
    depth = 0
    while (
        depth < min(len(stack) - 1, len(turns))
        and stack[depth + 1].turn == turns[depth]
    ):
        depth += 1
    return depth


def _split_turns(key: str) -> list[str]:
    """Split a key or splitter (a truncated key) into turn hashes, dropping any trailing partial hash."""
    path = key.partition(" ")[0]
    return [
        path[end - TURN_HASH_LENGTH : end]
        for end in range(TURN_HASH_LENGTH, len(path) + 1, TURN_HASH_LENGTH)
    ]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
