"""Format preference pairs for training as a shared prompt and two masked completions in ChatML format."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    equal_null,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from mansard.llm.kernels.chat_tokens import (
    ASSISTANT_ROLE,
    TOKENS_SCHEMA,
    TURN_END,
    TURN_START,
    encode_turns,
)
from mansard.operators.columns import with_columns_evaluated_once

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE. The usual \s+(?!\S) is rewritten with atomic groups, which match the
# same text but do not overflow the regex engine's stack on a million consecutive spaces.
_PRETOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,4096}(?!\S))+|\s+"""


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a byte-level BPE tokenizer from a local rank file, assigning the next two ids to the turn delimiters.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a rank file, or set TOKENIZER_DIR.")
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    next_id = max(ranks.values()) + 1
    special_tokens = {TURN_START: next_id, TURN_END: next_id + 1}
    return tiktoken.Encoding(
        "chat",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def format_preferences(turns: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """Split each conversation pair after its longest common prefix of turns, then render and tokenize the segments.

    ``turns`` has ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``; both sides use the same
    turn numbering. Each output row has ``n_prompt_turns``, the ``prompt``, ``chosen`` and ``rejected`` texts, their
    token ``_ids``, and a ``_mask`` for each completion that is 1 for assistant tokens. Concatenating the prompt and a
    completion gives the full conversation. ``trainable`` is true when both completions contain an assistant turn.

    Each pair produces exactly one row regardless of turn count or numbering, so it must fit in a task's memory.
    Nothing is truncated, and the token ids match the tokenizer's output for texts of any length.

    A null text is treated as empty and a null role as ``unknown``. Null turn numbers sort first, and ties are broken
    by role and text. Duplicate rows count once. Identical sides have empty completions, and a missing side is an
    empty conversation; neither case is trainable. Rows with a null ``pair_id`` or any other ``side`` value are
    ignored, as are other columns. Empty input produces empty output.
    """
    turn_matches = array_append(zip_with("chosen", "rejected", equal_null), False)
    prefix_length = (array_position(turn_matches, False) - 1).cast("int")
    n_prompt_turns = col("n_prompt_turns")
    segments = {"prompt": F.slice("chosen", 1, n_prompt_turns)}
    segments |= {side: F.slice(side, n_prompt_turns + 1, size(side)) for side in SIDES}
    split_pairs = with_columns_evaluated_once(
        _collect_pair_turns(turns), n_prompt_turns=prefix_length
    ).withColumns(segments)

    broadcast_tokenizer = turns.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf(TOKENS_SCHEMA)
    def encode(conversations: pa.Array) -> pa.Array:
        return encode_turns(broadcast_tokenizer.value, conversations)

    has_assistant_turn = [
        array_contains(col(side)["role"], ASSISTANT_ROLE) for side in SIDES
    ]
    return split_pairs.withColumns(
        {f"{name}_tokens": encode(name) for name in segments}
    ).select(
        "pair_id",
        "n_prompt_turns",
        (has_assistant_turn[0] & has_assistant_turn[1]).alias("trainable"),
        *(_render_turns(col(name)).alias(name) for name in segments),
        col("prompt_tokens.ids").alias("prompt_ids"),
        *(
            col(f"{side}_tokens")[field].alias(f"{side}_{field}")
            for side in SIDES
            for field in ("ids", "mask")
        ),
    )


def _collect_pair_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per ``pair_id``. Rows are deduplicated map-side before the shuffle."""
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    turn_struct = struct("turn", role, coalesce("text", lit("")).alias("text"))

    def collect_side_turns(side: str) -> Column:
        sorted_turns = sort_array(collect_set(when(col("side") == side, turn_struct)))
        return transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(side)

    valid_turns = turns.select("pair_id", "side", "turn", "role", "text").filter(
        col("side").isin(*SIDES)
    )
    return (
        valid_turns.filter("pair_id IS NOT NULL")
        .groupBy("pair_id")
        .agg(*map(collect_side_turns, SIDES))
    )


def _render_turns(turns: Column) -> Column:
    def render(turn: Column) -> Column:
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(TURN_END + "\n")
        )

    return array_join(transform(turns, render), "")
