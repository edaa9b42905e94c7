"""Tokenise chat turns into token ids and a loss mask."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import tiktoken

from mansard.llm.kernels.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
)

TOKENS_SCHEMA = "ids array<int>, mask array<tinyint>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT_ROLE = "assistant"


def encode_turns(encoding: tiktoken.Encoding, conversations: pa.Array) -> pa.Array:
    """Encode each conversation as token ids and a loss mask that is 1 on assistant text and its end-of-turn token.

    Roles and texts are encoded as ordinary text, so a special token in user input cannot start or end a turn.
    """
    start_id, end_id = map(encoding.encode_single_token, (TURN_START, TURN_END))
    newline_ids = encoding.encode_ordinary("\n")
    all_ids, all_masks = [], []
    for turns in conversations:
        ids, mask = [], []
        for turn in turns.as_py():
            header = [start_id, *encoding.encode_ordinary(turn["role"] + "\n")]
            body = [*encoding.encode_ordinary(turn["text"]), end_id]
            ids += header + body + newline_ids
            mask += (
                [0] * len(header)
                + [turn["role"] == ASSISTANT_ROLE] * len(body)
                + [0] * len(newline_ids)
            )
        all_ids.append(np.array(ids, np.int32))
        all_masks.append(np.array(mask, np.int8))
    offsets = lengths_to_offsets([len(ids) for ids in all_ids])
    return to_struct_array(
        ids=to_list_array(offsets, np.concatenate(all_ids)),
        mask=to_list_array(offsets, np.concatenate(all_masks)),
    )
