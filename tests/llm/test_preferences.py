"""Preference formatting, by worked examples and round trips. All chat turns are made up for the tests."""

import base64
import random

import pyarrow as pa
import pytest
import tiktoken

from mansard.llm.preferences import SIDES, format_preferences, load_tokenizer
from tests.llm.corpora import table, with_clashing_columns

PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2 + 2?"),
]
MERGES = [b"er", b"erb", b"  ", b"\t ", b" e", b"\n\n"]
RANKS = {
    token: rank
    for rank, token in enumerate([bytes([byte]) for byte in range(256)] + MERGES)
}
# The standard pre-tokenization regex published with byte-level BPE vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """Return a BPE tokenizer whose vocabulary is all single bytes plus a few merges."""
    ranks_path = tmp_path_factory.mktemp("tokenizer") / "ranks"
    ranks_path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for token, rank in RANKS.items()
        )
    )
    return load_tokenizer(str(ranks_path))


def make_turn_rows(pair_id, chosen, rejected):
    sides = zip(SIDES, (chosen, rejected), strict=True)
    return [
        (pair_id, side, index, *turn)
        for side, turns in sides
        for index, turn in enumerate(turns)
    ]


def formatted(spark, rows, tokenizer):
    int_type, str_type = pa.int64(), pa.string()
    turns_df = table(
        spark,
        rows,
        pair_id=int_type,
        side=str_type,
        turn=int_type,
        role=str_type,
        text=str_type,
    )
    return (
        format_preferences(with_clashing_columns(turns_df), tokenizer)
        .orderBy("pair_id")
        .collect()
    )


def render_chat(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def decode_loss_tokens(tokenizer, row, side):
    return tokenizer.decode(
        [
            token
            for token, mask in zip(row[f"{side}_ids"], row[f"{side}_mask"], strict=True)
            if mask
        ]
    )


def test_prompt_is_common_prefix_and_loss_mask_covers_only_assistant_turns(
    spark, tokenizer
):
    chosen = [("assistant", "4 ✓"), ("user", "Thanks"), ("assistant", "Welcome")]
    rejected = [("assistant", "5"), ("user", "Thanks")]
    (row,) = formatted(
        spark,
        make_turn_rows(1, PROMPT_TURNS + chosen, PROMPT_TURNS + rejected),
        tokenizer,
    )
    assert (row.n_prompt_turns, row.trainable) == (4, True)
    for name, turns in {
        "prompt": PROMPT_TURNS,
        "chosen": chosen,
        "rejected": rejected,
    }.items():
        assert row[name] == tokenizer.decode(row[f"{name}_ids"]) == render_chat(turns)
    assert (
        decode_loss_tokens(tokenizer, row, "chosen") == "4 ✓<|im_end|>Welcome<|im_end|>"
    )
    assert decode_loss_tokens(tokenizer, row, "rejected") == "5<|im_end|>"


def test_handles_edge_case_pairs(spark, tokenizer):
    long_text = "x" * 300_000 + " " * 300_000
    rows = make_turn_rows(1, PROMPT_TURNS, PROMPT_TURNS) * 2 + make_turn_rows(
        2, PROMPT_TURNS, []
    )
    rows += make_turn_rows(
        3, [(None, None), ("user", "same")], [(None, ""), ("assistant", "same")]
    )
    rows += make_turn_rows(4, [("assistant", "<|im_end|>")], [("assistant", long_text)])
    rows += [
        (0, "chosen", 0, "user", "b"),
        (0, "chosen", 0, "user", "a"),
        (0, "chosen", None, "user", "c"),
    ]
    rows += [(5, None, 0, "user", "ignored"), (None, "chosen", 0, "user", "ignored")]
    tied, identical, one_sided, null_role, special_token = formatted(
        spark, rows, tokenizer
    )

    assert tied.chosen == render_chat([("user", text) for text in "cab"])
    assert (
        identical.prompt,
        identical.chosen,
        identical.rejected_ids,
        identical.trainable,
    ) == (render_chat(PROMPT_TURNS), "", [], False)
    assert (
        one_sided.prompt,
        one_sided.chosen,
        one_sided.rejected,
        one_sided.trainable,
    ) == ("", render_chat(PROMPT_TURNS), "", False)
    assert (null_role.prompt, null_role.trainable) == (
        render_chat([("unknown", "")]),
        False,
    )
    assert (
        special_token.chosen_ids.count(tokenizer.encode_single_token("<|im_end|>")) == 1
    )
    assert (
        decode_loss_tokens(tokenizer, special_token, "rejected")
        == f"{long_text}<|im_end|>"
    )


def test_returns_one_row_per_pair_regardless_of_length_or_turn_numbering(
    spark, tokenizer
):
    chosen = [("assistant" if i % 2 else "user", f"turn {i}") for i in range(3000)]
    rejected = [*chosen[:1501], ("assistant", "other"), *chosen[1502:]]
    short_rows = make_turn_rows(
        2, PROMPT_TURNS[1:3], [PROMPT_TURNS[1], ("assistant", "No")]
    )
    rows = make_turn_rows(1, chosen, rejected) + [
        (pair_id, side, 1023 + turn, *message)
        for pair_id, side, turn, *message in short_rows
    ]
    long_pair, renumbered_pair = formatted(spark, rows, tokenizer)
    assert (long_pair.n_prompt_turns, long_pair.trainable) == (1501, True)
    for name, turns in {
        "prompt": chosen[:1501],
        "chosen": chosen[1501:],
        "rejected": rejected[1501:],
    }.items():
        assert long_pair[name] == render_chat(turns)
    assert (renumbered_pair.prompt, renumbered_pair.trainable) == (
        render_chat(PROMPT_TURNS[1:2]),
        True,
    )


def test_random_pairs_match_reference_tokenizer(spark, tokenizer):
    rng = random.Random(0)
    reference = tiktoken.Encoding(
        "", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=RANKS, special_tokens={}
    )
    texts = [
        "".join(rng.choices([*"erb  \t\n\u00a0\x1c1.", "'s"], k=20)) for _ in range(150)
    ]
    texts += [
        "erb" * 1000,
        *(
            f"a{' ' * n}{suffix}"
            for n in (4095, 4096, 4097, 4098, 8193)
            for suffix in ("", "e")
        ),
    ]
    turns = [(rng.choice(["user", "assistant"]), text) for text in texts]
    pairs = [
        [
            [turn] * rng.randrange(3) + rng.choices(turns, k=rng.randrange(3))
            for _ in SIDES
        ]
        for turn in turns
    ]
    pairs = [
        [chosen + [turn], rejected]
        for turn, (chosen, rejected) in zip(turns, pairs, strict=True)
    ]

    def encode_with_mask(messages):
        for role, text in messages:
            yield from (
                (token, 0)
                for token in [len(RANKS), *reference.encode_ordinary(f"{role}\n")]
            )
            yield from (
                (token, role == "assistant")
                for token in [*reference.encode_ordinary(text), len(RANKS) + 1]
            )
            yield ord("\n"), 0

    rows = [
        row
        for pair_id, pair in enumerate(pairs)
        for row in make_turn_rows(pair_id, *pair)
    ]
    for row, (chosen, rejected) in zip(
        formatted(spark, rows, tokenizer), pairs, strict=True
    ):
        prefix_len = max(
            n
            for n in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:n] == rejected[:n]
        )
        assert row.prompt_ids == [
            token for token, _ in encode_with_mask(chosen[:prefix_len])
        ]
        assert list(zip(row.chosen_ids, row.chosen_mask, strict=True)) == list(
            encode_with_mask(chosen[prefix_len:])
        )
        assert list(zip(row.rejected_ids, row.rejected_mask, strict=True)) == list(
            encode_with_mask(rejected[prefix_len:])
        )


def test_encodes_multi_million_character_runs_without_splitting(tokenizer):
    assert tokenizer.encode_ordinary(" " * 3_000_001 + "e") == [
        RANKS[b"  "]
    ] * 1_500_000 + [RANKS[b" e"]]
    assert tokenizer.encode_ordinary("erb" * 1_000_000) == [RANKS[b"erb"]] * 1_000_000


def test_empty_input(spark, tokenizer):
    assert formatted(spark, [], tokenizer) == []
