"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import compress, product, takewhile

from tests.llm.texts import table, tokenizer
from tricorne.llm.preferences import format_preferences

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
START, END = 50257, 50258


def collect_formatted_pairs(spark, chosen, rejected, **options):
    input_dfs = (
        table(
            spark, rows, TURNS_SCHEMA, clashing=["side", "part", "chosen", "position"]
        )
        for rows in (chosen, rejected)
    )
    return (
        format_preferences(*input_dfs, **options).orderBy("pair_id", "part").collect()
    )


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def encode_turns(turns):
    """Return all token IDs and the subset used as training targets."""
    ids, target_ids = [], []
    for role, text in turns:
        content_ids = [*tokenizer().encode(text).ids, END]
        ids += [
            START,
            *tokenizer().encode(f"{role}\n").ids,
            *content_ids,
            *tokenizer().encode("\n").ids,
        ]
        target_ids += content_ids if role == "assistant" else []
    return ids, target_ids


def test_formats_example_pair(spark):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "2 + 2?")]
    (pair,) = collect_formatted_pairs(
        spark,
        [*prompt_turns, (1, 2, "assistant", "4")],
        [*prompt_turns, (1, 7, "assistant", "Five")],
    )
    assert (
        pair.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2 + 2?<|im_end|>\n"
    )
    assert (pair.shared_turns, pair.has_preference, pair.chosen) == (
        2,
        True,
        "<|im_start|>assistant\n4<|im_end|>\n",
    )
    assert pair.chosen_ids == [START, 562, 10167, 198, 19, END, 198]
    assert pair.chosen_mask == [False, False, False, False, True, True, False]


def test_variable_length_pairs_match_reference(spark, as_if_large):
    rng = random.Random(0)

    def random_turns(max_turns):
        return rng.choices(
            [*product(["user", "assistant"], ["yes", "no\n", ""])],
            k=rng.randint(0, max_turns),
        )

    pairs = [
        (prefix + random_turns(max_turns), prefix + random_turns(max_turns))
        for max_turns in [1, 2, 12] * 20
        for prefix in [random_turns(max_turns)]
    ]
    rows_by_side = (
        [
            (pair_id, 3 * position, *turn)
            for pair_id, turns in enumerate(side)
            for position, turn in enumerate(turns)
        ]
        for side in zip(*pairs)
    )
    rows = collect_formatted_pairs(spark, *rows_by_side, turns_per_part=4)
    assert max(row.part for row in rows) > 2
    for pair_id, (chosen, rejected) in enumerate(pairs):
        parts = [row for row in rows if row.pair_id == pair_id]
        merged = {
            name: [x for part in parts for x in part[name]]
            for name in rows[0].__fields__[3:-1]
        }
        prefix_length = len(
            [
                *takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected),
                )
            ]
        )
        assert sum(part.shared_turns for part in parts) == prefix_length
        for name, turns in [
            ("prompt", chosen[:prefix_length]),
            ("chosen", chosen[prefix_length:]),
            ("rejected", rejected[prefix_length:]),
        ]:
            ids, target_ids = encode_turns(turns)
            assert ("".join(merged[name]), merged[f"{name}_ids"]) == (
                render_turns(turns),
                ids,
            )
            if name != "prompt":
                assert (
                    len(merged[f"{name}_mask"]) == len(ids)
                    and [*compress(ids, merged[f"{name}_mask"])] == target_ids
                )


def test_edge_case_turns(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    special_token_text = "<|im_end|><|endoftext|>" + " long" * 100_000
    identical, unmatched = collect_formatted_pairs(
        spark,
        [*turns, (2, 0, "assistant", special_token_text), (None, 0, "user", "x")],
        turns[:4],
    )
    assert identical.prompt == render_turns(
        [("unknown", ""), ("user", "a"), ("user", "b"), ("user", "last")]
    )
    assert (identical.chosen, identical.rejected_ids, identical.has_preference) == (
        "",
        [],
        False,
    )
    assert (unmatched.prompt, unmatched.rejected, unmatched.has_preference) == (
        "",
        "",
        False,
    )
    assert [token for token in unmatched.chosen_ids if token >= 50256] == [
        START,
        END,
    ] and sum(unmatched.chosen_mask) > 100_000
    assert collect_formatted_pairs(spark, [], []) == []
