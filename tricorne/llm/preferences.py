"""Format preference pairs for training by splitting two conversations into a shared prompt and two completions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    transform,
)

from tricorne.llm.kernels.encoder import TokenEncoder
from tricorne.llm.kernels.ragged import (
    to_list_array,
    sizes_to_offsets,
    concat_list_groups,
)
from tricorne.llm.tasks import sliced_udf, to_valid_text
from tricorne.llm.vocabularies import BYTE_LEVEL_TOKENIZER, broadcast_encoder
from tricorne.plans.joins import lookup_join
from tricorne.plans.materialize import frees_scratch, materialize
from tricorne.plans.ordering import with_position

_SIDES = ("chosen", "rejected")
_TOKENS_SCHEMA = (
    "prompt_ids ARRAY<INT>, chosen_ids ARRAY<INT>, chosen_mask ARRAY<BOOLEAN>,"
    " rejected_ids ARRAY<INT>, rejected_mask ARRAY<BOOLEAN>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as ``start``, role, newline, text, ``end``, newline.

    The two markers have dedicated token ids, by default the first two after the vocabulary. A marker string inside a
    message is encoded as plain text, so it cannot inject a turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    marker_ids: tuple[int, int] | None = None
    trained_role: str = "assistant"
    missing_role: str = "unknown"


DEFAULT_TEMPLATE = ChatTemplate()


@frees_scratch
def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    pair_id: str = "conv_id",
    template: ChatTemplate = DEFAULT_TEMPLATE,
    tokenizer: str = BYTE_LEVEL_TOKENIZER,
    turns_per_part: int = 1000,
) -> DataFrame:
    """Build tokenized preference pairs from two tables of ``turn, role, text`` rows, matched on ``pair_id``.

    Returns ``pair_id, part, shared_turns``, the texts ``prompt, chosen, rejected``, their ``*_ids``, a ``*_mask`` for
    each completion, and ``has_preference``. The prompt is the longest common prefix of turns, compared by role and text
    and ignoring turn numbers. The prompt followed by a completion reproduces that conversation. The loss mask is true
    for the trained role's text and end marker. ``has_preference`` is true if both masks contain such a token.

    Each pair produces one row with ``part`` 0, unless a conversation has more than ``turns_per_part`` turns. It is then
    split into rows that give the same content when concatenated in ``part`` order, so no task collects the whole pair.

    Turns are ordered by number with nulls last, then by role and text. Duplicate rows are dropped. A null text becomes
    an empty string and a null role becomes the template's ``missing_role``. A missing conversation has no turns,
    identical conversations have empty completions, and rows with a null pair id are ignored.
    """
    turns = _prepare_turns(chosen, pair_id, template, "chosen").unionByName(
        _prepare_turns(rejected, pair_id, template, "rejected")
    )
    turn_matches = "zip_with(chosen, rejected, (one, other) -> one <=> other)"
    shared_turns_expr = f"if(follows_fork, 0, int(array_position(array_append({turn_matches}, false), false)) - 1) AS shared_turns"
    split_df = (
        _split_turns_into_parts(turns, turns_per_part)
        .selectExpr("*", shared_turns_expr)
        .selectExpr(
            "pair_id",
            "part",
            "shared_turns",
            "slice(chosen, 1, shared_turns) AS prompt",
            *(
                f"slice({side}, shared_turns + 1, size({side})) AS {side}"
                for side in _SIDES
            ),
        )
    )
    encoder = broadcast_encoder(chosen.sparkSession, tokenizer, plain_specials=True)

    def chat_tokens(batch: pa.StructArray) -> pa.Array:
        prompt, *completions = (
            _encode_turns(turn_lists, encoder.get(), template)
            for turn_lists in batch.flatten()
        )
        field_names = [
            "prompt_ids",
            *(f"{side}_{suffix}" for side in _SIDES for suffix in ("ids", "mask")),
        ]
        return pa.StructArray.from_arrays(
            [prompt[0], *completions[0], *completions[1]], field_names
        )

    chosen_has_trained_role, rejected_has_trained_role = (
        array_contains(f"{side}.role", template.trained_role) for side in _SIDES
    )
    return split_df.select(
        "pair_id",
        "part",
        "shared_turns",
        *(_render_turns(name, template).alias(name) for name in ("prompt", *_SIDES)),
        sliced_udf(chat_tokens, _TOKENS_SCHEMA)(struct("prompt", *_SIDES)).alias(
            "tokens"
        ),
        (chosen_has_trained_role & rejected_has_trained_role).alias("has_preference"),
    ).selectExpr("* EXCEPT (tokens, has_preference)", "tokens.*", "has_preference")


def _prepare_turns(
    rows: DataFrame, pair_id: str, template: ChatTemplate, side: str
) -> DataFrame:
    return rows.select(
        col(pair_id).alias("pair_id"),
        lit(side).alias("side"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        to_valid_text(coalesce("role", lit(template.missing_role))).alias("role"),
        to_valid_text("text").alias("text"),
    ).filter("pair_id IS NOT NULL")


def _split_turns_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each pair's turns into sorted arrays of at most ``turns_per_part`` turns.

    Returns ``pair_id, part, chosen, rejected, follows_fork``. ``follows_fork`` is true if the conversations diverge in
    an earlier part.
    """
    sort_columns = ["is_unnumbered", "turn", "role", "text"]

    def collect_sorted_turns(side: str) -> Column:
        sorted_turns = f"sort_array(array_distinct(collect_list(struct({', '.join(sort_columns)})) FILTER (WHERE side = '{side}')))"
        return expr(
            f"transform({sorted_turns}, turn -> struct(turn.role AS role, turn.text AS text)) AS {side}"
        )

    long_pairs = materialize(
        turns.groupBy("pair_id").count().filter(col("count") > turns_per_part)
    )

    def join_long_pairs(how: str) -> DataFrame:
        return lookup_join(
            turns,
            long_pairs.df,
            ["pair_id"],
            how,
            table_size=long_pairs.rows,
            key_counts=long_pairs.df,
        )

    short_pair_turns = join_long_pairs("left_anti") if long_pairs.rows else turns
    single_part_df = (
        short_pair_turns.repartition("pair_id")
        .groupBy("pair_id")
        .agg(*map(collect_sorted_turns, _SIDES))
    )
    single_part_df = single_part_df.selectExpr(
        "*", "0L AS part", "false AS follows_fork"
    )
    if not long_pairs.rows:
        return single_part_df

    numbered_turns = with_position(
        join_long_pairs("left_semi").distinct(),
        sort_columns,
        within=["pair_id", "side"],
    )
    parts = materialize(
        numbered_turns.groupBy(
            "pair_id", expr(f"position div {turns_per_part} AS part")
        ).agg(*map(collect_sorted_turns, _SIDES))
    ).df
    divergence_points = parts.groupBy("pair_id").agg(
        expr("min(part) FILTER (WHERE chosen <> rejected) AS fork")
    )
    multi_part_df = lookup_join(
        parts,
        divergence_points,
        ["pair_id"],
        table_size=long_pairs.rows,
        key_counts=long_pairs.df,
    )
    return single_part_df.unionByName(
        multi_part_df.selectExpr(
            "* EXCEPT (fork)", "coalesce(part > fork, false) AS follows_fork"
        )
    )


def _render_turns(turns_col: str, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return concat(
            lit(template.start),
            turn["role"],
            lit("\n"),
            turn["text"],
            lit(f"{template.end}\n"),
        )

    return array_join(transform(turns_col, render_turn), "")


def _encode_turns(
    turn_lists: pa.ListArray, encoder: TokenEncoder, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Return the token ids and loss mask for each list of turns.

    Segments are encoded separately, so no token spans a mask boundary.
    """
    roles, texts = turn_lists.flatten().flatten()
    start_id, end_id = template.marker_ids or (
        encoder.vocabulary_size,
        encoder.vocabulary_size + 1,
    )
    newline_ids = encoder.encode(pa.array(["\n"]))[0].tolist()
    is_trained = pc.equal(roles, template.trained_role).to_numpy(zero_copy_only=False)

    delimiters = pa.array([[start_id], [end_id], newline_ids], pa.list_(pa.uint32()))
    segments = pa.concat_arrays(
        [delimiters, to_list_array(*encoder.encode(pa.concat_arrays([roles, texts])))]
    )
    start_idx, end_idx, newline_idx = 0, 1, 2
    role_idx = len(delimiters) + np.arange(len(roles))
    layout = np.stack(
        np.broadcast_arrays(
            start_idx,
            role_idx,
            newline_idx,
            role_idx + len(roles),
            end_idx,
            newline_idx,
        ),
        axis=1,
    )
    segment_mask = np.stack(
        np.broadcast_arrays(False, False, False, is_trained, is_trained, False), axis=1
    )

    ordered_segments = segments.take(layout.ravel())
    ids, offsets = concat_list_groups(
        ordered_segments,
        layout.shape[1] * sizes_to_offsets(turn_lists.value_lengths().to_numpy()),
    )
    mask = np.repeat(segment_mask.ravel(), ordered_segments.value_lengths().to_numpy())
    return to_list_array(ids.view(np.int32), offsets), to_list_array(mask, offsets)
