"""Line numbering for text files without a sort.

A task reads each file split sequentially, so a line's position is its index within the split plus the line counts of
the preceding splits. Only one row per split is collected to the driver, comparable to the split list Spark uses to plan
the scan.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, Row

from tricorne.functions.columns import aliased_exprs
from tricorne.plans.joins import with_join_hint
from tricorne.plans.materialize import Stored, materialize

# A micro-batch has few splits, so inlining their offsets as a map literal avoids a join in every downstream step.
_MAX_INLINE_SPLITS = 64


def number_lines(
    lines: DataFrame, within: Sequence[str] = (), where: str = "true", **metrics: str
) -> Stored:
    """Materialize lines read directly from a file scan, replacing their split columns with a 0-based ``position``.

    Only lines matching the ``where`` predicate are numbered; the rest get a null position. Files are taken in natural
    name order, and numbering restarts for each value of the ``within`` partition columns.
    """
    with_ids = lines.selectExpr(
        "*",
        "xxhash64(file_path, block_start) AS _split",
        f"if({where}, monotonically_increasing_id(), NULL) AS _row",
    )
    # Collect paths through an observation: writing the path on every row would cost as much as reading and parsing it.
    observation = Observation()
    observed = with_ids.observe(
        observation,
        *aliased_exprs(
            splits="collect_set(struct(file_path, block_start, _split AS id))"
        ),
    )
    materialized = materialize(observed.drop("file_path", "block_start"), **metrics)

    with_offsets = _with_split_offset(
        materialized.df,
        _compute_split_offsets(materialized.df, observation.get["splits"], within),
    )
    return replace(
        materialized,
        df=with_offsets.selectExpr(
            "* EXCEPT (_split, _row, _shift)", "_row + _shift AS position"
        ),
    )


def _compute_split_offsets(
    lines: DataFrame, splits: list[Row], within: Sequence[str]
) -> dict[int, int]:
    """Map each split ID to the offset that converts its ``_row`` values to line positions."""
    split_stats = (
        lines.filter("_row IS NOT NULL")
        .groupBy("_split", *within)
        .agg(*aliased_exprs(size="count(*)", end="max(_row) + 1"))
    )
    sort_keys = {
        split.id: (len(split.file_path), split.file_path, split.block_start)
        for split in splits
    }
    running_counts, offsets = Counter(), {}
    for split_id, *partition_values, line_count, end_row in sorted(
        split_stats.collect(), key=lambda row: sort_keys[row[0]]
    ):
        running_counts[tuple(partition_values)] += line_count
        offsets[split_id] = running_counts[tuple(partition_values)] - end_row
    return offsets


def _with_split_offset(lines: DataFrame, offsets: dict[int, int]) -> DataFrame:
    if len(offsets) <= _MAX_INLINE_SPLITS:
        map_entries = ", ".join(
            f"{split_id}L, {offset}L" for split_id, offset in offsets.items()
        )
        return lines.selectExpr(
            "*", f"CAST(map({map_entries}) AS MAP<BIGINT, BIGINT>)[_split] AS _shift"
        )
    offsets_df = lines.sparkSession.createDataFrame(
        list(offsets.items()), "_split BIGINT, _shift BIGINT"
    )
    return lines.join(with_join_hint(offsets_df, len(offsets)), "_split", "left")
