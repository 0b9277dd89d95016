"""Block storage for a static table that is repeatedly joined to changing state, so that only the state is shuffled.

The rows (*units*) are partitioned into *blocks* of bounded size, and the ids they reference (*items*) are
hash-partitioned into *homes*. A block has one *link* (routing entry) to a home for each item they share, so a
high-degree item is spread across blocks and costs its home at most one link per block.

Blocks and homes are both *shards*: rows of arrays in bucketed tables. Each pass cogroups them with their incoming
messages (the ``mail`` column), which hold values without keys, in link order. Every shard has an id ``shard``, and its
links to ``peers[i]`` start at offset ``bounds[i]``. In a block, ``members`` maps each slot of each unit to its link; in
a home, ``places`` maps each link to its item.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, GroupedData

from tricorne.functions.shard_arrays import (
    SHARD_SCHEMA,
    SlotMapping,
    StepFunction,
    cut_blocks,
    build_home_shard,
    on_layers,
    run_step,
)
from tricorne.plans.joins import task_count, max_rows_per_task
from tricorne.plans.materialize import Stored, materialize_with
from tricorne.plans.relay import arrow_schema
from tricorne.sources.buckets import BucketLayout

EDGE_ENDPOINT_SLOTS: SlotMapping = {"vertex": ("u", "v")}
TRIANGLE_EDGE_SLOTS: SlotMapping = {"u": ("a", "a", "b"), "v": ("b", "c", "c")}

# Number of block members that fit in a task's memory budget for one row.
_MEMBERS_PER_ROW = 6
# Approximate shards per task when shards outnumber cores. Task startup dominates passes that have little work.
_SHARDS_PER_TASK = 2
# A state layer is compacted unless it is more than this many times the size of all newer layers combined.
_LAYER_RATIO = 2


class BlockStore:
    """Stores up to ``unit_count`` units whose ``slots`` reference items. The ``keep`` columns become block arrays.

    Input order is preserved, so the more items adjacent units share, the less message data is shuffled.
    """

    def __init__(
        self,
        units: DataFrame,
        slots: SlotMapping,
        unit_count: int,
        keep: Sequence[str] = (),
    ):
        self._spark = spark = units.sparkSession
        slot_columns = list(zip(*slots.values()))
        fields = list(slots)
        self.types = dict(units.dtypes)
        self.item_schema = ", ".join(
            f"{field} {self.types[columns[0]]}" for field, columns in slots.items()
        )
        self.home_count = home_count = task_count(
            spark, unit_count, unit_count * len(slot_columns) / _MEMBERS_PER_ROW
        )
        active_cores = min(home_count, spark.sparkContext.defaultParallelism)
        self._buckets = BucketLayout(
            ("shard",), max(active_cores, home_count // _SHARDS_PER_TASK)
        )

        # Leave headroom so that a slightly oversized partition still produces a single block.
        units_per_block = (
            4 * max_rows_per_task(spark) * _MEMBERS_PER_ROW // (3 * len(slot_columns))
        )
        home_exprs = (
            f"int(pmod(xxhash64({', '.join(columns)}), {home_count})) AS _home{slot}"
            for slot, columns in enumerate(slot_columns)
        )
        build_blocks = partial(
            cut_blocks,
            slots=slots,
            keep=keep,
            homes=home_count,
            block_units=units_per_block,
        )
        self._blocks = self.store(
            units.selectExpr("*", *home_exprs)
            .coalesce(home_count)
            .mapInArrow(build_blocks, SHARD_SCHEMA)
        )
        grouped_messages = self._deliver(self._blocks.df)
        home_shards = grouped_messages.applyInArrow(
            lambda key, messages: build_home_shard(key[0].as_py(), messages, fields),
            SHARD_SCHEMA,
        )
        self._homes = self.store(home_shards)

    @property
    def items(self) -> DataFrame:
        """Messages that give each home the fields of its items, and each item's unit count as ``degree``."""
        return self._homes.df

    def at_blocks(
        self,
        step: StepFunction,
        messages: DataFrame | None,
        *state: Stored,
        schema: str | None = None,
    ) -> DataFrame:
        """Run a step on every block, with its stored ``state`` from earlier steps and the ``messages`` from the homes.

        Returns rows of ``schema`` if given, otherwise step outputs that can be stored or passed on as messages.
        """
        return self._run(step, messages, [self._blocks, *state], schema)

    def at_homes(
        self,
        step: StepFunction,
        messages: DataFrame | None,
        *state: Stored,
        schema: str | None = None,
    ) -> DataFrame:
        """Run a step on every home. See ``at_blocks`` for the arguments and result."""
        return self._run(step, messages, [self._homes, *state], schema)

    def at_recipients(self, step: StepFunction, messages: DataFrame) -> DataFrame:
        """Run a stateless step on each recipient's incoming messages."""
        grouped_messages = self._deliver(messages)
        return grouped_messages.applyInArrow(
            lambda key, incoming: run_step(step, None, key[0].as_py(), None, incoming),
            SHARD_SCHEMA,
        )

    def store(self, outputs: DataFrame, **metrics: str) -> Stored:
        """Write each step output to the bucket of the shard that produced it."""
        return materialize_with(self._buckets.write, outputs, **metrics)

    def release(self) -> None:
        self._blocks.release()
        self._homes.release()

    def _run(
        self,
        step: StepFunction,
        messages: DataFrame | None,
        tables: Sequence[Stored],
        schema: str | None,
    ) -> DataFrame:
        path = tables[0].folder.child(f"{{{','.join(table.name for table in tables)}}}")
        stored = self._buckets.read(self._spark, SHARD_SCHEMA, path).filter(
            "recipient IS NULL"
        )
        shards = stored.select("shard", "state").groupBy("shard")
        run = partial(run_step, step, arrow_schema(schema) if schema else None)
        output_schema = schema or SHARD_SCHEMA
        if messages is None:
            return shards.applyInArrow(
                lambda key, state: run(key[0].as_py(), state, None), output_schema
            )
        cogrouped = shards.cogroup(
            self._items_at_home() if messages is self.items else self._deliver(messages)
        )
        return cogrouped.applyInArrow(
            lambda key, state, incoming: run(key[0].as_py(), state, incoming),
            output_schema,
        )

    def _items_at_home(self) -> GroupedData:
        """Group ``items`` by recipient without a shuffle, since it is already bucketed that way."""
        stored = self._buckets.read(
            self._spark, SHARD_SCHEMA, self._homes.folder.child(self._homes.name)
        )
        return (
            stored.filter("recipient IS NOT NULL")
            .selectExpr("shard", "recipient AS sender", "mail")
            .groupBy("shard")
        )

    def _deliver(self, outputs: DataFrame) -> GroupedData:
        messages = outputs.filter("recipient IS NOT NULL").selectExpr(
            "recipient AS shard", "shard AS sender", "mail"
        )
        return self._buckets.deal(messages).groupBy("shard")


class LayeredState:
    """Incrementally updated integer state, stored as delta layers so that each pass writes only its own changes.

    ``run`` is ``at_blocks`` or ``at_homes``, and every step must store arrays with the same names and lengths. Layers
    of similar size are compacted, so both the layer count and the write amplification are logarithmic.
    """

    def __init__(self, blocks: BlockStore, run: Callable[..., DataFrame]):
        self._blocks, self._run = blocks, run
        self._tables: list[Stored] = []

    @property
    def mail(self) -> DataFrame:
        """The messages sent by the latest step."""
        return self._tables[-1].df

    def advance(self, step: StepFunction, messages: DataFrame) -> float:
        """Run a step on every shard and store its output. Returns the sum of the first metric in ``figures``."""
        sizes = [table.metrics["size"] for table in self._tables]
        retained_layers = next(
            (
                i
                for i, size in enumerate(sizes)
                if size <= _LAYER_RATIO * sum(sizes[i + 1 :])
            ),
            len(sizes),
        )
        outputs = self._run(
            partial(on_layers, step=step, layers=len(sizes), keep=retained_layers),
            messages,
            *self._tables,
        )
        new_layer = self._blocks.store(
            outputs,
            size="coalesce(sum(length(state)), 0)",
            total="sum(get(figures, 0))",
        )
        self.release(retained_layers)
        self._tables.append(new_layer)
        return new_layer.metrics["total"] or 0.0

    def read(self, step: StepFunction, messages: DataFrame, schema: str) -> DataFrame:
        """Run a step on the current state and return the rows it produces."""
        layered_step = partial(on_layers, step=step, layers=len(self._tables), keep=0)
        return self._run(layered_step, messages, *self._tables, schema=schema)

    def release(self, keep: int = 0) -> None:
        while len(self._tables) > keep:
            self._tables.pop().release()
