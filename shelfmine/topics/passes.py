"""Distributed passes over the tiles of a corpus, with shuffle volume proportional to its cell count.

In each pass, every tile computes a partial `TileSums`: one row per member in its routing table, plus a few totals.
Spark groups the partial sums by member, a task aggregates them, and each tile receives the sums for exactly the members
it sent. The resulting table is the *state* that the next pass starts from.

No group receives rows from more than `FAN_IN` senders, even for a term that occurs in every tile. Larger grids use tree
aggregation: blocks of tiles are reduced level by level, and the results are sent back down the same tree. Partial sums
are added in a fixed order, so the results are exactly reproducible.
"""

import io
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfmine.session import SHUFFLE_CLEANUP_SETTINGS, preferring
from shelfmine.sources.versions import VersionStore
from shelfmine.topics.packing import pack_repeated_rows, unpack_array
from shelfmine.topics.tiles import MODEL_COLUMNS, TILE_ARRAY_COLUMNS, Grid, Tile
from shelfmine.workspace import new_scratch_path

FAN_IN = 256
PASSES_PER_STATE = 4
# Shuffle files from all passes since the last checkpoint stay on disk, taking 16 bytes per pending value.
MAX_PENDING_VALUES = 400_000_000

# Message kinds: partial sums to aggregate, aggregated sums to return, tile-local arrays, and the members that each
# sender requested at a given tree level.
PART = "part"
SUM = "sum"
OWN = "own"
ASKED = "asked at {}"

_STATE_ARROW_SCHEMA = pa.schema(
    {"corpus": pa.int64()}
    | dict.fromkeys(
        ["topics", "tiles", "first_place", "tile", "sender", "iteration"], pa.int32()
    )
    | {
        "done": pa.bool_(),
        "kind": pa.string(),
        "members": pa.binary(),
        "values": pa.binary(),
    }
    | {"totals": pa.map_(pa.string(), pa.list_(pa.float64()))}
)
STATE_SCHEMA = from_arrow_schema(_STATE_ARROW_SCHEMA)

# Expected counts do not compress, and a single row can be several megabytes.
_STATE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TileSums:
    """A tile's partial sums for one pass, or the aggregated sums returned to it.

    ``values`` has one row per entry in ``members``, which is sorted ascending. ``totals`` are summed by name across all
    tiles. The ``own`` arrays are tile-local: they are not aggregated and are returned only to this tile. All tiles must
    agree on whether a model is ``done``, and on its ``iteration`` if they track it.
    """

    members: np.ndarray
    values: np.ndarray
    totals: Mapping[str, np.ndarray] = field(default_factory=dict)
    own: Sequence[np.ndarray] = ()
    done: bool = False
    iteration: int = 0


TileTask = Callable[[Tile, TileSums], TileSums]
# Applied once to each fully aggregated sum before it is returned to the tiles. Also receives the ID of its group.
Finalizer = Callable[[int, TileSums], TileSums] | None


def run_pass(
    grid: Grid,
    state: DataFrame | None,
    task: TileTask,
    finish: Finalizer = None,
    **extras: Column,
) -> DataFrame:
    """Run ``task`` on every tile of the models in ``state`` (all models if it is None) and aggregate the results."""
    is_single_tile = grid.most_tiles == 1
    fan_in = FAN_IN

    def run_task(key: pa.Table, tile: Tile, sums: TileSums) -> pa.Table:
        part = task(tile, sums)
        local_messages = [
            (OWN, tile.number, index, None, array, {})
            for index, array in enumerate(part.own)
        ]
        if not is_single_tile:
            return _rows(
                key, part, local_messages + _partition_sums(key, part, 0, fan_in)
            )
        total = finish(0, part) if finish else part
        return _rows(
            key,
            part,
            [*local_messages, (SUM, 0, 0, total.members, total.values, total.totals)],
        )

    messages_df = _apply_to_tiles(grid, state, run_task, STATE_SCHEMA, extras)
    depth = next(level for level in count() if fan_in**level >= grid.most_tiles)
    reduce_steps = [
        partial(_reduce_level, level, level == depth - 1, fan_in, finish)
        for level in range(depth)
    ]
    for step in reduce_steps + [
        partial(_broadcast_level, level) for level in reversed(range(depth - 1))
    ]:
        messages_df = grid.by_tile(messages_df).applyInArrow(
            _as_group_udf(step), STATE_SCHEMA
        )
    return messages_df


def map_tiles(
    grid: Grid,
    state: DataFrame | None,
    task: Callable[[Tile, TileSums], pa.Table],
    schema: str,
    **extras: Column,
) -> DataFrame:
    """Apply ``task`` to each tile and its sums, if any, returning ``corpus, topics`` plus the ``schema`` columns."""

    def run_task(key: pa.Table, tile: Tile, sums: TileSums) -> pa.Table:
        rows = task(tile, sums)
        key_columns = {
            name: pa.repeat(key[name][0], len(rows)) for name in ("corpus", "topics")
        }
        return pa.table(key_columns | dict(zip(rows.column_names, rows.columns)))

    return _apply_to_tiles(
        grid, state, run_task, f"corpus long, topics int, {schema}", extras
    )


def iterate(
    grid: Grid,
    state: DataFrame | None,
    task: TileTask,
    finish: Finalizer = None,
    progress: VersionStore | None = None,
    on_state: Callable[[DataFrame], object] | None = None,
    passes_per_state: int | None = None,
) -> DataFrame:
    """Run passes until every model in ``state`` is done and return the final state. Finished models are skipped.

    The state is checkpointed every `PASSES_PER_STATE` passes, which bounds recomputation after executor loss, or sooner
    if those passes would shuffle more than `MAX_PENDING_VALUES`. If ``progress`` is given, checkpoints are written
    there, by default after each pass, and the run resumes from the latest one instead of ``state``. Otherwise a
    single-tile corpus, which needs no aggregation, runs all its passes in one task. ``on_state`` is called with each
    checkpointed state.
    """
    spark = grid.tiles.sparkSession
    checkpoint_interval = min(
        passes_per_state or (1 if progress else PASSES_PER_STATE),
        max_pending_passes(grid),
    )
    max_local_passes = checkpoint_interval if progress else None

    def run_local_passes(tile: Tile, sums: TileSums) -> TileSums:
        for num_passes in count(1):
            sums = task(tile, sums)
            if sums.done or num_passes == max_local_passes:
                return sums
            sums = finish(0, sums) if finish else sums

    versions = progress or VersionStore(spark, new_scratch_path(spark))
    version = max(checkpoint_paths := versions.finished(), default=0)
    if checkpoint_paths:
        state = spark.read.schema(STATE_SCHEMA).parquet(checkpoint_paths[version])
    while not (version and state.where("NOT done").isEmpty()):
        active_df = state.where("NOT done")
        for pass_task in (
            [run_local_passes] if grid.most_tiles == 1 else [task] * checkpoint_interval
        ):
            active_df = run_pass(grid, active_df, pass_task, finish)
        state = active_df.unionByName(state.where("done")) if version else active_df
        version += 1
        state = write_state(versions, version, state)
        versions.discard_own(before=version)
        if on_state:
            on_state(state)
    return state


def max_pending_passes(grid: Grid) -> int:
    """Return the number of passes that fit within `MAX_PENDING_VALUES`, with a minimum of one."""
    return max(MAX_PENDING_VALUES // max(grid.state_values, 1), 1)


def complete(
    parts: Mapping[int, TileSums], finish: Finalizer, groups: Iterable[int], of: int
) -> TileSums:
    """Aggregate ``parts`` and apply ``finish`` to each of ``groups``. Members are partitioned by ``member % of``."""
    total, finalized = _merge_sums(parts), {}
    if not finish:
        return total
    for group in groups:
        in_group = total.members % of == group
        sums = replace(
            total, members=total.members[in_group], values=total.values[in_group]
        )
        finalized[group] = finish(group, replace(sums, totals={}) if group else sums)
    return _merge_sums(finalized)


def sum_totals(parts: Iterable[Mapping[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Sum totals by name, in the order given."""
    totals = {}
    for part in parts:
        totals |= {
            name: totals.get(name, 0) + np.asarray(total, float)
            for name, total in part.items()
        }
    return totals


def store(state: DataFrame) -> DataFrame:
    """Materialize a state in the shared scratch directory so that it is computed only once."""
    return write_state(
        VersionStore(state.sparkSession, new_scratch_path(state.sparkSession)), 1, state
    )


def get_state_totals(state: DataFrame) -> DataFrame:
    """Return the totals aggregated across tiles as ``corpus, topics, name, total`` rows."""
    return state.where("tile = 0").select(
        "corpus", "topics", F.explode("totals").alias("name", "total")
    )


def as_lists(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def write_state(versions: VersionStore, number: int, state: DataFrame) -> DataFrame:
    """Checkpoint a state. Later passes read the checkpoint, so executors can delete the upstream shuffle files."""
    with preferring(state.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return versions.write(number, state, **_STATE_WRITE_OPTIONS)


def load_array(saved: pa.Buffer | bytes) -> np.ndarray:
    """Deserialize an array from a state's ``members`` or ``values`` column, stored as is or encoded by `packing`."""
    reader, arrays = pa.BufferReader(saved), []
    while reader.tell() < len(saved):
        np.lib.format.read_magic(reader)
        shape, fortran_order, dtype = np.lib.format.read_array_header_1_0(reader)
        content = reader.read_buffer(math.prod(shape) * dtype.itemsize)
        arrays.append(
            np.frombuffer(content, dtype).reshape(
                shape, order="F" if fortran_order else "C"
            )
        )
    return unpack_array(*arrays)


def _apply_to_tiles(
    grid: Grid,
    state: DataFrame | None,
    func: Callable,
    schema: StructType | str,
    extras: Mapping[str, Column],
) -> DataFrame:
    def apply_without_state(row: pa.Table) -> pa.Table:
        return func(row, Tile.of(row), None)

    def apply_with_state(row: pa.Table, inbox: pa.Table) -> pa.Table:
        if not len(inbox):
            return pa.table({})
        local_arrays = [
            message.values for message in _read_messages(inbox, OWN).values()
        ]
        return func(
            row,
            Tile.of(row),
            replace(_merge_sums(_read_messages(inbox, SUM)), own=local_arrays),
        )

    extra_columns = [column.alias(name) for name, column in extras.items()]
    grouped_tiles = grid.tiles.select(
        *MODEL_COLUMNS, "tile", "place", *TILE_ARRAY_COLUMNS, *extra_columns
    ).groupBy("corpus", "topics", "place")
    if state is None:
        return grouped_tiles.applyInArrow(apply_without_state, schema)
    return grouped_tiles.cogroup(grid.by_tile(state)).applyInArrow(
        apply_with_state, schema
    )


def _as_group_udf(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``func`` in a lambda, because Spark inspects UDF signatures and cannot handle a partial function."""
    return lambda inbox: func(inbox.select(_STATE_ARROW_SCHEMA.names))


def _reduce_level(
    level: int, is_last: bool, fan_in: int, finish: Finalizer, inbox: pa.Table
) -> pa.Table:
    group_id = inbox["tile"][0].as_py()
    parts = _read_messages(inbox, PART)
    total = _merge_sums(parts)
    if is_last:
        messages = _build_replies(
            group_id, finish(group_id, total) if finish else total, parts
        )
    else:
        messages = _partition_sums(inbox, total, level + 1, fan_in)
        messages += [
            (ASKED.format(level), group_id, sender, part.members, None, {})
            for sender, part in parts.items()
        ]
    return pa.concat_tables(
        [_rows(inbox, total, messages), _exclude_kinds(inbox, [PART])]
    )


def _broadcast_level(level: int, inbox: pa.Table) -> pa.Table:
    group_id = inbox["tile"][0].as_py()
    request_kind = ASKED.format(level)
    total = _merge_sums(_read_messages(inbox, SUM))
    messages = _build_replies(group_id, total, _read_messages(inbox, request_kind))
    return pa.concat_tables(
        [_rows(inbox, total, messages), _exclude_kinds(inbox, [SUM, request_kind])]
    )


def _partition_sums(
    key: pa.Table, sums: TileSums, level: int, fan_in: int
) -> list[tuple]:
    """Partition ``sums`` across the groups whose IDs differ from the sender's only in this level's digit.

    Digits are in base ``fan_in``. The same digit of a member's ID selects its group. Totals go to the first group.
    """
    sender = key["tile"][0].as_py()
    stride = fan_in**level
    first_group = sender - sender // stride % fan_in * stride
    num_groups = min(fan_in, -(-key["tiles"][0].as_py() // stride))
    digits = sums.members // stride % num_groups
    partitions = np.split(
        np.argsort(digits, kind="stable"),
        np.cumsum(np.bincount(digits, minlength=num_groups))[:-1],
    )
    return [
        (
            PART,
            first_group + digit * stride,
            sender,
            sums.members[rows],
            sums.values[rows],
            {} if digit else sums.totals,
        )
        for digit, rows in enumerate(partitions)
    ]


def _build_replies(
    group_id: int, sums: TileSums, requests: Mapping[int, TileSums]
) -> list[tuple]:
    return [
        (
            SUM,
            sender,
            group_id,
            part.members,
            sums.values[np.searchsorted(sums.members, part.members)],
            sums.totals,
        )
        for sender, part in requests.items()
    ]


def _merge_sums(parts_by_sender: Mapping[int, TileSums]) -> TileSums:
    parts = list(parts_by_sender.values())
    all_members = np.sort(np.concatenate([part.members for part in parts]))
    members = all_members[np.diff(all_members, prepend=all_members[:1] - 1) > 0]
    # Counts are serialized in the narrowest dtype that fits them, which their sums could overflow.
    dtype = (
        np.float32 if all(part.values.dtype == np.float32 for part in parts) else float
    )
    values = np.zeros((len(members), parts[0].values.shape[1]), dtype)
    for part in parts:
        rows = np.searchsorted(members, part.members)
        values[rows] = (
            part.values
            if len(members) == len(all_members)
            else values.take(rows, axis=0) + part.values
        )
    return replace(
        parts[0],
        members=members,
        values=values,
        totals=sum_totals(part.totals for part in parts),
    )


def _read_messages(inbox: pa.Table, kind: str) -> dict[int, TileSums]:
    """Deserialize the messages of one kind, keyed by sender in ascending order."""

    def read_array(column: str, row: int) -> np.ndarray | None:
        return (
            None
            if (buffer := inbox[column][row].as_buffer()) is None
            else load_array(buffer)
        )

    def read_sums(row: int) -> TileSums:
        totals = {
            entry[0].as_py(): entry[1].values.to_numpy()
            for entry in inbox["totals"][row].values
        }
        status = {name: inbox[name][row].as_py() for name in ("done", "iteration")}
        return TileSums(
            read_array("members", row), read_array("values", row), totals, **status
        )

    rows = sorted(zip(inbox["sender"].to_pylist(), inbox["kind"].to_pylist(), count()))
    return {
        sender: read_sums(row) for sender, row_kind, row in rows if row_kind == kind
    }


def _exclude_kinds(inbox: pa.Table, kinds: list[str]) -> pa.Table:
    return inbox.filter(pc.invert(pc.is_in(inbox["kind"], pa.array(kinds)))).cast(
        _STATE_ARROW_SCHEMA
    )


def _rows(key: pa.Table, sums: TileSums, messages: list[tuple]) -> pa.Table:
    """Build `STATE_SCHEMA` rows from ``(kind, tile, sender, members, values, totals)`` tuples."""

    def serialize_arrays(arrays: list[np.ndarray | None]) -> pa.Array:
        stream, offsets = io.BytesIO(), [0]
        for array in arrays:
            for component in (
                [] if array is None else pack_repeated_rows(np.asarray(array))
            ):
                np.save(stream, component)
            offsets.append(stream.tell())
        validity_bitmap = np.packbits(
            [array is not None for array in arrays], bitorder="little"
        )
        buffers = validity_bitmap, np.array(offsets, np.int32), stream.getvalue()
        return pa.Array.from_buffers(
            pa.binary(), len(arrays), list(map(pa.py_buffer, buffers))
        )

    columns = dict(
        zip(
            ("kind", "tile", "sender", "members", "values", "totals"),
            map(list, zip(*messages)),
        )
    )
    columns |= {name: serialize_arrays(columns[name]) for name in ("members", "values")}
    columns["totals"] = [
        [(name, np.asarray(x, float)) for name, x in totals.items()]
        for totals in columns["totals"]
    ]
    columns |= {name: pa.repeat(key[name][0], len(messages)) for name in MODEL_COLUMNS}
    return pa.table(
        columns
        | {
            "done": [sums.done] * len(messages),
            "iteration": [sums.iteration] * len(messages),
        },
        schema=_STATE_ARROW_SCHEMA,
    )
