"""Iterative `passes` that keep state partition-local and shuffle only the sums that other partitions need.

A model's tiles are assigned to *tile groups* (``team`` in parameter names). Each group is one partition and
pre-aggregates the partial sums of its tiles. Tile-local state and the sums of members that no other group holds stay
in Spark's cache until the next pass. Every other member is reduced at one of the groups that hold it, so that group's
partial sum is not shuffled either.

This module uses RDDs because a DataFrame loses its partitioning across a Python function and would be fully
reshuffled. Records have the form ``partition, (kind, sender, content)`` and contain none of the library's classes,
since workers may not be able to import them. Partial sums are added in a fixed order, so results are deterministic.
"""

import io
import pickle
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine.filesystem import SparkPath
from shelfmine.sources.versions import VersionStore
from shelfmine.topics import passes
from shelfmine.topics.packing import (
    pack_counts,
    delta_encode,
    unpack_counts,
    delta_decode,
)
from shelfmine.topics.passes import (
    OWN,
    PART,
    STATE_SCHEMA,
    SUM,
    Finalizer,
    TileSums,
    TileTask,
    complete,
    load_array,
    sum_totals,
)
from shelfmine.topics.tiles import MODEL_COLUMNS, Grid, Tile, count_tile_groups
from shelfmine.workspace import new_scratch_path

# Passes stay cached until the next checkpoint, so losing an executor recomputes at most this many.
PASSES_PER_CHECKPOINT = 16
VALUES_PER_STORED_ROW = 1_000_000

# Additional record kinds: a group's member routing, one of its tiles, and the row indices for a sender's sums.
ROSTER, TILE, ROWS = "roster", "tile", "rows"
# Sentinel sender for sums that are fully reduced within their own group.
NO_TILE_GROUP = -1

Records = Iterator[tuple[int, Any]]


@dataclass(frozen=True)
class _TileGroup:
    """One of the ``count`` tile groups of a ``model``, holding the tiles for which ``tile % count == number``."""

    model: dict[str, int]
    number: int
    count: int
    partition: int

    def record(
        self, kind: str, sender: int, content: object, to: int | None = None
    ) -> tuple[int, tuple]:
        """Build a record addressed to group number ``to``, which defaults to this group."""
        offset = 0 if to is None else to - self.number
        if kind in (PART, SUM):
            content = _serialize_sums(content) if offset else vars(content)
        return self.partition + offset, (kind, sender, content)


class _MemberRouting(NamedTuple):
    """The sorted ``members`` of a group's tiles, and the group that reduces each one (`NO_TILE_GROUP` if local)."""

    members: np.ndarray
    homes: np.ndarray


def iterate(
    grid: Grid,
    state: DataFrame | None,
    task: TileTask,
    finish: Finalizer = None,
    progress: VersionStore | None = None,
    on_state: Callable[[DataFrame], object] | None = None,
    passes_per_state: int | None = None,
) -> DataFrame:
    """Run `passes.iterate` over tile groups, writing intermediate states only for ``progress`` or ``on_state``.

    Without ``finish``, ``task`` must emit every member of its tile. Intermediate states in ``progress`` then store
    each member only once, under the tile that owns it.

    Falls back to `passes.iterate` if all models have a single tile, which leaves nothing to exchange, or if a model
    has more than `passes.FAN_IN` groups, which requires tree aggregation.
    """
    groups = _teams(grid) if grid.most_tiles > 1 else []
    if not groups or max(group.count for group in groups) > passes.FAN_IN:
        return passes.iterate(
            grid, state, task, finish, progress, on_state, passes_per_state
        )
    spark = grid.tiles.sparkSession
    max_pending = passes.max_pending_passes(grid)
    passes_per_step = min(
        passes_per_state or (1 if progress else passes.PASSES_PER_STATE), max_pending
    )
    store = progress or VersionStore(spark, new_scratch_path(spark))
    is_compact = bool(progress and not finish)
    version = max(version_paths := store.finished(), default=0)
    if version_paths:
        state = spark.read.schema(STATE_SCHEMA).parquet(version_paths[version])
        if state.filter("NOT done").isEmpty():
            return state
        state = (
            passes.run_pass(grid, state, _select_owned_sums) if is_compact else state
        )
    # A cached value needs half the storage of one that makes a shuffle round trip.
    with closing(
        _CachedRun(
            grid,
            groups,
            state,
            task,
            finish,
            min(PASSES_PER_CHECKPOINT, 2 * max_pending),
        )
    ) as run:
        done = False
        while not done:
            done = run.advance(passes_per_step)
            if done or progress or on_state:
                version += 1
                state = passes.write_state(
                    store, version, run.state(owned_only=is_compact and not done)
                )
                store.discard_own(before=version)
                if on_state:
                    on_state(state)
    return state


class _CachedRun:
    """The cached tiles and iteration state of a set of tile groups. Call `close` to release them."""

    def __init__(
        self,
        grid: Grid,
        teams: list[_TileGroup],
        state: DataFrame,
        task: TileTask,
        finish: Finalizer,
        passes_per_checkpoint: int,
    ):
        self._spark = grid.tiles.sparkSession
        self._teams = teams
        self._task = task
        self._finish = finish
        self._passes_per_checkpoint = passes_per_checkpoint
        self._unsaved = 0
        self._checkpoint = None
        routing_cols = {name: F.col(name) for name in ("homes", "holders")}
        packed = self._dealt_out(
            passes.map_tiles(
                grid, None, _serialize_tile, "tile long, packed binary", **routing_cols
            )
        )
        self._tiles = self._at_teams(_build_group_records, packed).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._shuffled: list[RDD] = [self._dealt_out(state)]
        self._cached: list[RDD] = []
        self._inbox = [self._at_teams(_load_state, self._tiles, *self._shuffled)]

    def advance(self, num_passes: int) -> bool:
        """Run ``num_passes`` passes and return whether every model is done."""
        for _ in range(num_passes):
            output = self._at_teams(
                partial(_run_group_pass, self._task, self._finish),
                *self._inbox,
                self._tiles,
            )
            self._cached.append(output.persist(StorageLevel.MEMORY_AND_DISK))
            partials = self._sent(output)
            sums = self._sent(
                self._at_teams(partial(_emit_replies, self._finish), partials, output)
            )
            self._shuffled += [partials, sums]
            self._inbox = [partials, sums, output]
        self._unsaved += num_passes
        if should_checkpoint := self._unsaved >= self._passes_per_checkpoint:
            output.checkpoint()
        done = all(
            output.values()
            .flatMap(lambda msg: [msg[2]["done"]] if msg[0] in (PART, SUM) else [])
            .collect()
        )
        _drop_shuffle_files(self._shuffled[:-2])
        self._shuffled = [partials, sums]
        if should_checkpoint:
            self._release(self._cached[:-1])
            self._cached, self._unsaved, self._checkpoint = (
                [output],
                0,
                output.getCheckpointFile(),
            )
        return done

    def state(self, owned_only: bool) -> DataFrame:
        """Return the current state, which must be written out before any further passes run."""
        rows = self._at_teams(
            partial(_to_state_rows, self._finish, owned_only), *self._inbox, self._tiles
        )
        return self._spark.createDataFrame(rows, STATE_SCHEMA, verifySchema=False)

    def close(self) -> None:
        """Release this run's cached RDDs, shuffle files and checkpoint."""
        _drop_shuffle_files([*self._shuffled, self._tiles])
        self._release([*self._cached, self._tiles])

    def _release(self, rdds: Sequence[RDD]) -> None:
        for rdd in rdds:
            rdd.unpersist()
        if self._checkpoint:
            SparkPath(self._spark, self._checkpoint).delete()

    def _at_teams(
        self, func: Callable[[_TileGroup, Records], Iterator], *rdds: RDD
    ) -> RDD:
        """Apply ``func`` to each group's records. Co-partitioned ``rdds`` are unioned in order, without a shuffle."""
        groups = self._teams
        return reduce(RDD.union, rdds).mapPartitionsWithIndex(
            lambda index, records: func(groups[index], iter(records)),
            preservesPartitioning=True,
        )

    def _sent(self, records: RDD) -> RDD:
        """Shuffle only the records addressed to other groups."""
        outgoing = records.mapPartitionsWithIndex(
            lambda index, items: (record for record in items if record[0] != index)
        )
        return outgoing.partitionBy(len(self._teams), int)

    def _dealt_out(self, rows: DataFrame) -> RDD:
        """Partition rows by tile group, using their ``corpus, topics, tile`` columns."""
        first_groups = {
            (group.model["corpus"], group.model["topics"]): group
            for group in self._teams
            if not group.number
        }

        def get_partition(row: dict[str, Any]) -> int:
            first_group = first_groups[row["corpus"], row["topics"]]
            return first_group.partition + row["tile"] % first_group.count

        return (
            rows.rdd.map(lambda row: row.asDict())
            .keyBy(get_partition)
            .partitionBy(len(self._teams), int)
        )


def _drop_shuffle_files(rdds: Sequence[RDD]) -> None:
    """Delete shuffle files. Call before unpersisting, as Spark walks the lineage to the nearest cached ancestors."""
    for rdd in rdds:
        rdd.cleanShuffleDependencies(blocking=True)


def _teams(grid: Grid) -> list[_TileGroup]:
    models = sorted(grid.tiles.filter("tile = 0").select(*MODEL_COLUMNS).collect())
    groups = []
    max_topics = max(model.topics for model in models)
    for model in models:
        offset, num_groups = len(groups), count_tile_groups(model.tiles, max_topics)
        groups += [
            _TileGroup(model.asDict(), group_id, num_groups, offset + group_id)
            for group_id in range(num_groups)
        ]
    return groups


def _downcast_ints(array: np.ndarray) -> np.ndarray:
    return array.astype(np.min_scalar_type(int(array.max(initial=0))))


def _serialize_sums(sums: TileSums) -> dict[str, Any]:
    """Return the fields of ``sums``, compressed for shuffling to another group."""
    values, *compressed = pack_counts(sums.values)
    members = delta_encode(sums.members), len(sums.members)
    return vars(sums) | {"members": members, "values": values, "compressed": compressed}


def _deserialize_sums(
    members: Any,
    values: np.ndarray,
    compressed: list[np.ndarray] | None = None,
    **fields: Any,
) -> TileSums:
    """Rebuild `TileSums` from a record's fields, decompressing them if they were shuffled."""
    if compressed is not None:
        members = delta_decode(*members)
        values = unpack_counts(values, *compressed)
    return TileSums(members, values, **fields)


def _serialize_tile(tile: Tile, _: None) -> pa.Table:
    cells = {
        name: _downcast_ints(getattr(tile, name))
        for name in ("documents", "terms", "counts")
    }
    routes = (tile.extras[name].to_numpy() for name in ("homes", "holders"))
    return pa.table(
        {
            "tile": [tile.number],
            "packed": [pickle.dumps((vars(tile) | cells | {"extras": {}}, *routes))],
        }
    )


def _restore_tile(fields: dict[str, Any]) -> Tile:
    return Tile(
        **fields
        | {
            name: fields[name].astype(np.int64)
            for name in ("documents", "terms", "counts")
        }
    )


def _build_group_records(team: _TileGroup, rows: Records) -> Records:
    """Yield a group's member routing record, followed by its tiles in order."""
    unpacked = {row["tile"]: pickle.loads(row.pop("packed")) for _, row in rows}
    tiles, homes, holders = zip(*(unpacked[tile_id] for tile_id in sorted(unpacked)))
    all_members = np.concatenate([tile["members"] for tile in tiles])
    members, first_idx, local_holders = np.unique(
        all_members, return_index=True, return_counts=True
    )
    homes = np.where(
        np.concatenate(holders)[first_idx] > local_holders,
        np.concatenate(homes)[first_idx] % team.count,
        NO_TILE_GROUP,
    )
    yield team.record(ROSTER, 0, (members, homes))
    yield from (team.record(TILE, tile["number"], tile) for tile in tiles)


def _select_owned_sums(tile: Tile, sums: TileSums) -> TileSums:
    """Zero all but a tile's owned sums, so that a pass replicates them to every tile that holds those members."""
    values = np.zeros((len(tile.members), sums.values.shape[1]))
    values[tile.owned] = sums.values[
        np.searchsorted(sums.members, tile.members[tile.owned])
    ]
    return replace(
        sums,
        members=tile.members,
        values=values,
        totals={} if tile.number else sums.totals,
    )


def _load_state(team: _TileGroup, records: Records) -> Records:
    """Convert stored state rows into a group's state records. The rows must follow the group's tiles in ``records``."""
    routing = _MemberRouting(*_group_by_kind(team, records, [ROSTER])[ROSTER][0])
    group_sums = None
    totals = {}
    tile_rows = defaultdict(list)
    local_arrays = defaultdict(dict)
    for row in (row for _, row in records if isinstance(row, dict)):
        values = load_array(row["values"])
        if row["kind"] == OWN:
            local_arrays[row["tile"]][row["sender"]] = np.copy(values)
            continue
        if group_sums is None:
            zeros = np.zeros((len(routing.members), values.shape[1]), values.dtype)
            group_sums = TileSums(
                routing.members, zeros, done=row["done"], iteration=row["iteration"]
            )
        tile_rows[row["tile"]].append(
            rows := np.searchsorted(routing.members, load_array(row["members"]))
        )
        group_sums.values[rows] = values
        # All tiles store the same totals, so read them from just one.
        if row["tile"] == team.number:
            totals[row["sender"]] = {
                name: np.array(total, float) for name, total in row["totals"].items()
            }
    tile_states = {
        tile_id: (
            np.sort(np.concatenate(rows)),
            [local_arrays[tile_id][index] for index in sorted(local_arrays[tile_id])],
        )
        for tile_id, rows in tile_rows.items()
    }
    return _emit_idle_state(
        team,
        replace(
            group_sums, totals=sum_totals(totals[sender] for sender in sorted(totals))
        ),
        tile_states,
    )


def _emit_idle_state(
    team: _TileGroup, group_sums: TileSums, tiles: dict[int, tuple]
) -> Records:
    yield from (
        team.record(OWN, tile_id, tile_state) for tile_id, tile_state in tiles.items()
    )
    yield team.record(ROWS, NO_TILE_GROUP, slice(None))
    yield team.record(SUM, NO_TILE_GROUP, group_sums)


def _run_group_pass(
    task: TileTask, finish: Finalizer, team: _TileGroup, records: Records
) -> Records:
    """Run ``task`` on each tile, pre-aggregate the results, and route them to the groups that reduce them.

    The state of a finished model is passed through unchanged.
    """
    routing, previous, tile_states = _receive_sums(finish, team, records)
    if previous.done:
        deque(records, maxlen=0)
        yield from _emit_idle_state(team, previous, tile_states)
        return
    values = None
    totals = []
    is_emitted = np.zeros(len(routing.members), bool)
    for _, (_, tile_id, tile) in records:
        rows, local_arrays = tile_states.pop(tile_id)
        result = task(
            _restore_tile(tile),
            replace(
                previous,
                members=routing.members[rows],
                values=_take_rows(previous.values, rows),
                own=local_arrays,
            ),
        )
        rows = np.searchsorted(routing.members, result.members)
        if values is None:
            values = np.zeros(
                (len(routing.members), result.values.shape[1]),
                np.result_type(result.values, np.int64),
            )
        values[slice(None) if len(rows) == len(values) else rows] += result.values
        is_emitted[rows] = True
        totals.append(result.totals)
        yield team.record(OWN, tile_id, (_downcast_ints(rows), result.own))

    reducers = (
        routing.members % team.model["tiles"] % team.count if finish else routing.homes
    )
    for reducer in range(0 if finish else NO_TILE_GROUP, team.count):
        rows = np.flatnonzero(is_emitted & (reducers == reducer))
        out_values = (
            _downcast_ints(_take_rows(values, rows))
            if values.dtype.kind == "i"
            else _take_rows(values, rows)
        )
        out_totals = sum_totals(totals) if reducer == 0 else {}
        sums = TileSums(
            routing.members[rows],
            out_values,
            out_totals,
            (),
            bool(result.done),
            int(result.iteration),
        )
        yield team.record(ROWS, reducer, _downcast_ints(rows))
        yield (
            team.record(SUM, NO_TILE_GROUP, sums)
            if reducer == NO_TILE_GROUP
            else team.record(PART, team.number, sums, to=reducer)
        )


def _take_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return values if len(rows) == len(values) else values.take(rows, axis=0)


def _group_by_kind(
    team: _TileGroup, records: Records, kinds: Sequence[str]
) -> dict[str, dict[int, Any]]:
    """Collect the contents of the given ``kinds`` addressed to a group, sorted by sender. Stops before its tiles."""
    inbox = {kind: {} for kind in kinds}
    for partition, (kind, sender, content) in records:
        if partition == team.partition and kind in inbox:
            inbox[kind][sender] = (
                _deserialize_sums(**content) if kind in (PART, SUM) else content
            )
        if kind == ROSTER:
            break
    return {
        kind: {sender: by_sender[sender] for sender in sorted(by_sender)}
        for kind, by_sender in inbox.items()
    }


def _reduce_partial_sums(
    finish: Finalizer, team: _TileGroup, partials: dict[int, TileSums]
) -> Callable[[int], TileSums]:
    """Reduce ``partials`` and return a function that builds the reply for each sender.

    Replies omit member IDs, since each sender already knows which members it sent.
    """
    num_tiles = team.model["tiles"]
    reduced = complete(
        partials, finish, range(team.number, num_tiles, team.count), num_tiles
    )

    def build_reply(sender: int) -> TileSums:
        rows = np.searchsorted(reduced.members, partials[sender].members)
        return replace(
            reduced,
            members=reduced.members[:0],
            values=_take_rows(reduced.values, rows),
        )

    return build_reply


def _emit_replies(finish: Finalizer, team: _TileGroup, records: Records) -> Records:
    if partials := _group_by_kind(team, records, [PART])[PART]:
        build_reply = _reduce_partial_sums(finish, team, partials)
        yield from (
            team.record(SUM, team.number, build_reply(sender), to=sender)
            for sender in partials
            if sender != team.number
        )


def _receive_sums(
    finish: Finalizer, team: _TileGroup, records: Records
) -> tuple[_MemberRouting, TileSums, dict[int, tuple]]:
    """Return a group's member routing, its fully reduced sums, and each tile's row indices and local arrays."""
    inbox = _group_by_kind(team, records, [ROSTER, PART, SUM, ROWS, OWN])
    routing = _MemberRouting(*inbox[ROSTER][0])
    replies = inbox[SUM]
    if inbox[PART]:
        replies[team.number] = _reduce_partial_sums(finish, team, inbox.pop(PART))(
            team.number
        )
    last_reply = replies[max(replies)]
    values = np.zeros(
        (len(routing.members), last_reply.values.shape[1]), last_reply.values.dtype
    )
    for sender, rows in inbox[ROWS].items():
        values[rows] = replies[sender].values
    totals = sum_totals(replies[sender].totals for sender in sorted(replies))
    return (
        routing,
        replace(last_reply, members=routing.members, values=values, totals=totals),
        inbox[OWN],
    )


def _to_state_rows(
    finish: Finalizer, owned_only: bool, team: _TileGroup, records: Records
) -> Iterator[dict[str, Any]]:
    """Yield the `STATE_SCHEMA` rows for a group's tiles."""

    def serialize_arrays(*arrays: np.ndarray) -> bytes:
        buffer = io.BytesIO()
        for array in arrays:
            np.save(buffer, array)
        return buffer.getvalue()

    routing, group_sums, tile_states = _receive_sums(finish, team, records)
    totals = {name: total.tolist() for name, total in group_sums.totals.items()}
    for _, (_, tile_id, tile) in records:
        rows, local_arrays = tile_states[tile_id]
        rows = rows[tile["owned"]] if owned_only else rows
        base_row = team.model | {
            "tile": tile_id,
            "iteration": group_sums.iteration,
            "done": group_sums.done,
            "totals": {},
        }
        for index, array in enumerate(local_arrays):
            yield base_row | {
                "kind": OWN,
                "sender": index,
                "values": serialize_arrays(array),
            }
        chunks = np.array_split(
            rows, len(rows) * group_sums.values.shape[1] // VALUES_PER_STORED_ROW + 1
        )
        for index, chunk in enumerate(chunks):
            values = pack_counts(_take_rows(group_sums.values, chunk))
            arrays = {
                "members": serialize_arrays(routing.members[chunk]),
                "values": serialize_arrays(*values),
            }
            yield base_row | arrays | {
                "kind": SUM,
                "sender": index,
                "totals": {} if index else totals,
            }
