"""Partition a table into blocks once, for iterations in which each id reads its neighbors' values.

A regular join would reshuffle every row on each iteration. Here rows stay in their partitions and
only values are shuffled. Each value is sent once to every block that reads it, in a precomputed
order so that its id can be omitted. MLlib uses the same layout for ALS ratings.

All rows of a non-hub id are stored in its home block, which computes its next value locally. The
rows of a hub (a hot key) are colocated with its neighbors' values in their home blocks, and the
resulting partial aggregates are merged between iterations.
"""

from __future__ import annotations

import marshal
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.hashing import hash_ids
from wedgework.functions.tasks import runs_in_tasks
from wedgework.sources.scratch import eager_shuffle_cleanup, save

# A message holds a few compressed arrays and the id of its destination block.
_MESSAGE_SCHEMA = "block int, sender int, kind string, data binary, measure long"
_MESSAGE_TYPES = {
    "block": "int32",
    "sender": "int32",
    "kind": "string",
    "data": "binary",
    "measure": "int64",
}

WEIGHTS = ("weight", "second_weight")


class BlockRows(NamedTuple):
    """One block's rows, grouped by owner. ``owners`` and ``partners`` index into the value array.

    ``ids`` maps those indices to ids. It is provided for the first step, which has no values yet.
    """

    ids: np.ndarray | None
    owners: np.ndarray
    lengths: np.ndarray
    partners: np.ndarray
    weights: np.ndarray | None = None
    second_weights: np.ndarray | None = None

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-row ``terms`` by owner."""
        return np.add.reduceat(terms, np.cumsum(self.lengths) - self.lengths)


class KeyedSums(NamedTuple):
    """Amounts by owner and key. Each amount is a scalar or a vector."""

    owner: np.ndarray
    key: np.ndarray
    amount: np.ndarray

    @classmethod
    def of_sums(cls, amounts: np.ndarray) -> KeyedSums:
        """Build from one amount per owner in a block, using a constant key."""
        return cls(
            np.arange(len(amounts)), np.zeros(len(amounts), dtype=np.int8), amounts
        )

    def at(self, indices: np.ndarray) -> KeyedSums:
        return KeyedSums(*(column[indices] for column in self))

    def merged(self) -> KeyedSums:
        """Sort by owner and key, and sum the amounts of duplicate pairs."""
        owner, key, amount = self.at(np.lexsort((self.key, self.owner)))
        starts = np.flatnonzero(
            np.r_[True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])]
        )
        return KeyedSums(owner[starts], key[starts], np.add.reduceat(amount, starts))

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each owner's start offset and entry count. The sums must already be merged."""
        starts = np.flatnonzero(np.r_[True, self.owner[1:] != self.owner[:-1]])
        return starts, np.diff(starts, append=len(self.owner))


class UpdateRule(NamedTuple):
    """The callbacks that define one iteration step.

    ``tally`` aggregates a block's rows by owner, with owners indexed from 0. ``settle`` reduces the
    merged aggregates to one entry per owner, and ``value`` converts those into the next values.
    Set ``picks`` if ``settle`` only selects one of the keys, so that a hub's keys can be reduced
    across several tasks. ``measure`` computes a metric over the input values of a block's owners.
    """

    tally: Callable[[BlockRows, np.ndarray | None], KeyedSums]
    value: Callable[[KeyedSums], np.ndarray]
    settle: Callable[[KeyedSums], KeyedSums] = lambda aggregates: aggregates
    picks: bool = False
    measure: Callable[[np.ndarray], int] = len


@dataclass(frozen=True)
class Blocks:
    """A table's cached blocks, with routing tables of the values each block sends to the others."""

    count: int
    rows: DataFrame
    routes: DataFrame
    hubs: np.ndarray
    run_bits: int

    def step(
        self,
        rule: UpdateRule,
        state: DataFrame | None,
        ending: UpdateRule | None = None,
    ) -> DataFrame:
        """Compute the next state, or the initial state if ``state`` is ``None``.

        For the final step, pass the rule that produces the output as ``ending``.
        """
        needs_ids = state is None or ending is not None
        rows = self.rows if needs_ids else self.rows.filter("kind = 'rows'")
        gather = partial(_gather, rule, ending, self.count)
        if state is None:
            return _apply_per_block(gather, rows)
        state = state.repartitionById(self.count, "block")
        messages = _apply_per_block(
            partial(_scatter, rule, self.count), self.routes, state
        )
        return _apply_per_block(
            gather, rows, messages.repartitionById(self.count, "block")
        )

    def step_from(self, labels: DataFrame, ending: UpdateRule) -> DataFrame:
        """Run a single final step from ``(id, label)``, which must cover exactly this table's ids."""
        assigned = labels.select(
            "id", "label", _block_id(F.col("id"), self.count, self.run_bits)
        )
        state = _apply_per_block(
            partial(_init_state, self.hubs),
            assigned.repartitionById(self.count, "block"),
        )
        return self.step(
            UpdateRule(ending.tally, lambda aggregates: aggregates.key), state, ending
        )

    def values(
        self, ending: UpdateRule, final_state: DataFrame, data_type: str
    ) -> DataFrame:
        """Extract ``(id, value)`` from the materialized final state."""
        shares = _apply_per_block(
            partial(_forward_hub_aggregates, ending, self.count),
            final_state.filter("kind = 'share'"),
        )
        hub_values = _apply_per_block(partial(_finalize_hub_values, ending), shares)
        messages = final_state.filter("kind = 'own'").union(hub_values)
        return messages.mapInArrow(_decode_value_batches, f"id long, value {data_type}")


@contextmanager
def in_blocks(
    rows: DataFrame, count: int, hubs: DataFrame | None, *, run_bits: int = 0
) -> Iterator[Blocks]:
    """Partition ``(id, *partners[, *WEIGHTS])`` into ``count`` blocks, cached until the context exits.

    Ids must be 64-bit, and every neighbor must appear as the ``id`` of some row. ``hubs`` is
    ``KeySizes.hot`` for the ids. Ids that differ only in their lowest ``run_bits`` bits have the
    same home block.
    """
    column_names = rows.columns
    partition_key = F.col("id")
    hub_ids = np.empty(0, dtype=np.int64)
    if hubs is not None:
        hub_ids = np.array([row.id for row in hubs.collect()], dtype=np.int64)
        rows = rows.join(hubs, "id", "left")
        partition_key = F.when(F.col("shards").isNull(), partition_key).otherwise(
            F.col(column_names[1])
        )
    assigned = rows.select(*column_names, _block_id(partition_key, count, run_bits))
    build_layout = partial(_build_block_layout, hub_ids, count, run_bits)
    with eager_shuffle_cleanup(rows.sparkSession):
        layout = save(
            _apply_per_block(build_layout, assigned.repartitionById(count, "block"))
        )
        requests = layout.frame.filter("kind = 'request'").repartitionById(
            count, "block"
        )
        routes = save(_apply_per_block(_build_routing_table, requests))
    tables = [layout.frame.filter("kind != 'request'"), routes.frame]
    tables = [table.repartitionById(count, "block") for table in tables]
    try:
        # Spark only knows a cached table's partitioning after it has been materialized.
        for table in tables:
            table.persist(StorageLevel.DISK_ONLY).count()
        yield Blocks(count, *tables, hub_ids, run_bits)
    finally:
        for table, saved in zip(tables, (layout, routes)):
            table.unpersist()
            saved.folder.remove()


def _block_id(ids: Column, count: int, run_bits: int) -> Column:
    return (
        F.pmod(F.xxhash64(F.shiftright(ids, run_bits)), F.lit(count))
        .cast("int")
        .alias("block")
    )


class _Message(NamedTuple):
    block: int
    kind: str
    data: bytes
    measure: int = 0


@runs_in_tasks
def _apply_per_block(
    work: Callable[..., Iterable[_Message]], *tables: DataFrame
) -> DataFrame:
    """Apply ``work`` to each block's id and rows from one or two tables, and return its messages."""

    def process_block(key: tuple[pa.Scalar], *groups: pa.Table) -> pa.Table:
        block_id = key[0].as_py()
        messages = [
            {"sender": block_id, **message._asdict()}
            for message in work(block_id, *groups)
        ]
        return pa.Table.from_pylist(messages, pa.schema(_MESSAGE_TYPES))

    first, *others = (table.groupBy("block") for table in tables)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda key, left, right: process_block(key, left, right), _MESSAGE_SCHEMA
        )
    return first.applyInArrow(
        lambda key, group: process_block(key, group), _MESSAGE_SCHEMA
    )


def _build_block_layout(
    hubs: np.ndarray, count: int, run_bits: int, here: int, table: pa.Table
) -> Iterator[_Message]:
    """Index a block's ids in home block order, hubs last, and request values from each home block."""
    id_cols = [name for name in table.column_names if name not in ("block", *WEIGHTS)]
    ids, indices = np.unique(
        np.concatenate([table[name] for name in id_cols]), return_inverse=True
    )
    home_blocks = np.where(np.isin(ids, hubs), count, hash_ids(ids >> run_bits) % count)
    id_order = np.argsort(home_blocks.astype(np.min_scalar_type(count)), kind="stable")
    local_indices = np.empty(len(ids), dtype=np.int32)
    local_indices[id_order] = np.arange(len(ids))
    ids = ids[id_order]
    indices = local_indices[indices].reshape(len(id_cols), -1)
    *requests, local_hubs = np.split(
        ids, np.cumsum(np.bincount(home_blocks, minlength=count))[:count]
    )

    row_order = np.argsort(indices[0].astype(np.int64) << 32 | indices[1])
    owners, lengths = np.unique(indices[0], return_counts=True)
    weights = [
        table[name].to_numpy()[row_order]
        for name in WEIGHTS
        if name in table.column_names
    ]
    yield _Message(
        here,
        "rows",
        _pack_arrays(local_hubs, owners, lengths, indices[1:, row_order], *weights),
    )
    yield _Message(here, "ids", _pack_arrays(np.diff(ids, prepend=0)))
    for home_block, requested_ids in enumerate(requests):
        if requested_ids.size:
            yield _Message(
                home_block, "request", _pack_arrays(np.diff(requested_ids, prepend=0))
            )


def _build_routing_table(here: int, requests: pa.Table) -> Iterator[_Message]:
    """Yield this block's destinations and the delta-encoded indices of the values each one reads."""
    requested_ids = [
        np.cumsum(deltas) for (deltas,) in _unpack_messages(requests, "request")
    ]
    _, indices = np.unique(np.concatenate(requested_ids), return_inverse=True)
    destinations = np.sort(requests["sender"])
    end_offsets = np.cumsum([len(ids) for ids in requested_ids])
    yield _Message(
        here,
        "route",
        _pack_arrays(
            destinations, end_offsets, np.diff(indices, prepend=0).astype("i4")
        ),
    )


def _init_state(hubs: np.ndarray, here: int, table: pa.Table) -> Iterator[_Message]:
    ids, labels = (
        column.to_numpy() for column in table.select(["id", "label"]).sort_by("id")
    )
    is_hub = np.isin(ids, hubs)
    yield _Message(here, "own", _pack_arrays(labels[~is_hub]))
    if is_hub.any():
        yield _Message(
            here,
            "share",
            _pack_arrays(*KeyedSums(ids, labels, np.ones_like(ids)).at(is_hub)),
        )


def _scatter(
    rule: UpdateRule, count: int, here: int, routes: pa.Table, state: pa.Table
) -> Iterator[_Message]:
    """Send a block's values to their destinations and its reduced hub aggregates to all blocks."""
    for (values,), (destinations, end_offsets, deltas) in zip(
        _unpack_messages(state, "own"), _unpack_messages(routes, "route")
    ):
        for destination, indices in zip(
            destinations.tolist(), np.split(np.cumsum(deltas), end_offsets)
        ):
            yield _Message(destination, "values", _pack_arrays(values[indices]))
    if hub_aggregates := _reduce_aggregates(rule, state):
        data = _pack_arrays(*hub_aggregates)
        yield from (_Message(block, "share", data) for block in range(count))


def _gather(
    rule: UpdateRule,
    ending: UpdateRule | None,
    count: int,
    here: int,
    block: pa.Table,
    received: pa.Table | None = None,
) -> Iterator[_Message]:
    """Compute the next values for a block's non-hub owners and partial aggregates for its hubs."""
    ((hub_ids, *columns),) = _unpack_messages(block, "rows")
    rows = BlockRows(
        next((np.cumsum(deltas) for (deltas,) in _unpack_messages(block, "ids")), None),
        *columns,
    )
    values, metric = None, 0
    if received is not None:
        chunks = [chunk for (chunk,) in _unpack_messages(received, "values")]
        if hub_aggregates := _reduce_aggregates(rule, received):
            chunks.append(
                rule.value(hub_aggregates)[
                    np.searchsorted(hub_aggregates.owner, hub_ids)
                ]
            )
        values = np.concatenate(chunks)
        metric = int(rule.measure(values[rows.owners]))

    rule = ending or rule
    aggregates = rule.tally(rows, values).merged()
    owner_indices = rows.owners[aggregates.owner]
    hub_offset = len(rows.ids if values is None else values) - len(hub_ids)
    is_hub = owner_indices >= hub_offset
    yield _Message(here, "measure", b"", metric)
    if not is_hub.all():
        local_aggregates = rule.settle(aggregates.at(~is_hub))
        id_arrays = [rows.ids[rows.owners[local_aggregates.owner]]] if ending else []
        yield _Message(
            here, "own", _pack_arrays(*id_arrays, rule.value(local_aggregates))
        )
    partials = aggregates.at(is_hub)._replace(
        owner=hub_ids[owner_indices[is_hub] - hub_offset]
    )
    yield from _partition_aggregates(
        partials, partials.owner ^ partials.key if rule.picks else partials.owner, count
    )


def _forward_hub_aggregates(
    rule: UpdateRule, count: int, here: int, shares: pa.Table
) -> Iterator[_Message]:
    hub_aggregates = _reduce_aggregates(rule, shares)
    return _partition_aggregates(hub_aggregates, hub_aggregates.owner, count)


def _finalize_hub_values(
    rule: UpdateRule, here: int, shares: pa.Table
) -> Iterator[_Message]:
    hub_aggregates = _reduce_aggregates(rule, shares)
    yield _Message(
        here, "own", _pack_arrays(hub_aggregates.owner, rule.value(hub_aggregates))
    )


def _decode_value_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch["data"]:
            ids, values = _unpack_arrays(data.as_py())
            if values.ndim > 1:
                offsets = np.arange(len(ids) + 1, dtype=np.int32) * values.shape[1]
                values = pa.ListArray.from_arrays(offsets, values.ravel())
            yield pa.record_batch({"id": ids, "value": values})


def _partition_aggregates(
    shares: KeyedSums, partition_keys: np.ndarray, count: int
) -> Iterator[_Message]:
    destinations = hash_ids(partition_keys) % count
    order = np.argsort(destinations)
    blocks, starts = np.unique(destinations[order], return_index=True)
    for block, indices in zip(blocks.tolist(), np.split(order, starts[1:])):
        yield _Message(block, "share", _pack_arrays(*shares.at(indices)))


def _reduce_aggregates(rule: UpdateRule, messages: pa.Table) -> KeyedSums | None:
    partials = _unpack_messages(messages, "share")
    return (
        rule.settle(KeyedSums(*map(np.concatenate, zip(*partials))).merged())
        if partials
        else None
    )


def _unpack_messages(messages: pa.Table, kind: str) -> list[list[np.ndarray]]:
    """Deserialize the arrays in all messages of the given kind, ordered by sender."""
    columns = (messages[name].to_pylist() for name in ("sender", "kind", "data"))
    return [
        _unpack_arrays(data)
        for _, message_kind, data in sorted(zip(*columns))
        if message_kind == kind
    ]


def _pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays, grouping bytes of equal significance for better compression."""
    encoded_arrays = []
    for array in arrays:
        byte_planes = (
            array.ravel().view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
        )
        encoded_arrays.append(
            (
                array.dtype.str,
                array.shape,
                len(byte_planes),
                pa.compress(byte_planes, "zstd", True),
            )
        )
    return marshal.dumps(encoded_arrays)


def _unpack_arrays(data: bytes) -> list[np.ndarray]:
    arrays = []
    for dtype, shape, size, compressed in marshal.loads(data):
        byte_planes = np.frombuffer(
            pa.decompress(compressed, size, "zstd"), dtype=np.uint8
        )
        item_bytes = np.stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        arrays.append(item_bytes.ravel().view(dtype).reshape(shape))
    return arrays
