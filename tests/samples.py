"""Small test datasets and helpers for creating and collecting Spark DataFrames.

``DISCONNECTED_ARCS`` is the sample graph from FIXTURES.md. All other data is synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import combinations
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wedgework import Graph
from wedgework.sources.tables import SCHEMAS

LOWEST, HIGHEST, WIDE = -(2**63), 2**63 - 1, 2**32
START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
HUB_ID = 1

# Two components with 14 vertices, 19 edges and 7 triangles: mutual edges, then one-way arcs.
MUTUAL_EDGES = [(0, 2), (0, 3), (1, 3), (2, 5), (4, 6)]
MUTUAL_EDGES += [(7, 8), (7, 10), (8, 10), (9, 12), (9, 13), (11, 12)]
ONE_WAY_ARCS = [(0, 1), (1, 2), (2, 6), (4, 5), (5, 6), (9, 7), (12, 13), (13, 11)]
DISCONNECTED_ARCS = (
    MUTUAL_EDGES + [(dst, src) for src, dst in MUTUAL_EDGES] + ONE_WAY_ARCS
)


class Event(NamedTuple):
    event_id: int
    src: int | None
    dst: int | None
    op: str | None
    event_time: datetime | None
    arrived_at: datetime


def make_arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row)) for row in records]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(
    spark: SparkSession, records: Iterable[tuple], schema: str = "src long, dst long"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema))


def make_graph(spark: SparkSession, arcs: Iterable[tuple], **options) -> Graph:
    return Graph.from_arcs(frame(spark, arcs), **options)


def make_events_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    return frame(spark, events, SCHEMAS["edge_events"])


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    collected = (tuple(row) for row in df.collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def clique(members: Iterable[int]) -> list[tuple[int, int]]:
    return list(combinations(members, 2))


def ring_lattice(size: int, width: int) -> list[tuple[int, int]]:
    """Return the edges of a ring lattice that links each vertex to the next ``width`` vertices."""
    return [(v, (v + step) % size) for v in range(size) for step in range(1, width + 1)]


def make_vertex_ids(count: int) -> list[int]:
    """Return IDs covering both 64-bit limits, values near zero and low-32-bit collisions."""
    special_ids = [LOWEST, HIGHEST, 0, -1, WIDE + 2, WIDE + 3, 2**53 + 1, HIGHEST - 1]
    return (special_ids + list(range(2, count)))[:count]


def make_dirty_arcs(seed: int = 0, size: int = 40) -> list[tuple]:
    """Generate arcs that include duplicates, self-loops and nulls.

    The graph has dense communities around a hub, an isolated clique and an isolated path.
    """
    rng = random.Random(seed)
    ids = make_vertex_ids(size)
    arcs = [(vertex, HUB_ID) for vertex in ids if rng.random() < 0.8]
    for start in range(0, size, 8):
        arcs += [pair for pair in clique(ids[start : start + 8]) if rng.random() < 0.6]
    arcs += [tuple(rng.sample(ids, 2)) for _ in range(size // 2)]
    arcs += clique(range(9000, 9006)) + [
        (vertex, vertex + 1) for vertex in range(9100, 9105)
    ]
    arcs = [arc if rng.random() < 0.5 else arc[::-1] for arc in arcs]
    arcs += [arc[::-1] for arc in rng.sample(arcs, size)] + rng.sample(arcs, size // 4)
    arcs += [
        (HUB_ID, HUB_ID),
        (5, 5),
        (5, 5),
        (9200, 9200),
        (None, 3),
        (9300, None),
        (None, None),
    ]
    rng.shuffle(arcs)
    return arcs


def make_dirty_events(seed: int = 0, count: int = 300, size: int = 14) -> list[Event]:
    """Generate events in arrival order, including late, duplicate, simultaneous and invalid ones."""
    rng = random.Random(seed)
    endpoints = [*make_vertex_ids(size), HUB_ID, HUB_ID, HUB_ID, 9200, None]
    events = []
    for event_id in rng.sample(range(10 * count), count):
        occurred_at = START_TIME + timedelta(minutes=30 * rng.randrange(150))
        delay = timedelta(hours=rng.choice([0, 0, 0, 1, 5, 24, 24.01, 70]))
        op = rng.choice(["add"] * 7 + ["remove"] * 3 + ["mute", "ADD", None])
        event_time = occurred_at if rng.random() < 0.95 else None
        src = rng.choice(endpoints)
        dst = rng.choice(endpoints)
        events.append(Event(event_id, src, dst, op, event_time, occurred_at + delay))
    return sorted(
        events + rng.sample(events, count // 10), key=lambda event: event.arrived_at
    )


def make_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for the input tables, covering the edge cases their schemas allow."""
    rng = random.Random(seed)
    arcs = make_dirty_arcs(seed)
    ids = [*make_vertex_ids(40), HUB_ID, 7777]

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    def pick_or_null(values):
        return maybe_null(rng.choice(values))

    handles = [
        "ana",
        " ANA ",
        "bo",
        "Cy",
        "ÉVA",
        "éva",
        "éva",
        "жа",
        "\tbo",
        "",
        "  ",
        "x" * 2000,
    ]
    timestamps = [START_TIME + timedelta(minutes=10 * step) for step in range(20)]
    mentions = [
        (n, pick_or_null(handles), pick_or_null(handles), pick_or_null(timestamps))
        for n in range(400)
    ]
    # Synthetic lines that are malformed on purpose.
    malformed_lines = [
        None,
        "",
        " \t",
        "7",
        "1,2",
        "# a b",
        "1.5 2",
        "+-4 4",
        f"{2**63} 1",
        "1 2 3",
        "١ 2",
    ]
    lines = [f" {src}\t+0{abs(dst) % 9} x" for src, dst in arcs if src and dst]
    uploads = [(n % 3, line) for n, line in enumerate(lines)]
    uploads += [(2, line) for line in malformed_lines] + [
        (3, None),
        (3, "5"),
        (4, "8 8"),
    ]
    degree_lines = [
        f"{src}\t{dst} {rng.choice([3, 3, 3, 4])} 3" for src, dst in arcs
    ] + malformed_lines
    hour = timedelta(hours=1)
    languages = ["en", "EN", "é", "unknown", ""]
    return {
        "follow_arcs": [
            (*arc, maybe_null(START_TIME - hour * rng.randrange(4000))) for arc in arcs
        ],
        "edge_lines": [],
        "degree_lines": [(n, "part", line) for n, line in enumerate(degree_lines)],
        "upload_lines": [(n, *line) for n, line in enumerate(uploads)],
        "edge_events": make_dirty_events(seed),
        "mentions": mentions + rng.sample(mentions, 30),
        "accounts": [
            (v, maybe_null(f"user{v}"), pick_or_null(languages)) for v in ids[3:]
        ],
        "spam_labels": [
            (rng.choice(ids), pick_or_null([True, False])) for _ in range(40)
        ]
        + [(HUB_ID, True)],
        "pair_labels": [
            (n, pick_or_null(ids), pick_or_null(ids), pick_or_null([True, False]))
            for n in range(-20, 100)
        ],
        "lineitem": [
            (
                rng.choice([0, 0, 0, 0, 0, *range(12)]),
                pick_or_null(ids),
                pick_or_null(ids[:9]),
                pick_or_null([1, 2, 3, n]),
            )
            for n in range(140)
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
