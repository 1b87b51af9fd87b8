"""An incrementally maintained graph and its derived metrics.

Batch refreshes and streaming jobs both use :class:`StoredGraph`. They differ in the source of their
changes and in which of the tables below they maintain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import total
from wedgework.functions.rows import pooled
from wedgework.operators.changes import (
    ArcChanges,
    degree_changes,
    new_edges,
    triangle_changes,
)
from wedgework.operators.edges import (
    adjacency,
    dedup_edges,
    drop_loops,
    drop_null_ends,
    merge_directions,
)
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.skew import JoinSide
from wedgework.operators.triangles import vertex_triangles
from wedgework.sources.scratch import save
from wedgework.sources.store import DELETED, CountedRows, Store, Table

ARCS = Table(
    "arcs",
    "src long, dst long, present boolean, event_time timestamp, event_id long",
    ("src", "dst"),
    vertex="src",
)
ADJACENCY = Table("adjacency", "src long, dst long", ("src", "dst"), vertex="src")
DEGREES = Table("degrees", "id long, degree long", ("id",), vertex="id")
VERTEX_TRIANGLES = Table(
    "vertex_triangles", "id long, triangles long", ("id",), vertex="id"
)
DEGREE_LOG = Table(
    "degree_log",
    "version long, id long, old_degree long, new_degree long, change_kind string",
)
TOTALS = Table(
    "totals", "version long, edges long, triangles long, created long, destroyed long"
)

# The tables required to update each table.
_TABLE_DEPENDENCIES = {
    ARCS: (),
    ADJACENCY: (),
    DEGREES: (),
    DEGREE_LOG: (DEGREES,),
    TOTALS: (ADJACENCY, DEGREES),
    VERTEX_TRIANGLES: (ADJACENCY, DEGREES),
}


class StoredGraph:
    """A persisted graph that maintains the tables in ``keep`` and any already in the store.

    ``ARCS``
        Each directed arc with its latest event; removed arcs are retained with ``present`` false.
    ``ADJACENCY``, ``DEGREES``
        Undirected edges in both directions, and vertex degrees. Both include self-loops.
    ``VERTEX_TRIANGLES``
        Per-vertex triangle counts, excluding zeros.
    ``DEGREE_LOG``, ``TOTALS``
        The degree changes in each version, and the resulting edge and triangle counts.
    """

    def __init__(self, store: Store, keep: Iterable[Table] = ()):
        self.store = store
        required = {
            dep for table in keep for dep in (table, *_TABLE_DEPENDENCIES[table])
        }
        existing = {table for table in _TABLE_DEPENDENCIES if store.has(table)}
        if existing and (
            missing := sorted(table.name for table in required - existing)
        ):
            raise ValueError(
                f"the graph in {store.root} was started without {', '.join(missing)}"
            )
        self.tables = required | existing

    def load_crawl(self, arcs: DataFrame) -> None:
        """Load raw arcs as the initial version. No-op if the store already has a version."""
        if self.store.version >= 0:
            return
        if self.tables <= {ARCS}:
            distinct_arcs = dedup_edges(drop_null_ends(arcs))
            derived = {}
        else:
            graph = Graph.from_edges(merge_directions(arcs).drop("arc_rows"))
            distinct_arcs = graph.adjacency().filter("src_follows")
            derived = self._derive(graph)
        default_exprs = ["true AS present", "NULL AS event_time", "NULL AS event_id"]
        initial_arcs = distinct_arcs.selectExpr("src", "dst", *default_exprs)
        if derived:
            # The edges are already materialized, so counting them costs only a scan.
            initial_arcs = CountedRows(initial_arcs, initial_arcs.count())
        self.store.commit({ARCS: initial_arcs, **derived})

    def apply_events(self, events: DataFrame, *, batch_id: int | None = None) -> None:
        """Apply a batch of add and remove events as a single new version of all tables.

        The result is independent of batch boundaries and batch order. A batch with no new changes,
        such as a replayed one, does not create a version.
        """
        if self.store.version >= 0 and not self.store.has(ARCS):
            raise ValueError(
                f"the graph in {self.store.root} keeps no arcs to apply events to"
            )
        changes = ArcChanges.of(self.store.view(ARCS), events)
        if changes.pairs.rows:
            updates = self._consequences(changes.edges())
            self.store.commit({ARCS: changes.arcs(), **updates}, batch_id=batch_id)

    def additions(self, edges: DataFrame) -> dict[Table, DataFrame]:
        """Return the updates that add distinct edges to an append-only graph without ``ARCS``."""
        if self.store.has(ARCS):
            raise ValueError(
                f"the graph in {self.store.root} keeps arcs, so it needs events"
            )
        return self._consequences(new_edges(self.store.view(ADJACENCY), edges))

    def arcs(self) -> DataFrame:
        """Return active arcs as ``(src, dst, last_event_id)``; crawl-only arcs have a null id."""
        active_arcs = self.store.read(ARCS).filter("present")
        return active_arcs.select(
            "src", "dst", F.col("event_id").alias("last_event_id")
        )

    def totals(self) -> DataFrame:
        """Return the latest ``(edges, triangles, created, destroyed)`` row, or zeros if none."""
        metric_cols = ["edges", "triangles", "created", "destroyed"]
        return get_latest_metrics(self.store.read(TOTALS), metric_cols)

    def _derive(self, graph: Graph) -> dict[Table, DataFrame | CountedRows]:
        """Compute the full contents of each derived table from scratch."""
        contents = {**graph_tables(graph), DEGREE_LOG: self.store.read(DEGREE_LOG)}
        if VERTEX_TRIANGLES in self.tables:
            contents[VERTEX_TRIANGLES] = vertex_triangles(graph).filter("triangles > 0")
        if TOTALS in self.tables:
            index = ForwardIndex.of(graph)
            metrics = {
                "version": 0,
                "edges": index.edge_count,
                "created": 0,
                "destroyed": 0,
            }
            contents[TOTALS] = index.count().withColumns(
                {k: F.lit(v) for k, v in metrics.items()}
            )
        return {table: rows for table, rows in contents.items() if table in self.tables}

    def _consequences(self, changes: JoinSide) -> dict[Table, DataFrame]:
        """Compute the incremental update to each derived table from the edge changes."""
        version = F.lit(self.store.version + 1).alias("version")
        updates = {
            ADJACENCY: adjacency(changes.frame).withColumn(DELETED, F.col("change") < 0)
        }
        if DEGREES in self.tables:
            stored_degrees = self.store.view(DEGREES)
            degrees = degree_changes(stored_degrees, changes)
            updates |= _degree_updates(degrees.frame.select("*", version))
        if self.tables & {TOTALS, VERTEX_TRIANGLES}:
            stored_adjacency = self.store.view(ADJACENCY)
            triangles = triangle_changes(
                stored_adjacency, stored_degrees, changes, degrees
            )
            if VERTEX_TRIANGLES in self.tables:
                updates[VERTEX_TRIANGLES] = self._vertex_triangle_updates(triangles)
            if TOTALS in self.tables:
                updates[TOTALS] = self._next_totals(changes.frame, triangles).select(
                    "*", version
                )
        return {table: df for table, df in updates.items() if table in self.tables}

    def _vertex_triangle_updates(self, triangles: DataFrame) -> DataFrame:
        deltas = triangles.selectExpr(
            "explode(array(src, dst, via)) AS id", "change AS triangles"
        )
        triangle_sum = F.sum("triangles").alias("triangles")
        net = save(deltas.groupBy("id").agg(triangle_sum).filter("triangles != 0"))
        old = self.store.view(VERTEX_TRIANGLES).matching(
            JoinSide(net.frame.select("id"), net.bytes)
        )
        new_counts = pooled(net.frame, old).groupBy("id").agg(triangle_sum)
        return new_counts.withColumn(DELETED, F.col("triangles") == 0)

    def _next_totals(self, changed_edges: DataFrame, triangles: DataFrame) -> DataFrame:
        return pooled(
            self.totals().select("edges", "triangles"),
            drop_loops(changed_edges).selectExpr("change AS edges"),
            triangles.selectExpr("change AS triangles", "change"),
        ).agg(
            total("edges").alias("edges"),
            total("triangles").alias("triangles"),
            F.count_if(F.col("change") > 0).alias("created"),
            F.count_if(F.col("change") < 0).alias("destroyed"),
        )


def graph_tables(graph: Graph) -> dict[Table, CountedRows]:
    """Return the ``ADJACENCY`` and ``DEGREES`` rows for a graph."""
    return {
        ADJACENCY: CountedRows(graph.adjacency(), graph.degrees.total),
        DEGREES: CountedRows(graph.vertices, graph.vertex_count),
    }


def _degree_updates(degrees: DataFrame) -> dict[Table, DataFrame]:
    old = F.col("old_degree")
    new = F.col("new_degree")
    change_kind = (
        F.when(old == 0, "insert").when(new == 0, "delete").otherwise("update")
    )
    changed = degrees.filter(old != new)
    return {
        DEGREES: changed.select("id", new.alias("degree"), (new == 0).alias(DELETED)),
        DEGREE_LOG: changed.withColumn("change_kind", change_kind),
    }


def get_latest_metrics(log: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Return one row with ``cols`` at the log's highest ``version``, or zeros if it is empty."""
    return log.agg(
        *(F.coalesce(F.max_by(name, "version"), F.lit(0)).alias(name) for name in cols)
    )


def batches_by_arrival(events: DataFrame, count: int) -> Iterator[DataFrame]:
    """Split stored events into at most ``count`` similarly sized batches, in arrival order."""
    arrival_time = F.unix_micros("arrived_at")
    quantiles = [i / count for i in range(1, count + 1)]
    bounds = sorted(
        set(events.agg(F.percentile_approx(arrival_time, quantiles)).first()[0] or [])
    )
    for upper_bound in bounds[:-1]:
        yield events.filter(arrival_time <= upper_bound)
        events = events.filter(arrival_time > upper_bound)
    yield events
