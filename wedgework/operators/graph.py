"""An undirected graph with intermediate results cached across analyses."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.numbers import uniform_hash
from wedgework.operators.edges import (
    adjacency,
    canonicalize,
    dedup_edges,
    drop_loops,
    orient_by_degree,
    symmetrize,
)
from wedgework.operators.skew import KeySizes, JoinSide, bloom_prefilter
from wedgework.sources.scratch import MaterializedTable, measure, save

# Approximate degrees sample one in this many edges and keep only vertices with enough hits.
_SAMPLE_MODULUS = 32
_MIN_SAMPLE_HITS = 4


def explode_endpoints() -> Column:
    """Explode an edge into one ``id`` row per endpoint, or a single row for a self-loop."""
    return F.expr("explode(if(src = dst, array(src), array(src, dst))) AS id")


class Graph:
    """An undirected graph. Create one with :meth:`from_arcs` or :meth:`from_edges`.

    Evaluation is lazy. The distinct edges and the degrees are each materialized on first use and
    reused by later analyses of the same graph.

    Ids may be of any orderable type. The optional ``scope`` columns identify separate graphs in
    one table: the same id in two scopes refers to two different vertices.
    """

    def __init__(self, pairs: DataFrame, scope: Sequence[str], has_repeats: bool):
        self._pairs = pairs
        self.has_repeats = has_repeats
        self.scope = tuple(scope)

    @classmethod
    def from_arcs(
        cls, arcs: DataFrame, *, scope: Sequence[str] = (), keep_loops: bool = False
    ) -> Graph:
        """Build a graph from raw ``(src, dst)`` rows. A retained self-loop adds 1 to the degree."""
        pairs = (arcs if keep_loops else drop_loops(arcs)).select(*scope, "src", "dst")
        return cls(canonicalize(pairs), scope, has_repeats=True)

    @classmethod
    def from_edges(cls, edges: DataFrame, *, scope: Sequence[str] = ()) -> Graph:
        """Build a graph from distinct edges with ``src <= dst``. Extra columns are attributes."""
        return cls(edges, scope, has_repeats=False)

    @classmethod
    def from_stored_edges(cls, edges: DataFrame, *, scope: Sequence[str] = ()) -> Graph:
        """Like :meth:`from_edges`, but skip materialization for edges that are cheap to re-read."""
        graph = cls.from_edges(edges, scope=scope)
        graph._stored_edges = measure(edges)
        return graph

    @classmethod
    def from_tables(
        cls,
        read_adjacency: Callable[[JoinSide], DataFrame],
        degrees: DataFrame,
        *,
        scope: Sequence[str] = (),
    ) -> Graph:
        """Wrap a stored graph, given its :meth:`adjacency_around` function and degree table."""
        return _TableGraph(read_adjacency, degrees, scope)

    @property
    def spark(self) -> SparkSession:
        return self._pairs.sparkSession

    @property
    def edges(self) -> DataFrame:
        """The distinct edges ``(*scope, src, dst, ...)``, with ``src <= dst``."""
        return self._stored_edges.frame

    @property
    def edge_count(self) -> int:
        return self._stored_edges.rows

    @cached_property
    def degrees(self) -> KeySizes:
        return KeySizes.of(self._count_ends(self.edges))

    @cached_property
    def rough_degrees(self) -> KeySizes:
        """Degrees estimated from a sample, only for vertices of degree roughly 100 or more."""
        pairs = self._pairs if self.has_repeats else self.edges
        sample = pairs.filter(
            uniform_hash(_SAMPLE_MODULUS, "src", "dst") < 1 / _SAMPLE_MODULUS
        )
        sample_degrees = self._count_ends(sample).filter(
            F.col("degree") >= _MIN_SAMPLE_HITS
        )
        return KeySizes.of(
            sample_degrees.withColumn("degree", F.col("degree") * _SAMPLE_MODULUS)
        )

    @property
    def vertices(self) -> DataFrame:
        """``(*scope, id, degree)`` for every vertex with at least one edge."""
        return self.degrees.frame

    @property
    def vertex_count(self) -> int:
        return self.degrees.table.rows

    def hubs(self, endpoint: str) -> DataFrame | None:
        """Return vertices with too many edges for one task, with ``id`` renamed to ``endpoint``."""
        return self.degrees.hot([*self.scope, endpoint])

    def loops(self) -> DataFrame:
        """Return distinct self-loops ``(*scope, src, dst)`` without materializing other edges."""
        return dedup_edges(self._pairs.filter("src = dst"), self.scope)

    def adjacency(self) -> DataFrame:
        """Return every edge in both directions, and each self-loop once."""
        return adjacency(self.edges)

    def adjacency_around(self, keys: JoinSide) -> DataFrame:
        """Return a superset of the :meth:`adjacency` rows that match ``keys``.

        Keys match either on ``src`` or on both endpoints.
        """
        return (
            self.adjacency() if keys.fits() else bloom_prefilter(self.adjacency(), keys)
        )

    def without_repeats(self) -> Graph:
        """Return this graph over its stored distinct edges, so duplicates cannot affect ranking."""
        graph = Graph.from_edges(self.edges, scope=self.scope)
        graph._stored_edges = self._stored_edges
        return graph

    def numbered(self) -> Graph:
        """Return this graph with a unique ``edge_no`` on each edge, for use as a surrogate key."""
        edges = self._distinct_pairs().withColumn(
            "edge_no", F.monotonically_increasing_id()
        )
        return Graph.from_edges(edges, scope=self.scope)

    def attach(
        self,
        df: DataFrame,
        vertex_attrs: DataFrame,
        *endpoints: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``vertex_attrs`` on each column in ``endpoints``, splitting hubs to avoid skew.

        ``vertex_attrs`` is ``(*scope, id, ...)`` with at most one row per vertex of this graph.
        Each attribute ``x`` is added as ``<endpoint>_x``.
        """
        return self._attach(self.degrees, df, vertex_attrs, endpoints, how)

    def annotated(self, vertices: DataFrame | None = None) -> DataFrame:
        """Return the edges with ``src_degree`` and ``dst_degree``.

        ``vertices`` may be :attr:`vertices` with extra columns, which the same two joins add.
        """
        vertex_attrs = self.vertices if vertices is None else vertices
        return self.attach(self.edges, vertex_attrs, "src", "dst")

    def oriented(self, vertices: DataFrame | None = None) -> DataFrame:
        """Return annotated edges directed from low to high ``(degree, id)``, without self-loops."""
        return orient_by_degree(symmetrize(self.annotated(vertices)))

    def roughly_oriented(self, min_degree: int = 0) -> DataFrame:
        """Like :meth:`oriented`, but using :attr:`rough_degrees`. Duplicates may remain.

        Triangle search works with any order, provided high-degree vertices come last. Low-degree
        vertices, including all up to ``min_degree``, are treated as degree 0 and ordered by id. The
        remaining degree table can usually be broadcast, which avoids shuffling the edges here.
        """
        sizes = self.rough_degrees
        all_low_degree = sizes.largest <= min_degree
        use_raw_pairs = self.has_repeats and (
            all_low_degree or JoinSide.of(sizes.table).fits()
        )
        pairs = self._pairs if use_raw_pairs else self.edges
        if all_low_degree:
            zero = F.lit(0).cast("long")
            return drop_loops(pairs).withColumns(
                {"src_degree": zero, "dst_degree": zero}
            )
        high_degree_vertices = sizes.frame.filter(F.col("degree") > min_degree)
        annotated = self._attach(
            sizes, pairs, high_degree_vertices, ("src", "dst"), "left"
        )
        return orient_by_degree(
            symmetrize(annotated.fillna(0, ["src_degree", "dst_degree"]))
        )

    @cached_property
    def _stored_edges(self) -> MaterializedTable:
        return save(self._distinct_pairs())

    def _distinct_pairs(self) -> DataFrame:
        return dedup_edges(self._pairs, self.scope) if self.has_repeats else self._pairs

    def _count_ends(self, pairs: DataFrame) -> DataFrame:
        endpoints = pairs.select(*self.scope, explode_endpoints())
        return endpoints.groupBy(*self.scope, "id").agg(F.count("*").alias("degree"))

    def _attach(
        self,
        sizes: KeySizes,
        df: DataFrame,
        vertex_attrs: DataFrame,
        endpoints: Sequence[str],
        how: str,
    ) -> DataFrame:
        attr_cols = [
            name for name in vertex_attrs.columns if name not in (*self.scope, "id")
        ]
        for endpoint in endpoints:
            renamed = vertex_attrs.withColumnsRenamed(
                {"id": endpoint} | {n: f"{endpoint}_{n}" for n in attr_cols}
            )
            df = sizes.lookup(df, renamed, [*self.scope, endpoint], how)
        return df


class _TableGraph(Graph):
    """A graph backed by existing tables. Size statistics are computed only if a plan needs them."""

    def __init__(
        self,
        read_adjacency: Callable[[JoinSide], DataFrame],
        degrees: DataFrame,
        scope: Sequence[str],
    ):
        all_vertices = JoinSide(degrees.select(*scope, F.col("id").alias("src")))
        super().__init__(
            read_adjacency(all_vertices).filter("src <= dst"), scope, has_repeats=False
        )
        self._around = read_adjacency
        self._degree_table = degrees

    def adjacency_around(self, keys: JoinSide) -> DataFrame:
        return self._around(keys)

    @property
    def edges(self) -> DataFrame:
        return self._pairs

    @cached_property
    def edge_count(self) -> int:
        return self._pairs.count()

    @cached_property
    def degrees(self) -> KeySizes:
        return KeySizes.of_stored(self._degree_table)
