"""Forward adjacency index used by all triangle searches.

Vertices are ranked by ``(degree, id)``, and each adjacency list holds only higher-ranked
neighbours. A list of length k requires k vertices of degree at least k, so no list is longer than
``sqrt(2 * edges)``, and the largest hub has the shortest list. Each triangle ``a < b < c`` is found
exactly once, by intersecting the suffix of a's list after b (the tail) with b's list. Open wedges
are never materialized or shuffled as rows.

See Schank and Wagner, "Finding, Counting and Listing all Triangles in Large Graphs" (2005).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.numbers import choose_two, total
from wedgework.operators.edges import canonicalize
from wedgework.operators.graph import Graph
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join
from wedgework.sources.scratch import MaterializedTable, save

# Above this many wedges per edge, a single index file expands into too much work for one task.
_DENSE_WEDGES_PER_EDGE = 16

_MARKS = "transform(neighbors, c -> smallint(shiftright(hash(c), 16))) AS marks"


@dataclass(frozen=True)
class ForwardIndex:
    """Materialized adjacency lists ``(*scope, id, neighbors[, links])``, each sorted by rank.

    ``links`` is present if edge attributes are included. It holds one attribute struct per
    neighbour, so triangles get the attributes of their three edges without an extra join.
    """

    lists: MaterializedTable
    scope: tuple[str, ...]
    degrees: KeySizes | None

    @classmethod
    def of(
        cls, graph: Graph, carry: Sequence[str] = (), *, min_degree: int = 0
    ) -> ForwardIndex:
        """Build an index in approximate degree order, which is the cheapest option.

        ``carry`` lists the edge attribute columns to include.
        """
        oriented = graph.roughly_oriented(min_degree)
        distinct = not graph.has_repeats
        return cls.of_oriented(
            oriented, carry, graph.scope, graph.rough_degrees, distinct=distinct
        )

    @classmethod
    def in_degree_order(
        cls, graph: Graph, carry: Sequence[str] = (), vertices: DataFrame | None = None
    ) -> ForwardIndex:
        """Build an index in exact degree order.

        ``carry`` lists the columns of ``graph.oriented(vertices)`` to include.
        """
        oriented = graph.oriented(vertices)
        return cls.of_oriented(
            oriented, carry, graph.scope, graph.degrees, distinct=True
        )

    @classmethod
    def of_oriented(
        cls,
        oriented: DataFrame,
        carry: Sequence[str] = (),
        scope: Sequence[str] = (),
        degrees: KeySizes | None = None,
        *,
        distinct: bool = False,
    ) -> ForwardIndex:
        """Deduplicate and index ``(src, dst, dst_degree, ...)`` directed from low to high rank.

        ``degrees`` identifies the hubs. If omitted, counts are computed when a join needs them.
        Unless the rows are known to be ``distinct``, they are deduplicated map-side before the
        shuffle, since a single pair may account for any fraction of the input.
        """
        if distinct:
            oriented = oriented.repartition(*scope, "src")
        link_cols = [F.struct(*carry).alias("link")] if carry else []
        entries = F.sort_array(F.collect_set(F.struct("dst_degree", "dst", *link_cols)))
        columns = [
            *scope,
            F.col("src").alias("id"),
            F.col("entries.dst").alias("neighbors"),
        ]
        if carry:
            columns.append(F.col("entries.link").alias("links"))
        adj_lists = (
            oriented.groupBy(*scope, "src")
            .agg(entries.alias("entries"))
            .select(*columns)
        )
        out_degree = F.size("neighbors")
        materialized = save(
            adj_lists, edges=total(out_degree), wedges=total(choose_two(out_degree))
        )
        return cls(materialized, tuple(scope), degrees)

    @property
    def frame(self) -> DataFrame:
        return self.lists.frame

    @property
    def edge_count(self) -> int:
        return self.lists.metrics["edges"]

    @property
    def wedge_count(self) -> int:
        """Number of pairs of higher-ranked neighbours, an upper bound on the triangle count."""
        return self.lists.metrics["wedges"]

    def edges(self) -> DataFrame:
        """Reconstruct the oriented edges ``(*scope, src, dst, *carry)`` from the index."""
        entries = self.frame.select(
            "*", F.posexplode("neighbors").alias("place", "dst")
        )
        key_cols = [*self.scope, F.col("id").alias("src"), "dst"]
        if not self._has_links:
            return entries.select(*key_cols)
        return entries.withColumn("link", F.get("links", "place")).select(
            *key_cols, "link.*"
        )

    def tails(self, *extra_exprs: str) -> DataFrame:
        """Return ``(*scope, a, b, tail)`` for each edge with a non-empty tail.

        ``tail`` holds a's neighbours that rank above b. ``extra_exprs`` are additional SQL
        expressions, which may reference a's ``neighbors`` and b's position in it, ``place``.
        """
        columns = [
            "id AS a",
            "b",
            "slice(neighbors, place + 2, size(neighbors)) AS tail",
        ]
        if self._has_links:
            # A struct of arrays is much more compact than an array of structs.
            sliced = self._link("slice(links.{}, place + 2, size(links))")
            columns += ["links[place] AS ab", f"{sliced} AS tail_links"]
        return self._entries().select(
            *self.scope, *map(F.expr, [*columns, *extra_exprs])
        )

    def wedges(self) -> DataFrame:
        """Return ``(*scope, a, b, c)`` per pair of a's higher-ranked neighbours, adjacent or not."""
        return self.tails().select(*self.scope, "a", "b", F.explode("tail").alias("c"))

    def with_list_of(
        self, rows: DataFrame, endpoint: str, size_bytes: int | None = None
    ) -> DataFrame:
        """Inner join ``rows`` to the ``neighbors`` (and ``links``) of the vertex in ``endpoint``.

        If ``size_bytes`` shows that ``rows`` is small, the index is scanned but not shuffled.
        """
        join_keys = [*self.scope, endpoint]
        adj_lists = JoinSide(
            self.frame.withColumnRenamed("id", endpoint), self.lists.bytes
        )
        hot_keys = [] if adj_lists.fits() else [self._popularity.hot(join_keys)]
        return balanced_join(JoinSide(rows, size_bytes, hot_keys), adj_lists, join_keys)

    def fans(self, tails: JoinSide | None = None) -> DataFrame:
        """Return ``(*scope, a, b, tops[, ab])``: triangles grouped by their lowest-ranked pair.

        ``tails`` restricts the search to a subset of :meth:`tails`; its extra columns are kept.
        """
        if (
            tails is None
            and self._is_dense
            and not (self._has_links or JoinSide.of(self.lists).fits())
        ):
            return self._fans_by_marks()
        tails = tails or JoinSide(self.tails())
        joined = self.with_list_of(tails.frame, "b", tails.bytes)
        # Wrap the intersection in a generator so that the filter does not recompute it.
        triangle_groups = joined.selectExpr(
            "*", "explode(array(array_intersect(tail, neighbors))) AS tops"
        )
        return triangle_groups.filter("size(tops) > 0").drop(
            "tail", "tail_links", "neighbors", "links"
        )

    def triangles(self) -> DataFrame:
        """Return ``(*scope, a, b, c[, ab, ac, bc])`` per triangle, with vertices in rank order.

        The attribute structs describe each edge as directed from its lower-ranked endpoint.
        """
        joined = self.with_list_of(self.tails(), "b")
        triangles = joined.selectExpr(
            "*", "explode(array_intersect(tail, neighbors)) AS c"
        )
        columns = ["a", "b", "c"]
        if self._has_links:
            columns += [
                "ab",
                self._link("tail_links.{}[array_position(tail, c) - 1]") + " AS ac",
                "links[array_position(neighbors, c) - 1] AS bc",
            ]
        return triangles.select(*self.scope, *map(F.expr, columns))

    def count(self) -> DataFrame:
        """Return the counts ``(*scope, triangles)``. Without a scope there is always one row."""
        return (
            self.fans()
            .groupBy(*self.scope)
            .agg(total(F.size("tops")).alias("triangles"))
        )

    def _entries(self, *list_exprs: str) -> DataFrame:
        """Explode each adjacency list into ``(place, b)`` rows, skipping the last neighbour.

        ``list_exprs`` are SQL expressions added as columns before the explode.
        """
        adj_lists = self.frame
        if self._is_dense:
            effective_rows = self.wedge_count // _DENSE_WEDGES_PER_EDGE
            num_partitions = settings.estimate_num_partitions(
                adj_lists.sparkSession, effective_rows
            )
            adj_lists = adj_lists.repartition(num_partitions, *self.scope, "id")
        return adj_lists.selectExpr("*", *list_exprs).selectExpr(
            "*", "posexplode(slice(neighbors, 1, size(neighbors) - 1)) AS (place, b)"
        )

    def _fans_by_marks(self) -> DataFrame:
        """Compute :meth:`fans` for long tails by shuffling a 16-bit fingerprint per vertex.

        The few neighbours of b that match a fingerprint in the tail are then checked against a's
        adjacency list to remove false positives.
        """
        tails = self._entries(_MARKS).selectExpr(
            *self.scope, "id AS a", "b", "slice(marks, place + 2, size(marks)) AS tail"
        )
        fingerprinted = replace(
            self, lists=replace(self.lists, frame=self.frame.selectExpr("*", _MARKS))
        )
        candidates_expr = (
            "filter(neighbors, (c, place) -> array_contains(shared, marks[place]))"
        )
        candidates = (
            fingerprinted.with_list_of(tails, "b")
            .selectExpr("*", "explode(array(array_intersect(tail, marks))) AS shared")
            .filter("size(shared) > 0")
            .selectExpr(*self.scope, "a", "b", f"{candidates_expr} AS likely")
        )
        adj_lists = JoinSide(self.frame.withColumnRenamed("id", "a"))
        return (
            balanced_join(JoinSide(candidates), adj_lists, [*self.scope, "a"])
            .selectExpr(
                "*", "explode(array(array_intersect(neighbors, likely))) AS tops"
            )
            .filter("size(tops) > 0")
            .drop("likely", "neighbors")
        )

    def _link(self, template: str) -> str:
        """Build a SQL struct that applies ``template`` to each edge attribute, keeping its name."""
        names = [
            f"`{name}`"
            for name in self.frame.schema["links"].dataType.elementType.names
        ]
        return f"struct({', '.join(f'{template.format(name)} AS {name}' for name in names)})"

    @property
    def _is_dense(self) -> bool:
        return self.wedge_count > _DENSE_WEDGES_PER_EDGE * self.edge_count

    @property
    def _has_links(self) -> bool:
        return "links" in self.frame.columns

    @cached_property
    def _popularity(self) -> KeySizes:
        """Upper bound on each vertex's in-degree, the number of lists that contain it."""
        return self.degrees or KeySizes.count(self.edges(), [*self.scope, "dst"])


class NumberedEdges:
    """A graph's edges, excluding self-loops, numbered consecutively within each adjacency list.

    Each list stores only the number of its ``first`` edge, so the triangle search carries one
    number per row instead of one per wedge.
    """

    def __init__(self, graph: Graph):
        index = ForwardIndex.of(graph)
        entries = index.frame.select(
            "*", F.posexplode("neighbors").alias("place", "dst")
        )
        first_entries = entries.withColumn(
            "first", F.monotonically_increasing_id()
        ).filter("place = 0")
        adj_lists = index.lists.replace(first_entries.drop("place", "dst"))
        self._index = replace(
            index, lists=replace(adj_lists, metrics=index.lists.metrics)
        )

    def edges(self) -> DataFrame:
        """Return ``(src, dst, edge_no)`` with ``src < dst``."""
        entries = self._index.frame.select(
            "*", F.posexplode("neighbors").alias("place", "dst")
        )
        return canonicalize(
            entries.selectExpr("id AS src", "dst", "first + place AS edge_no")
        )

    def triangles(self) -> DataFrame:
        """Return the edge numbers ``(ab, ac, bc)`` of each triangle."""
        joined = self._index.with_list_of(self._index.tails("first + place AS ab"), "b")
        return joined.selectExpr(
            "*", "explode(array_intersect(tail, neighbors)) AS c"
        ).selectExpr(
            "ab",
            "ab + array_position(tail, c) AS ac",
            "first + array_position(neighbors, c) - 1 AS bc",
        )
