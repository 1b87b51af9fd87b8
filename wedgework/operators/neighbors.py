"""Neighbour lists and common-neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import integer_divide, total
from wedgework.operators.edges import mirror_columns, orient_by_degree, symmetrize
from wedgework.operators.graph import Graph, explode_endpoints
from wedgework.operators.ranking import with_position
from wedgework.operators.skew import (
    KeySizes,
    JoinSide,
    balanced_join,
    lookup,
    matching,
    bloom_prefilter,
)
from wedgework.sources.scratch import MaterializedTable, save

# Above this many edges per search step (candidate wedge), Bloom filtering the edges pays off.
_EDGES_PER_STEP = 3
# Above this many wedges per edge, canonicalizing them costs more than joining both edge directions.
_STEPS_PER_EDGE = 4


def neighbor_sets(graph: Graph, page_size: int = 1000) -> DataFrame:
    """Return ``(id, page_no, neighbors)``: each vertex's neighbours, paginated in ascending order.

    Pagination bounds the row size, even for hubs. Only a vertex's last page can be partial.
    """
    ranked = with_position(graph.adjacency(), ["src"], ["dst"], hot=graph.hubs("src"))
    page = integer_divide("position", page_size).alias("page_no")
    pages = ranked.groupBy("src", page).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors")
    )
    return pages.withColumnRenamed("src", "id")


def common_neighbors(
    graph: Graph, pairs: JoinSide, degrees: JoinSide | None = None
) -> DataFrame:
    """Return one row per vertex pair and common neighbour ``via``.

    ``pairs`` holds distinct rows ``(*scope, src, dst, ...)`` with ``src < dst``, which need not be
    edges. If the graph has edge attributes, those of the two edges to ``via`` are added as the
    structs ``src_link`` and ``dst_link``. Endpoints may be returned in either order. Pass the
    endpoints' ``degrees``, if already available, to skip the lookup.

    Each pair expands the neighbours of its lower-degree endpoint and checks them against the other
    endpoint, so a pair with one hub costs no more than any other. A small set of pairs does not
    shuffle the graph and, for a stored graph, reads only the buckets containing its endpoints.
    """
    scope = list(graph.scope)
    src_key = [*scope, "src"]
    closing_edge_key = [*scope, "dst", "via"]
    oriented = _orient_by_degree(
        pairs, degrees or _endpoint_degrees(graph, pairs), scope
    )

    def get_incident_edges(endpoint: str, keys: JoinSide | None = None) -> DataFrame:
        endpoint_keys = JoinSide(
            oriented.frame.select(*scope, F.col(endpoint).alias("src")), oriented.bytes
        )
        attr_cols = [
            name for name in graph.edges.columns if name not in (*scope, "src", "dst")
        ]
        link_cols = (
            [F.struct(*attr_cols).alias(f"{endpoint}_link")] if attr_cols else []
        )
        return graph.adjacency_around(keys or endpoint_keys).select(
            *scope, F.col("src").alias(endpoint), F.col("dst").alias("via"), *link_cols
        )

    pairs_side = JoinSide.of(oriented, hot="count")
    hot_keys = [] if pairs_side.fits() else [graph.hubs("src")]
    expanded = balanced_join(
        JoinSide(get_incident_edges("src"), hot=hot_keys), pairs_side, src_key
    )
    wedges = JoinSide.at_most(expanded.drop("src_degree"), oriented.metrics["steps"])
    if wedges.fits():
        wedges = JoinSide.of(save(wedges.frame))
        probe_keys = JoinSide(
            wedges.frame.select(*closing_edge_key).toDF(*src_key, "dst"), wedges.bytes
        )
        return balanced_join(
            wedges, JoinSide(get_incident_edges("dst", probe_keys)), closing_edge_key
        )
    return _filter_closed_wedges(graph, wedges.frame, oriented)


def _filter_closed_wedges(
    graph: Graph, wedges: DataFrame, pairs: MaterializedTable
) -> DataFrame:
    """Keep the wedges closed by an edge between ``dst`` and ``via``.

    Join keys are canonicalized to match the stored edges, unless wedges far outnumber edges.
    """
    scope = list(graph.scope)
    endpoints = ["_low", "_high"]
    edge_key = [*scope, *endpoints]
    dst_key = [*scope, "dst"]
    wedge_count = pairs.metrics["steps"]
    edge_count = graph.degrees.total // 2
    edges = graph.edges
    probe_exprs = (
        "least(dst, via) AS _low",
        "greatest(dst, via) AS _high",
        "dst <= via AS _rises",
    )
    if wedge_count > _STEPS_PER_EDGE * edge_count:
        edges, probe_exprs = graph.adjacency(), (
            "dst AS _low",
            "via AS _high",
            "true AS _rises",
        )
    attr_cols = [name for name in edges.columns if name not in (*scope, "src", "dst")]
    link_cols = [F.struct(*attr_cols).alias("dst_link")] if attr_cols else []
    edges = edges.select(
        *scope, F.expr("src AS _low"), F.expr("dst AS _high"), *link_cols
    )
    edges = JoinSide.at_most(edges, graph.degrees.total)
    wedges = wedges.selectExpr("*", *probe_exprs).drop("dst", "via")
    if not edges.fits() and wedge_count * _EDGES_PER_STEP < edge_count:
        materialized = save(wedges)
        wedges = materialized.frame
        edges = JoinSide(
            bloom_prefilter(
                edges.frame, JoinSide(wedges.select(*edge_key), materialized.bytes)
            )
        )

    # An edge can be a hot key only if it connects a hub to the dst of many pairs.
    hubs, hot_keys = graph.hubs("dst"), []
    if (
        hubs is not None
        and (hot_dsts := KeySizes.count(pairs.frame, dst_key).hot(dst_key)) is not None
    ):
        hot_vertices = save(
            hubs.union(hot_dsts).groupBy(*dst_key).agg(F.max("shards").alias("shards"))
        ).frame
        hot_keys = [
            F.broadcast(hot_vertices.withColumnRenamed("dst", endpoint))
            for endpoint in endpoints
        ]
    closed = balanced_join(JoinSide(wedges, hot=hot_keys), edges, edge_key).selectExpr(
        "*", "if(_rises, _low, _high) AS dst", "if(_rises, _high, _low) AS via"
    )
    if attr_cols:
        link = F.col("dst_link")
        reversed_link = F.struct(
            *(
                link[mirrored].alias(n)
                for n, mirrored in zip(attr_cols, mirror_columns(attr_cols))
            )
        )
        closed = closed.withColumn(
            "dst_link", F.when(F.col("_rises"), link).otherwise(reversed_link)
        )
    return closed.drop(*endpoints, "_rises")


def _endpoint_degrees(graph: Graph, pairs: JoinSide) -> JoinSide:
    degrees = JoinSide.of(graph.degrees.table)
    if degrees.fits() or not pairs.fits():
        return degrees
    endpoint_keys = JoinSide(
        pairs.frame.select(*graph.scope, explode_endpoints()), 2 * pairs.bytes
    )
    return JoinSide.of(save(matching(degrees.frame, endpoint_keys)))


def _orient_by_degree(
    pairs: JoinSide, degrees: JoinSide, scope: list[str]
) -> MaterializedTable:
    """Orient each pair so that ``src`` is its lower-degree endpoint, and add ``src_degree``.

    The ``steps`` metric is the sum of ``src_degree``.
    """
    annotated = pairs.frame
    for endpoint in ("src", "dst"):
        endpoint_degrees = JoinSide(
            degrees.frame.toDF(*scope, endpoint, f"{endpoint}_degree"), degrees.bytes
        )
        annotated = lookup(
            annotated, endpoint_degrees, [*scope, endpoint], keys_like=pairs.frame
        )
    oriented = orient_by_degree(symmetrize(annotated)).drop("dst_degree")
    return save(oriented, steps=total("src_degree"))
