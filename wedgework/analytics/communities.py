"""Community detection: connected components, triangle communities, ego circles and SCAN."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import integer_divide, total
from wedgework.functions.rows import pooled, explode_rows
from wedgework.operators.components import component_labels
from wedgework.operators.edges import adjacency
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph, explode_endpoints
from wedgework.operators.skew import with_group_totals
from wedgework.operators.triangles import edge_triangles, vertex_triangles
from wedgework.sources.scratch import save


def connected_components(graph: Graph) -> DataFrame:
    """Label each vertex with the smallest id in its connected component.

    Returns ``(id, component, component_vertices, component_triangles)``.
    """
    labels = component_labels(graph.edges.select("src", "dst"))
    return with_group_totals(
        labels.join(vertex_triangles(graph).drop("degree"), "id"),
        "label",
        component=F.min("id"),
        component_vertices=F.count("*"),
        component_triangles=integer_divide(F.sum("triangles"), 3),
    ).drop("label", "triangles")


def triangle_communities(graph: Graph) -> DataFrame:
    """Return ``(src, dst, community_src, community_dst, community_edges)`` per edge in a triangle.

    A community is a set of triangles connected by shared edges, identified by its smallest edge.
    Communities partition the edges but may share vertices. This is clique percolation with k = 3
    (Palla, Derenyi, Farkas and Vicsek, 2005). Each triangle links its own three edges, which avoids
    pairing the potentially very many triangles that share an edge.
    """
    graph = graph.numbered()
    edge_pairs = [("ab.edge_no", "ac.edge_no"), ("ab.edge_no", "bc.edge_no")]
    triangles = ForwardIndex.of(graph, ["edge_no"]).triangles()
    links = triangles.select("a", explode_rows(["src", "dst"], edge_pairs))
    labels = component_labels(links).withColumnRenamed("id", "edge_no")
    labeled_edges = with_group_totals(
        graph.edges.join(labels, "edge_no").select("src", "dst", "label"),
        "label",
        name=F.min(F.struct("src", "dst")),
        community_edges=F.count("*"),
    )
    return labeled_edges.selectExpr(
        "src",
        "dst",
        "name.src AS community_src",
        "name.dst AS community_dst",
        "community_edges",
    )


def ego_circles(graph: Graph) -> DataFrame:
    """Return ``(id, degree, circles, largest_circle)`` for each vertex.

    A circle is a connected component among a vertex's neighbors. All neighborhoods are processed as
    one graph, so a hub's neighborhood is distributed across tasks like any other. The nodes of that
    graph are half-edges, and each triangle links the two half-edges at each of its vertices.
    """
    graph = graph.numbered()

    def get_half_edge_id(ego: str, neighbor: str) -> Column:
        edge_no = F.col("".join(sorted(ego + neighbor)))["edge_no"]
        return edge_no * 2 + (F.col(ego) > F.col(neighbor)).cast("long")

    pairs = [
        (ego, get_half_edge_id(ego, x), get_half_edge_id(ego, y))
        for ego, x, y in ("abc", "bca", "cab")
    ]
    triangles = ForwardIndex.of(graph, ["edge_no"]).triangles()
    links = triangles.select(explode_rows(["ego", "src", "dst"], pairs))
    circle_sizes = (
        component_labels(links).groupBy("label").agg(F.count("*").alias("size"))
    )
    half_edges = graph.edges.select(
        explode_rows(
            ["label", "id"],
            [(F.col("edge_no") * 2, "src"), (F.col("edge_no") * 2 + 1, "dst")],
        )
    )
    return (
        half_edges.join(circle_sizes, "label", "left")
        .groupBy("id")
        .agg(
            F.count("*").alias("degree"),
            (F.count("*") - total(F.col("size") - 1)).alias("circles"),
            F.coalesce(F.max("size"), F.lit(1)).alias("largest_circle"),
        )
    )


def structural_clusters(
    graph: Graph, *, min_similarity: float = 0.5, min_similar: int = 3
) -> DataFrame:
    """Cluster vertices by neighborhood similarity and return ``(id, kind, cluster_id)``.

    Adjacent vertices are similar if the cosine similarity of their closed neighborhoods is at least
    ``min_similarity``. A ``core`` has at least ``min_similar`` similar neighbors. Each connected
    component of similar cores forms a cluster, identified by its smallest core id. A ``border`` is
    similar to a core and joins the matching cluster with the smallest id. An unclustered vertex is
    a ``bridge`` if it has neighbors in several clusters, and an ``outlier`` otherwise. See Xu,
    Yuruk, Feng and Schweiger, "SCAN" (2007).
    """
    size_product = (F.col("src_degree") + 1.0) * (F.col("dst_degree") + 1.0)
    is_similar = (F.col("support") + 2) ** 2 >= min_similarity**2 * size_product
    supports = edge_triangles(graph, with_degrees=True)
    similar_edges = save(supports.filter(is_similar).select("src", "dst")).frame
    counts = similar_edges.select(explode_endpoints()).groupBy("id").count()
    cores = save(counts.filter(F.col("count") >= min_similar).select("id")).frame

    core_edges = graph.attach(similar_edges, cores, "src", "dst", how="semi")
    labels = component_labels(core_edges.union(cores.select("id", "id")))
    labeled_cores = with_group_totals(labels, "label", cluster_id=F.min("id")).drop(
        "label"
    )
    candidates = graph.attach(adjacency(similar_edges), labeled_cores, "dst").select(
        "src", "dst_cluster_id"
    )
    members = save(
        labeled_cores.withColumn("is_core", F.lit(True))
        .union(candidates.withColumn("is_core", F.lit(False)))
        .groupBy("id")
        .agg(
            F.min("cluster_id").alias("cluster_id"),
            F.bool_or("is_core").alias("is_core"),
        )
    ).frame

    neighbor_clusters = graph.attach(
        graph.adjacency(), members.drop("is_core"), "dst", how="left"
    )
    kind = (
        F.when(F.bool_or("is_core"), "core")
        .when(F.count("cluster_id") > 0, "border")
        .when(F.min("dst_cluster_id") < F.max("dst_cluster_id"), "bridge")
        .otherwise("outlier")
    )
    return (
        pooled(
            neighbor_clusters.select(F.col("src").alias("id"), "dst_cluster_id"),
            members,
        )
        .groupBy("id")
        .agg(kind.alias("kind"), F.min("cluster_id").alias("cluster_id"))
    )
