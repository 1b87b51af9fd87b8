"""Four-vertex motif counts for general and bipartite graphs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.numbers import (
    WIDE_INTEGER_TYPE,
    choose_three,
    choose_two,
    total,
)
from wedgework.functions.rows import pooled, explode_rows
from wedgework.operators.edges import orient_by_degree, symmetrize
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join
from wedgework.operators.triangles import vertex_triangles_from_index
from wedgework.sources.scratch import save

# Maps each motif to the denser four-vertex motifs that contain it and the number of copies in each.
_SUBGRAPH_MULTIPLICITIES = {
    "clique": {},
    "diamond": {"clique": 6},
    "tailed_triangle": {"clique": 12, "diamond": 4},
    "cycle": {"clique": 3, "diamond": 1},
    "star": {"clique": 4, "diamond": 2, "tailed_triangle": 1},
    "path": {"clique": 12, "diamond": 6, "tailed_triangle": 2, "cycle": 4},
}


def four_vertex_motifs(graph: Graph) -> DataFrame:
    """Return ``(motif, vertex_sets)``, the induced count of each connected four-vertex motif.

    Stars, paths, tailed triangles and diamonds are too numerous to enumerate near a hub, so they
    are derived from degrees and triangle counts. Only cycles and cliques are searched for, in
    approximate degree order. Copies inside denser motifs are subtracted at the end. See Pinar,
    Seshadhri and Vishal, "ESCAPE: Efficiently Counting All 5-Vertex Subgraphs" (2017).
    """
    index = ForwardIndex.of(graph)
    fans = save(index.fans()).frame
    vertices = save(vertex_triangles_from_index(index, fans)).frame
    index = replace(index, degrees=KeySizes.of_stored(vertices.select("id", "degree")))
    degree = F.col("degree")
    triangles = F.col("triangles").cast(WIDE_INTEGER_TYPE)
    exploded_fans = fans.filter(F.size("tops") > 1).selectExpr(
        "tops", "posexplode(slice(tops, 1, size(tops) - 1)) AS (place, c)"
    )
    clique_candidates = exploded_fans.selectExpr(
        "c", "slice(tops, place + 2, size(tops)) AS tops"
    )
    candidates_with_neighbors = index.with_list_of(
        clique_candidates.groupBy("c", "tops").count(), "c"
    )
    count_terms = [
        vertices.select(
            choose_three("degree").alias("star"),
            (triangles * (degree - 2)).alias("tailed_triangle"),
            # Each triangle contributes three closed walks of length 3, which are not paths.
            (-triangles).alias("path"),
        ),
        _three_edge_walk_terms(index).toDF("path"),
        _endpoint_paths_with_support(index, fans).select(
            choose_two("paths", WIDE_INTEGER_TYPE).alias("cycle"),
            choose_two("support", WIDE_INTEGER_TYPE).alias("diamond"),
        ),
        candidates_with_neighbors.selectExpr(
            "count * size(array_intersect(tops, neighbors)) AS clique"
        ),
    ]
    partial_sums = [
        df.agg(*(F.sum(name).alias(name) for name in df.columns)) for df in count_terms
    ]
    non_induced_counts = pooled(*partial_sums).agg(
        *(
            total(name).cast(WIDE_INTEGER_TYPE).alias(name)
            for name in _SUBGRAPH_MULTIPLICITIES
        )
    )
    induced_counts = {}
    for motif, multiplicities in _SUBGRAPH_MULTIPLICITIES.items():
        induced_counts[motif] = F.col(motif) - sum(
            induced_counts[other] * count for other, count in multiplicities.items()
        )
    rows = [
        (F.lit(motif), count.cast(WIDE_INTEGER_TYPE))
        for motif, count in induced_counts.items()
    ]
    return non_induced_counts.select(explode_rows(["motif", "vertex_sets"], rows))


def butterflies(bipartite_edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, butterflies)`` per left vertex of a bipartite graph ``(left, right)``.

    A butterfly is a complete 2x2 bipartite subgraph. The two sides have separate id spaces.
    Duplicate rows and rows with a null endpoint are ignored. See Wang, Lin, Qin, Zhang and
    Zhang, "Vertex Priority Based Butterfly Counting for Large-scale Bipartite Networks" (2019).
    """
    edges = save(
        bipartite_edges.select("left", "right").dropna().distinct().toDF("src", "dst")
    ).frame
    # Map both sides into one id space: left ids are non-negative and right ids are negative.
    unique_id = F.monotonically_increasing_id()
    annotated, vertices = edges, {}
    for endpoint, surrogate_id in (("src", unique_id), ("dst", -1 - unique_id)):
        key_sizes = KeySizes.count(edges, [endpoint])
        vertices[endpoint] = save(
            key_sizes.frame.toDF("id", "degree").withColumn("no", surrogate_id)
        ).frame
        vertex_attrs = vertices[endpoint].toDF(
            endpoint, f"{endpoint}_degree", f"{endpoint}_no"
        )
        annotated = key_sizes.lookup(annotated, vertex_attrs, [endpoint])
    renumbered = annotated.selectExpr(
        "src_no AS src", "dst_no AS dst", "src_degree", "dst_degree"
    )
    degrees = KeySizes.of_stored(
        pooled(*vertices.values()).selectExpr("no AS id", "degree")
    )
    oriented = orient_by_degree(symmetrize(renumbered))
    wedge_dfs = _ranked_wedges(
        ForwardIndex.of_oriented(oriented, degrees=degrees, distinct=True)
    )

    left_pairs = pooled(
        *(
            _endpoints_with_multiple_paths(wedges.filter(F.col("low") >= 0))
            for wedges in wedge_dfs
        )
    )
    endpoint_counts = left_pairs.select(
        F.explode(F.array("low", "top")), choose_two("paths")
    )
    non_hub_wedges, *hub_wedge_dfs = (
        wedges.filter(F.col("low") < 0) for wedges in wedge_dfs
    )
    wedges_per_pair = F.count("*").over(Window.partitionBy("low", "top"))
    middle_counts = non_hub_wedges.withColumn("paths", wedges_per_pair).filter(
        F.col("paths") > 1
    )
    for wedges in hub_wedge_dfs:
        hub_pair_sizes = KeySizes.of(_endpoints_with_multiple_paths(wedges))
        wedges_with_counts = hub_pair_sizes.lookup(
            wedges, hub_pair_sizes.frame, ["low", "top"]
        )
        middle_counts = middle_counts.unionByName(wedges_with_counts)
    counts = (
        endpoint_counts.union(middle_counts.select("middle", F.col("paths") - 1))
        .toDF("no", "butterflies")
        .groupBy("no")
        .agg(F.sum("butterflies").alias("butterflies"))
    )
    return (
        vertices["src"].join(counts, "no", "left").drop("no").fillna({"butterflies": 0})
    )


def _three_edge_walk_terms(index: ForwardIndex) -> DataFrame:
    """Return partial sums of ``(degree(u) - 1) * (degree(v) - 1)`` over all edges ``(u, v)``."""
    degrees = JoinSide.of(index.degrees.table)
    adjacency_lists = balanced_join(JoinSide(index.frame), degrees, ["id"])
    extension_counts = adjacency_lists.selectExpr(
        "explode(neighbors) AS id", "degree - 1 AS onward"
    )
    walks = F.sum("onward").cast(WIDE_INTEGER_TYPE) * (F.max("degree") - 1)
    return pooled(extension_counts, degrees.frame).groupBy("id").agg(walks).drop("id")


def _endpoint_paths_with_support(index: ForwardIndex, fans: DataFrame) -> DataFrame:
    """Count ranked wedges (``paths``) per endpoint pair, with edge ``support`` for adjacent pairs.

    Each of these wedges forms a triangle with the edge. Its remaining triangles come from its fan.
    """
    edges = pooled(
        index.frame.selectExpr("id AS low", "neighbors AS tops", "0 AS fan"),
        fans.selectExpr("a AS low", "array(b) AS tops", "size(tops) AS fan"),
    )
    wedge_count = F.count_if(F.col("fan").isNull())
    aggregates = wedge_count.alias("paths"), (wedge_count + F.sum("fan")).alias(
        "support"
    )
    wedge_dfs = _ranked_wedges(index, edges)
    return pooled(*(df.groupBy("low", "top").agg(*aggregates) for df in wedge_dfs))


def _ranked_wedges(index: ForwardIndex, *extra_dfs: DataFrame) -> list[DataFrame]:
    """Return the wedges ``(low, middle, top)`` in which ``top`` is the highest-ranked vertex.

    Each 4-cycle corresponds to exactly one pair of these wedges with the same endpoints. The wedge
    count is bounded by the sum over all edges of the smaller endpoint degree.

    The first DataFrame is repartitioned by ``low`` before the explode, with the partition count
    sized for the exploded rows. Wedges that start at hubs, if any, are returned in a second
    DataFrame. They all end at hubs too, so they are best aggregated map-side.

    ``extra_dfs`` hold additional ``(low, tops, ...)`` rows to partition and explode with the wedges.
    """
    via_lower_rank = index.tails().select("b", "a", "tail")
    via_higher_rank = index.with_list_of(index.edges(), "dst").select(
        "src", "dst", "neighbors"
    )
    wedge_lists = pooled(
        via_lower_rank.union(via_higher_rank).toDF("low", "middle", "tops"), *extra_dfs
    )

    out_degrees = index.frame.select("id", F.size("neighbors").alias("length"))
    vertex_degrees = balanced_join(
        JoinSide(out_degrees), JoinSide.of(index.degrees.table), ["id"]
    )
    max_wedges = vertex_degrees.agg(total(F.col("length") * F.col("degree"))).first()[0]
    num_partitions = settings.estimate_num_partitions(
        wedge_lists.sparkSession, max_wedges
    )
    if (hubs := index.degrees.hot(["low"])) is None:
        wedge_dfs = [wedge_lists.repartition(num_partitions, "low")]
    else:
        non_hub_lists = wedge_lists.join(hubs, "low", "anti").repartition(
            num_partitions, "low"
        )
        wedge_dfs = [non_hub_lists, wedge_lists.join(hubs, "low", "semi")]
    return [df.withColumn("top", F.explode("tops")).drop("tops") for df in wedge_dfs]


def _endpoints_with_multiple_paths(wedges: DataFrame) -> DataFrame:
    """Return ``(low, top, paths)`` for endpoint pairs connected by at least two wedges."""
    return (
        wedges.groupBy("low", "top")
        .agg(F.count("*").alias("paths"))
        .filter(F.col("paths") > 1)
    )
