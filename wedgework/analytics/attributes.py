"""Triangle analytics based on vertex attributes.

Attributes are joined along with the degrees and carried through the index. This avoids joining
against the triangles, which are heavily skewed towards hub vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import explode_rows
from wedgework.operators.edges import canonicalize
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph


def triangles_by_label(
    graph: Graph, labels: DataFrame, default: str = "unknown"
) -> DataFrame:
    """Return ``(label_a, label_b, label_c, triangles)`` for each sorted label triple that occurs.

    ``labels`` is ``(id, label)`` with one row per id. Null or missing labels become ``default``.
    """
    vertices = graph.vertices.join(labels, "id", "left").fillna({"label": default})
    index = ForwardIndex.in_degree_order(graph, ["src_label", "dst_label"], vertices)
    sorted_labels = F.sort_array(
        F.array("ab.src_label", "ab.dst_label", "bc.dst_label")
    )
    label_cols = (
        sorted_labels[i].alias(f"label_{name}") for i, name in enumerate("abc")
    )
    return index.triangles().groupBy(*label_cols).agg(F.count("*").alias("triangles"))


def ego_networks(graph: Graph, egos: DataFrame) -> DataFrame:
    """Return ``(ego, src, dst, touches_ego)`` for the edges among each ego and its neighbors.

    ``egos`` is ``(id)`` and may contain duplicates. Output edges have ``src < dst``. An ego network
    consists of the ego's incident edges and the opposite edge of each of its triangles, so neighbor
    pairs never need to be enumerated.
    """
    ego_flags = egos.select("id", F.lit(True).alias("is_ego")).distinct()
    vertices = graph.vertices.join(ego_flags, "id", "left")
    index = ForwardIndex.in_degree_order(graph, ["src_is_ego", "dst_is_ego"], vertices)
    columns = ["is_ego", "ego", "src", "dst"]
    incident_edges = index.edges().select(
        explode_rows(
            columns,
            [("src_is_ego", "src", "src", "dst"), ("dst_is_ego", "dst", "src", "dst")],
        )
    )
    opposite_edge_cols = [
        ("ab.src_is_ego", "a", "b", "c"),
        ("ab.dst_is_ego", "b", "a", "c"),
        ("bc.dst_is_ego", "c", "a", "b"),
    ]
    opposite_edges = index.triangles().select(explode_rows(columns, opposite_edge_cols))
    touches_ego = (F.col("ego") == F.col("src")) | (F.col("ego") == F.col("dst"))
    edges = canonicalize(incident_edges.union(opposite_edges).filter("is_ego"))
    return edges.select("ego", "src", "dst", touches_ego.alias("touches_ego"))
