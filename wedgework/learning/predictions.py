"""Predict spam accounts, accepted suggestions and unfollows from graph structure alone.

Each task has one function that extracts features from a ``directed_graph`` and one that trains
on them. To score new data with a saved model, pass its features to ``classifier.score``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.analytics.directed import DIRECTIONS
from wedgework.functions.numbers import choose_two, safe_divide
from wedgework.learning.classifier import is_held_out, train_and_score
from wedgework.operators.edges import (
    dedup_edges,
    drop_null_ends,
    simple_edges,
    symmetrize,
)
from wedgework.operators.graph import Graph
from wedgework.operators.neighbors import common_neighbors
from wedgework.operators.skew import JoinSide, lookup
from wedgework.operators.triangles import edge_triangles
from wedgework.sources.scratch import save


def vertex_features(graph: Graph) -> DataFrame:
    """Return ``(id, ...)`` with follow-count, reciprocity and triangle features per vertex."""
    degree = F.count("*")
    triangles = F.sum("support") / 2
    follows = F.count_if("src_follows")
    followers = F.count_if("dst_follows")
    mutual_follows = F.count_if(F.col("src_follows") & F.col("dst_follows"))
    return (
        _bidirectional_edge_features(graph)
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.log1p(follows).alias("log_follows"),
            F.log1p(followers).alias("log_followers"),
            F.log1p(triangles).alias("log_triangles"),
            (follows / degree).alias("following_share"),
            safe_divide(mutual_follows, follows).alias("returned_share"),
            safe_divide(triangles, choose_two(degree, "double")).alias("clustering"),
            (F.count_if(F.col("support") > 0) / degree).alias("backed_share"),
        )
    )


def pair_features(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return ``(pair_id, ...)`` with link-prediction features for ``(pair_id, src, dst)`` rows.

    Pairs may be duplicates, self-loops or existing edges, or have endpoints outside the graph.
    """
    candidates = save(pairs.select("pair_id", "src", "dst"))
    undirected_pairs = JoinSide.at_most(simple_edges(candidates.frame), candidates.rows)
    neighbor_stats = (
        graph.attach(common_neighbors(graph, undirected_pairs), graph.vertices, "via")
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("shared"),
            F.sum(1 / F.log("via_degree")).alias("adamic_adar"),
        )
    )
    enriched = candidates.frame
    for lookup_table, join_keys in (
        (
            JoinSide.at_most(symmetrize(neighbor_stats), 2 * candidates.rows),
            ["src", "dst"],
        ),
        (JoinSide.at_most(graph.adjacency(), 2 * graph.edge_count), ["src", "dst"]),
        (
            JoinSide.at_most(
                graph.vertices.toDF("src", "src_degree"), graph.vertex_count
            ),
            ["src"],
        ),
        (
            JoinSide.at_most(
                graph.vertices.toDF("dst", "dst_degree"), graph.vertex_count
            ),
            ["dst"],
        ),
    ):
        enriched = lookup(
            enriched, lookup_table, join_keys, "left", keys_like=candidates.frame
        )
    union_size = F.col("src_degree") + F.col("dst_degree") - F.col("shared")
    return (
        enriched.fillna(0)
        .fillna(False)
        .select(
            "pair_id",
            F.log1p("shared").alias("log_shared"),
            F.log1p("adamic_adar").alias("log_adamic_adar"),
            safe_divide("shared", union_size).alias("jaccard"),
            F.log1p("src_degree").alias("log_src_degree"),
            F.log1p("dst_degree").alias("log_dst_degree"),
            F.col("src_follows").cast("double").alias("follows_already"),
            F.col("dst_follows").cast("double").alias("is_followed_back"),
        )
    )


def arc_features(graph: Graph) -> DataFrame:
    """Return ``(src, dst, ...)`` with embeddedness features for each directed arc."""
    union_size = F.col("src_degree") + F.col("dst_degree") - 2 - F.col("support")
    return (
        _bidirectional_edge_features(graph)
        .filter("src_follows")
        .select(
            "src",
            "dst",
            F.log1p("support").alias("log_support"),
            (F.col("support") == 0).cast("double").alias("is_bridge"),
            safe_divide("support", union_size).alias("overlap"),
            F.log("src_degree").alias("log_src_degree"),
            F.log("dst_degree").alias("log_dst_degree"),
            F.col("dst_follows").cast("double").alias("is_followed_back"),
        )
    )


def spam_account_scores(
    graph: Graph, spam_labels: DataFrame, output_path: str
) -> DataFrame:
    """Train on ``(account_id, is_spam)`` and return ``(id, held_out, spam_score)`` per vertex.

    An account with conflicting labels is treated as spam.
    """
    features = vertex_features(graph)
    labels = (
        spam_labels.groupBy("account_id").agg(F.bool_or("is_spam")).toDF("id", "label")
    )
    examples = features.join(labels, "id", "left").select("*", is_held_out("id"))
    scored = train_and_score(examples, features.drop("id").columns, output_path)
    return scored.select("id", "held_out", F.col("score").alias("spam_score"))


def link_prediction(
    graph: Graph, suggestions: DataFrame, output_path: str
) -> DataFrame:
    """Return ``(pair_id, held_out, accept_score)`` for each suggestion with non-null endpoints.

    ``suggestions`` is ``(pair_id, src, dst, accepted)``, with null for an unknown outcome.
    """
    suggestions = drop_null_ends(suggestions)
    features = pair_features(graph, suggestions)
    labels = suggestions.select(
        "pair_id", F.col("accepted").alias("label"), is_held_out("pair_id")
    )
    examples = features.join(labels, "pair_id")
    scored = train_and_score(examples, features.drop("pair_id").columns, output_path)
    return scored.select("pair_id", "held_out", F.col("score").alias("accept_score"))


def unfollow_prediction(graph: Graph, events: DataFrame, output_path: str) -> DataFrame:
    """Return ``(src, dst, held_out, dropped, drop_score)`` for every arc.

    An arc is labelled as dropped if any of the ``events`` removes it. The train/test split is
    grouped by follower, so the metrics reflect performance on unseen followers.
    """
    features = arc_features(graph)
    removed = dedup_edges(events.filter(F.col("op") == "remove")).withColumn(
        "label", F.lit(True)
    )
    examples = features.join(removed, ["src", "dst"], "left").fillna({"label": False})
    scored = train_and_score(
        examples.select("*", is_held_out("src")),
        features.drop("src", "dst").columns,
        output_path,
    )
    return scored.selectExpr(
        "src", "dst", "held_out", "label AS dropped", "score AS drop_score"
    )


def _bidirectional_edge_features(graph: Graph) -> DataFrame:
    """Return each edge in both directions, with support, direction flags and endpoint degrees."""
    return symmetrize(edge_triangles(graph, DIRECTIONS, with_degrees=True))
