"""Power-law fits for the degree distribution and for triangle count versus degree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.numbers import integer_divide
from wedgework.operators.graph import Graph
from wedgework.operators.skew import JoinSide, balanced_join
from wedgework.operators.triangles import vertex_triangles
from wedgework.sources.scratch import save

_DEGREES_PER_TILE = 256


def triangle_outliers(graph: Graph) -> DataFrame:
    """Compute an outlier score for each vertex in at least one triangle.

    Returns ``(id, degree, triangles, expected_triangles, outlier_score)``. The expected count comes
    from a least-squares fit of log triangles against log degree. The score is the factor by which a
    vertex deviates from it: near-cliques lie far above the line and near-stars far below. See
    Akoglu, McGlohon and Faloutsos, "OddBall" (2010).
    """
    x, y = F.log("degree"), F.log("triangles")
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    vertices = save(
        vertex_triangles(graph).filter(F.col("triangles") > 0),
        mean_x=F.avg(x),
        mean_y=F.avg(y),
        slope=F.when(F.min("degree") < F.max("degree"), slope),
    )
    fit = {name: value or 0.0 for name, value in vertices.metrics.items()}
    expected = F.exp(fit["mean_y"] + fit["slope"] * (x - fit["mean_x"]))
    ratio = F.greatest("triangles", expected) / F.least("triangles", expected)
    return vertices.frame.withColumns(
        {"expected_triangles": expected, "outlier_score": ratio}
    )


def degree_power_law_fit(graph: Graph, min_tail: int = 50) -> DataFrame:
    """Fit a power law at each cutoff degree with at least ``min_tail`` vertices in its tail.

    Returns ``(cutoff, tail_vertices, alpha, ks_distance)``. ``alpha`` is the maximum-likelihood
    exponent for degrees at or above the cutoff, and ``ks_distance`` is the Kolmogorov-Smirnov
    distance between their empirical and fitted distributions. See Clauset, Shalizi and Newman,
    "Power-law Distributions in Empirical Data" (2009).
    """
    # Distinct degrees sum to at most 2 * edges, so this window has under 2 * sqrt(edges) rows.
    window = Window.orderBy(F.desc("degree"))
    tails = save(
        graph.vertices.groupBy("degree")
        .count()
        .select(
            "degree",
            F.sum("count").over(window).alias("at_least"),
            F.sum(F.col("count") * F.log("degree")).over(window).alias("log_sum"),
            integer_divide(F.row_number().over(window), _DEGREES_PER_TILE).alias(
                "tile"
            ),
        )
    )
    tail_size = F.col("at_least")
    alpha = 1 + tail_size / (
        F.col("log_sum") - tail_size * F.log(F.col("degree") - 0.5)
    )
    # Compare each fit with every degree in its tail, using tiles of degrees as the join key.
    num_partitions = settings.estimate_num_partitions(graph.spark, tails.rows**2)
    cutoffs = tails.frame.filter(tail_size >= min_tail).repartition(
        num_partitions, "degree"
    )
    fits = cutoffs.select(
        F.col("degree").alias("cutoff"),
        tail_size.alias("tail_vertices"),
        alpha.alias("alpha"),
        F.explode(F.sequence(F.lit(0), "tile")).alias("tile"),
    )
    fitted_ccdf = F.pow(
        (F.col("degree") - 0.5) / (F.col("cutoff") - 0.5), 1 - F.col("alpha")
    )
    return (
        balanced_join(JoinSide(fits), JoinSide.of(tails), ["tile"])
        .filter(F.col("degree") >= F.col("cutoff"))
        .groupBy("cutoff", "tail_vertices", "alpha")
        .agg(
            F.max(F.abs(tail_size / F.col("tail_vertices") - fitted_ccdf)).alias(
                "ks_distance"
            )
        )
    )
