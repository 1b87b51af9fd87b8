"""Cluster vertices into structural roles by degree, triangle count and clustering coefficient."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import choose_two, safe_divide
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import vertex_triangles
from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import save


def _feature_columns() -> dict[str, Column]:
    return {
        "log_degree": F.log("degree"),
        "log_triangles": F.log1p("triangles"),
        "clustering": safe_divide("triangles", choose_two("degree", "double")),
    }


def vertex_roles(
    graph: Graph, output_path: str, *, roles: int = 6, seed: int = 0
) -> DataFrame:
    """Return ``(id, degree, triangles, role_id)`` from k-means on the three standardized features.

    Writes each role's size and centroid, in unscaled feature units, to a new Parquet table at
    ``output_path``.
    """
    features = _feature_columns()
    vertices = save(
        vertex_triangles(graph),
        **{f"mean_{name}": F.avg(col) for name, col in features.items()},
        **{f"spread_{name}": F.stddev_pop(col) for name, col in features.items()},
    )
    stats = {name: F.lit(value or 0.0) for name, value in vertices.metrics.items()}
    scaled = [
        safe_divide(col - stats[f"mean_{name}"], stats[f"spread_{name}"])
        for name, col in features.items()
    ]
    points = vertices.frame.withColumn("features", array_to_vector(F.array(*scaled)))
    if vertices.rows:
        model = KMeans(k=roles, seed=seed, tol=0.01, predictionCol="role_id").fit(
            points
        )
        assignments = model.transform(points).drop("features")
    else:
        assignments = vertices.frame.withColumn("role_id", F.lit(0))

    centroid_cols = (F.avg(col).alias(name) for name, col in features.items())
    summary = assignments.groupBy("role_id").agg(
        F.count("*").alias("vertices"), *centroid_cols
    )
    with HadoopPath(graph.spark, output_path).published() as staging_path:
        summary.write.parquet(str(staging_path))
    return assignments
