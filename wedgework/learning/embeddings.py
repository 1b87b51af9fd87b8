"""Low-dimensional embeddings that place vertices with shared triangles close together."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.hashing import hash_ids
from wedgework.functions.tasks import runs_in_tasks
from wedgework.operators.blocks import BlockRows, UpdateRule, KeyedSums
from wedgework.operators.edges import symmetrize
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import edge_triangles
from wedgework.operators.weighted_arcs import WeightedArcs
from wedgework.sources.scratch import eager_shuffle_cleanup, save

# Weight of a vertex's own vector relative to the total weight of its neighbours.
_INERTIA = 0.4

# Scale factor for quantizing coordinates to int16 between iterations.
_QUANTIZATION_SCALE = 32767


def triangle_embeddings(
    graph: Graph, *, dimensions: int = 32, steps: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``(id, embedding)`` with a unit vector for each vertex in at least one triangle.

    Vectors are initialized randomly. Each step moves a vertex towards the mean of its neighbours,
    weighted by shared triangle count. This power iteration amplifies the leading eigenvectors of
    the weighted graph without materializing a matrix. See Chen, Sultan, Tian, Chen and Skiena,
    "Fast and Accurate Network Embeddings via Very Sparse Random Projection" (2019).

    Coordinates are quantized to int16 for transfer, so precision is about four decimal places.
    """
    if steps < 1:
        raise ValueError("there must be at least one step")
    with eager_shuffle_cleanup(graph.spark):
        supported_edges = save(edge_triangles(graph).filter(F.col("support") > 0))
    arcs = symmetrize(supported_edges.frame.withColumnRenamed("support", "weight"))
    rule = UpdateRule(
        partial(_weighted_sums, dimensions, int(seed)), _normalize_and_quantize
    )
    vectors = WeightedArcs(graph, arcs, 2 * supported_edges.rows).iterate(
        rule, steps, "array<short>", value_bytes=2 * dimensions
    )
    # Use one expression per dimension to stay in codegen; an array lambda would be interpreted.
    coords = [f"double(value[{i}])" for i in range(dimensions)]
    sum_of_squares = " + ".join(f"{coord} * {coord}" for coord in coords)
    normalized = ", ".join(f"{coord} / length" for coord in coords)
    with_norm = vectors.selectExpr("*", f"sqrt({sum_of_squares}) AS length")
    return with_norm.selectExpr("id", f"array({normalized}) AS embedding")


@runs_in_tasks
def _weighted_sums(
    dimensions: int, seed: int, rows: BlockRows, vectors: np.ndarray | None
) -> KeyedSums:
    """Compute weighted vector sums. Initial vectors are hashed from ids to avoid sending them."""
    salt = seed.to_bytes(4 if -(2**31) <= seed < 2**31 else 8, "little", signed=True)
    self_weights = _INERTIA * rows.sums(rows.weights)
    sums = np.empty((len(rows.owners), dimensions))
    for axis in range(dimensions):
        if vectors is None:
            coords = hash_ids(rows.ids, salt, b"axis_%d" % axis) / 2.0**63
        else:
            coords = vectors[:, axis] / _QUANTIZATION_SCALE
        neighbor_sums = rows.sums(rows.weights * coords[rows.partners[0]])
        sums[:, axis] = neighbor_sums + self_weights * coords[rows.owners]
    return KeyedSums.of_sums(sums)


def _normalize_and_quantize(sums: KeyedSums) -> np.ndarray:
    norms = np.linalg.norm(sums.amount, axis=1, keepdims=True)
    return np.rint(sums.amount * (_QUANTIZATION_SCALE / norms)).astype(np.int16)
