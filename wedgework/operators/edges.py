"""Lazy transformations for cleaning and normalizing edge lists.

An edge list has the columns ``src`` and ``dst``. Other columns are preserved, and paired columns
such as ``src_degree`` and ``dst_degree`` are swapped whenever the endpoints are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import explode_rows

_OTHER_END = {"src": "dst", "dst": "src"}


def mirror_columns(columns: Sequence[str]) -> list[str]:
    """Return, for each column, the column that replaces it when the edge is reversed."""

    def mirror_name(name: str) -> str:
        prefix, separator, suffix = name.partition("_")
        mirrored = _OTHER_END.get(prefix, prefix) + separator + suffix
        return mirrored if mirrored in columns else name

    return [mirror_name(name) for name in columns]


def drop_null_ends(edges: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint, which ``least``/``greatest`` would turn into self-loops."""
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def drop_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and rows with a null endpoint."""
    return edges.filter("src != dst")


def symmetrize(edges: DataFrame) -> DataFrame:
    """Emit every row in both directions. Duplicates are kept and self-loops are emitted twice."""
    columns = edges.columns
    return drop_null_ends(edges).select(
        explode_rows(columns, [columns, mirror_columns(columns)])
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Expand distinct undirected edges into adjacency rows: two per edge and one per self-loop."""
    columns = edges.columns
    rows = [[*columns, F.lit(True)], [*mirror_columns(columns), F.expr("src != dst")]]
    return (
        edges.select(explode_rows([*columns, "_wanted"], rows))
        .filter("_wanted")
        .drop("_wanted")
    )


def canonicalize(edges: DataFrame) -> DataFrame:
    """Orient every row so that ``src <= dst``. Duplicates and self-loops are kept."""
    canonical_cols = {
        name: F.expr(f"if(src <= dst, `{name}`, `{mirrored}`)")
        for name, mirrored in zip(edges.columns, mirror_columns(edges.columns))
        if name != mirrored
    }
    return drop_null_ends(edges).withColumns(canonical_cols)


def dedup_edges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct directed pairs within each group of the ``scope`` columns."""
    return edges.select(*scope, "src", "dst").distinct()


def simple_edges(arcs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct undirected edges with ``src < dst``, excluding nulls and self-loops."""
    return dedup_edges(canonicalize(drop_loops(arcs)), scope)


def merge_directions(arcs: DataFrame) -> DataFrame:
    """Aggregate arcs into one row per unordered pair, with ``src <= dst`` and direction flags.

    ``src_follows`` is true if there is an arc from ``src`` to ``dst``, and ``dst_follows`` if there
    is a reverse arc (always false for a self-loop). ``arc_rows`` counts the input rows.
    """
    flagged = arcs.select(
        "src",
        "dst",
        F.lit(True).alias("src_follows"),
        F.lit(False).alias("dst_follows"),
    )
    return (
        canonicalize(flagged)
        .groupBy("src", "dst")
        .agg(
            F.bool_or("src_follows").alias("src_follows"),
            F.bool_or("dst_follows").alias("dst_follows"),
            F.count("*").alias("arc_rows"),
        )
    )


def canonical_edges(arcs: DataFrame) -> DataFrame:
    """Return ``(src, dst, arc_rows, mutual)`` for each unordered pair, including self-loops."""
    mutual = F.col("src_follows") & F.col("dst_follows")
    return merge_directions(arcs).select(
        "src", "dst", "arc_rows", mutual.alias("mutual")
    )


def orient_by_degree(annotated_edges: DataFrame) -> DataFrame:
    """Keep the rows directed from the lower to the higher endpoint in ``(degree, id)`` order.

    Rows are filtered, never reversed, so the input must contain each edge in both directions.
    Self-loops are dropped. With exact degrees, the out-degree is at most ``sqrt(2 * edges)``.
    """
    return annotated_edges.filter(
        "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
    )
