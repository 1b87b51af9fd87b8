"""Co-occurrence graphs from fact tables: edges link items on different lines of the same basket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.analytics.clustering import graph_size
from wedgework.functions.numbers import WIDE_INTEGER_TYPE, choose_two, total
from wedgework.functions.rows import pooled
from wedgework.operators.edges import canonicalize
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.skew import (
    KeySizes,
    JoinSide,
    lookup,
    tiled_self_join,
    with_group_totals,
)
from wedgework.sources.scratch import MaterializedTable, save


def basket_graph_size(lines: DataFrame) -> DataFrame:
    """Return one row ``(vertices, edges, triangles)`` for ``(basket, line, item)`` input rows.

    Rows containing nulls are dropped, and edges are deduplicated across baskets.

    A basket's edge count is quadratic in its size. Regular baskets are expanded with a tiled
    self-join. For oversized baskets, such as default keys that cover a large fraction of the table,
    triangles are counted analytically without enumerating the edges.
    """
    lines = lines.select("basket", "line", "item").dropna()
    sizes = KeySizes.count(lines, ["basket"])
    if sizes.largest**2 <= settings.task_rows(lines.sparkSession):
        return graph_size(Graph.from_arcs(save(_links(lines, sizes)).frame))

    # An item on several lines is adjacent to every other item in the basket; mark it with a null line.
    unique_line = F.when(F.min("line") == F.max("line"), F.min("line")).alias("line")
    items = save(lines.groupBy("basket", "item").agg(unique_line)).frame
    sizes = KeySizes.count(items, ["basket"])
    oversized = _find_oversized_baskets(items, sizes)
    regular_items = save(sizes.lookup(items, oversized, ["basket"], "anti")).frame
    links = save(
        _links(regular_items, KeySizes.count(regular_items, ["basket"])).distinct()
    ).frame
    return _size_with_oversized_baskets(
        links, _seats(sizes.lookup(items, oversized, ["basket"]))
    )


def _links(items: DataFrame, sizes: KeySizes) -> DataFrame:
    same_line = F.coalesce(F.col("src_line") == F.col("dst_line"), F.lit(False))
    pairs = tiled_self_join(items, "basket", sizes).filter(
        F.col("src_item") < F.col("dst_item")
    )
    return pairs.filter(~same_line).select("src_item", "dst_item").toDF("src", "dst")


def _find_oversized_baskets(items: DataFrame, sizes: KeySizes) -> DataFrame:
    """Return ``(basket, count)`` for oversized baskets cheaper to count analytically than expand.

    An item adds up to 9 ** n to the analytical cost in its n-th oversized basket, so all oversized
    baskets qualify unless many contain the same items.
    """
    oversized = sizes.frame.filter(
        F.pow("count", 2) > settings.task_rows(items.sparkSession)
    )
    basket_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("count"), "basket")
    )
    return save(
        sizes.lookup(items, oversized, ["basket"])
        .withColumn("cost", F.pow(F.lit(9), basket_rank))
        .groupBy("basket", "count")
        .agg(F.sum("cost").alias("cost"))
        .filter(F.col("cost") <= F.pow("count", 2))
        .drop("cost")
    ).frame


def _seats(oversized_basket_items: DataFrame) -> MaterializedTable:
    """Materialize ``(item, seats)``, where ``seats`` lists the item's basket memberships.

    Only baskets in which the item has edges are included. Each membership is ``(basket, line)``,
    with a null line unless another item shares it.
    """
    keyed = oversized_basket_items.withColumn("key", F.struct("basket", "line"))
    with_line_sizes = with_group_totals(keyed, "key", size=F.count("line"))
    membership = F.struct(
        "basket", F.when(F.col("size") > 1, F.col("line")).alias("line")
    )
    linked_items = with_line_sizes.filter(F.col("size") < F.col("count"))
    return save(
        linked_items.groupBy("item").agg(
            F.sort_array(F.collect_list(membership)).alias("seats")
        )
    )


def _explode_signed_cliques(memberships_col: str, output_col: str) -> Column:
    """Explode an item's basket memberships into signed cliques ``(<output_col>, <output_col>_sign)``.

    Two items are adjacent if some basket contains both on different lines. The edge indicator is
    1 - product(1 - same_basket + same_line) over all baskets. Each term of its inclusion-exclusion
    expansion identifies a set of baskets and lines, and represents the clique of items common to
    all of them. The signs of the cliques containing a pair sum to 1 if it is adjacent, otherwise 0.
    """
    return F.expr(f"""inline(aggregate(
        {memberships_col},
        array(struct('' AS name, -1 AS sign)),
        (terms, seat) -> concat(
            terms,
            transform(terms, t -> struct(
                t.name || to_json(struct(seat.basket)) AS name, -t.sign AS sign)),
            transform(filter(terms, t -> seat.line IS NOT NULL), t -> struct(
                t.name || to_json(seat) AS name, t.sign AS sign))),
        terms -> slice(terms, 2, size(terms)))) AS ({output_col}, {output_col}_sign)""")


def _size_with_oversized_baskets(
    links: DataFrame, memberships: MaterializedTable
) -> DataFrame:
    """Return the size of the graph of explicit ``links`` and edges implied by ``memberships``.

    A triangle has zero to three implied edges. Those with none are counted directly; the rest are
    counted from clique overlaps.
    """
    annotated = links
    for endpoint in ("src", "dst"):
        membership_side = JoinSide(
            memberships.frame.toDF(endpoint, f"{endpoint}_seats"), memberships.bytes
        )
        annotated = lookup(
            annotated, membership_side, [endpoint], "left", keys_like=links
        )
    is_implied = """exists(src_seats, a -> exists(dst_seats, b ->
        a.basket = b.basket AND (a.line = b.line) IS NOT TRUE))"""
    explicit_graph = Graph.from_edges(annotated.filter(f"{is_implied} IS NOT TRUE"))
    overlaps = save(
        _clique_pairs(
            memberships.frame.selectExpr("seats src_seats", "seats dst_seats")
        )
    )
    cliques = overlaps.frame.filter("src = dst").selectExpr(
        "src id", "src_sign sign", "count size"
    )

    one_implied = (
        explicit_graph.adjacency()
        .select("src", _explode_signed_cliques("dst_seats", "dst"))
        .groupBy("src", "dst", "dst_sign")
        .count()
        .select(F.col("dst_sign") * choose_two("count"))
    )
    two_implied = (
        canonicalize(
            _clique_pairs(explicit_graph.edges).withColumnRenamed("count", "links")
        )
        .join(
            overlaps.frame.select("src", "dst", "count").hint("merge"), ["src", "dst"]
        )
        .select(_decimal_product("src_sign", "dst_sign", "links", "count"))
    )
    subtotals = ForwardIndex.of(explicit_graph).count(), one_implied, two_implied
    triangles = _sum_tables(*subtotals) + _count_implied_triangles(
        memberships.frame, cliques, overlaps.frame
    )
    edges = explicit_graph.edge_count + _sum_tables(
        cliques.select(F.col("sign") * choose_two("size"))
    )
    vertices = (
        explicit_graph.vertices.select("id")
        .union(memberships.frame.select("item"))
        .distinct()
        .count()
    )
    counts = {"vertices": vertices, "edges": edges, "triangles": triangles}
    return links.sparkSession.range(1).selectExpr(
        *(f"{n}L AS {name}" for name, n in counts.items())
    )


def _clique_pairs(pairs: DataFrame) -> DataFrame:
    """Count rows per clique pair, with ``src_seats`` in one clique and ``dst_seats`` in the other."""
    return (
        pairs.groupBy("src_seats", "dst_seats")
        .count()
        .select("*", _explode_signed_cliques("src_seats", "src"))
        .select("*", _explode_signed_cliques("dst_seats", "dst"))
        .groupBy("src", "dst", "src_sign", "dst_sign")
        .agg(F.sum("count").alias("count"))
    )


def _count_implied_triangles(
    memberships: DataFrame, cliques: DataFrame, overlaps: DataFrame
) -> int:
    """Count triangles with three implied edges as the closed walks of length 3 divided by 6.

    Each walk spans one, two or three cliques. The formula also gives an item a self-loop if it has
    a membership with no shared line, so walks that use these loops are subtracted.
    """
    overlap_graph = Graph.from_edges(overlaps.filter("src < dst"))
    signed_square_sum = F.sum(_decimal_product("dst_sign", "count", "count")).alias(
        "returns"
    )
    pairs = (
        overlap_graph.adjacency()
        .groupBy(F.col("src").alias("id"))
        .agg(signed_square_sum)
    )
    triples = ForwardIndex.of(
        overlap_graph, ["src_sign", "dst_sign", "count"]
    ).triangles()
    signs = "ab.src_sign", "bc.src_sign", "bc.dst_sign"
    self_loop_items = memberships.filter("exists(seats, seat -> seat.line IS NULL)")
    loop_counts = (
        self_loop_items.select(_explode_signed_cliques("seats", "id"))
        .groupBy("id")
        .count()
    )
    closed_walks = _sum_tables(
        cliques.select(
            _decimal_product("sign", "size", "size", "size")
            + _decimal_product("2", "sign", "size")
        ),
        pairs.join(cliques.hint("merge"), "id").select(
            _decimal_product("3", "size", "returns")
        ),
        triples.select(
            _decimal_product("6", *signs, "ab.count", "ac.count", "bc.count")
        ),
        loop_counts.join(cliques.hint("merge"), "id").select(
            _decimal_product("-3", "sign", "size", "count")
        ),
    )
    return closed_walks // 6


def _decimal_product(first: str, *others: str) -> Column:
    return F.expr(" * ".join([f"CAST({first} AS {WIDE_INTEGER_TYPE})", *others]))


def _sum_tables(*tables: DataFrame) -> int:
    """Return the exact sum of all values in the given single-column DataFrames."""
    terms = (
        table.toDF("term").select(F.col("term").cast(WIDE_INTEGER_TYPE))
        for table in tables
    )
    return int(pooled(*terms).agg(total("term")).first()[0])
