"""Iterative message-passing algorithms in which each vertex aggregates its neighbours' values."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wedgework import settings
from wedgework.operators.blocks import WEIGHTS, Blocks, UpdateRule, in_blocks
from wedgework.operators.graph import Graph
from wedgework.operators.ranking import with_sliced_position
from wedgework.operators.skew import KeySizes, JoinSide, lookup
from wedgework.sources.scratch import eager_shuffle_cleanup, save

# Truncate the lineage at this interval, because larger query plans are too slow to optimise.
_STEPS_PER_PLAN = 4


class WeightedArcs:
    """Up to ``count`` ``(src, dst, weight)`` rows representing graph edges in both directions.

    During iteration, vertices are identified by 64-bit indices that preserve id order. Rows may
    include a ``second_weight`` so that two algorithms can share one block layout.
    """

    def __init__(self, graph: Graph, arcs: DataFrame, count: int):
        weights = [name for name in WEIGHTS if name in arcs.columns]
        self.frame = arcs.select("src", "dst", *weights)
        self._count = count
        self._blocks = None
        self._id_type = arcs.schema["src"].dataType
        self._numbers = None
        if isinstance(self._id_type, IntegralType):
            self._rows = arcs.selectExpr(
                "bigint(src) AS id", "bigint(dst) AS dst", *weights
            )
            self._sizes = graph.rough_degrees
        else:
            ids = graph.vertices.select("id")
            self._numbers = save(with_sliced_position(ids, graph.vertex_count, ["id"]))
            indexed_df = graph.attach(self.frame, self._numbers.frame, "src", "dst")
            self._rows = indexed_df.selectExpr(
                "src_position AS id", "dst_position AS dst", *weights
            )
            self._sizes = KeySizes.count(self._rows, ["id"])

    @contextmanager
    def laid_out(self, value_bytes: int = 8) -> Iterator[Blocks]:
        """Partition the arcs into blocks that all iterations within this context reuse."""
        if self._blocks is not None:
            yield self._blocks
            return
        # Each arc uses as much task memory as two rows, or more if it carries a wide value.
        effective_rows = self._count * (2 + value_bytes // 32)
        num_partitions = settings.estimate_num_partitions(
            self.frame.sparkSession, effective_rows
        )
        try:
            with in_blocks(
                self._rows, num_partitions, self._sizes.hot(["id"])
            ) as self._blocks:
                yield self._blocks
        finally:
            self._blocks = None

    def iterate(
        self,
        rule: UpdateRule,
        iterations: int,
        data_type: str,
        *,
        ending: UpdateRule | None = None,
        value_bytes: int = 8,
    ) -> DataFrame:
        """Return ``(id, value)`` after one or more iterations of ``rule``.

        ``ending`` optionally specifies a separate rule for the final iteration.
        """
        spark = self.frame.sparkSession
        ending = ending or rule
        state = None
        with self.laid_out(value_bytes) as blocks:
            for iteration in range(1, iterations + 1):
                state = blocks.step(
                    rule, state, ending if iteration == iterations else None
                )
                if iteration == iterations or iteration % _STEPS_PER_PLAN == 0:
                    with eager_shuffle_cleanup(spark):
                        state = save(state).frame
        return self.named(blocks.values(ending, state, data_type), "id")

    def step_from(
        self, labels: DataFrame, rule: UpdateRule, data_type: str
    ) -> DataFrame:
        """Return ``(id, value)`` after one iteration starting from ``labels``.

        ``labels`` holds ``(id, label)`` rows for the arc endpoints only.
        """
        if self._numbers is not None:
            labels = labels.join(self._numbers.frame, "id").selectExpr(
                "position AS id", "label"
            )
        indexed_labels = labels.selectExpr("bigint(id) AS id", "label")
        with self.laid_out() as blocks, eager_shuffle_cleanup(labels.sparkSession):
            state = save(blocks.step_from(indexed_labels, rule)).frame
        return self.named(blocks.values(rule, state, data_type), "id")

    def named(self, df: DataFrame, column: str) -> DataFrame:
        """Map the vertex indices in ``column`` back to the original ids."""
        if self._numbers is None:
            return df.withColumn(column, F.col(column).cast(self._id_type))
        ids = self._numbers.frame.select(
            F.col("position").alias(column), F.col("id").alias("_id")
        )
        joined_df = lookup(df, JoinSide(ids, self._numbers.bytes), [column])
        return joined_df.withColumn(column, F.col("_id")).select(*df.columns)
