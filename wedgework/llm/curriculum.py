"""Mix data sources into a single training order, with weights that vary over training.

Training progress runs from position 0 to 1, and each source's weight is linearly interpolated
between knots. The area under that curve determines the source's share of the budget. The area up
to a position is its cumulative demand, and inverting it assigns a position to each document.
Sorting all documents by position produces a stream that follows every schedule throughout.

Planning uses only ids and sizes. Document text moves only once, when the final stream is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import total
from wedgework.functions.rows import pooled
from wedgework.llm.rows import KEY, Corpus, unpack_row
from wedgework.llm.text import split_words
from wedgework.operators.ranking import with_offset
from wedgework.operators.skew import JoinSide, balanced_join, lookup
from wedgework.sources.scratch import (
    MaterializedTable,
    eager_shuffle_cleanup,
    save,
    scratch_scope,
)

# Sum weights as decimals so that targets do not depend on row order.
_DECIMAL_TYPE = "decimal(36,18)"


@dataclass(frozen=True)
class Curriculum:
    """A planned data mixture. Valid only while the scratch tables created during planning exist."""

    _corpus: Corpus
    _sizes: MaterializedTable
    _sources: MaterializedTable
    _copies: MaterializedTable

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        schedules: DataFrame,
        *,
        knots: Sequence[float] = (0.0, 1.0),
        budget: float = 1.0,
        max_epochs: float = 1.0,
        size: Column | None = None,
        seed: int = 0,
    ) -> Curriculum:
        """Plan a mixture of ``docs (doc_id, text, source)`` from ``schedules (source, weights)``.

        ``weights`` holds a source's weight at each of the ``knots``. ``budget`` times the total
        document size is allocated to sources in proportion to their mean weights. Each target is
        capped at ``max_epochs`` times the source's size, and the excess is redistributed until no
        target exceeds its cap. Capping scales a source's schedule without changing its shape.

        ``size`` is an expression over ``docs``, such as a token count, and defaults to the number
        of words separated by ASCII whitespace. Documents are sampled whole, in a per-epoch order
        that depends only on ``seed``. The last document is chosen to get closest to the target, so
        a source misses its target by at most half a document, even if some are very long.

        Null or empty text and a null or negative ``size`` count as size 0. Such documents are never
        sampled, nor are sources without a schedule. Null is a valid source, and position ties are
        broken by id. See :class:`Corpus` for how null and duplicate ids are handled. Empty input
        produces an empty mixture. Raises ``ValueError`` if a source has conflicting schedules, or
        a schedule lacks a finite, non-negative weight at any knot.
        """
        if knots[0] != 0 or knots[-1] != 1 or any(a >= b for a, b in pairwise(knots)):
            raise ValueError("the knots must rise from 0 to 1")
        if min(budget, max_epochs) < 0:
            raise ValueError("budget and max_epochs must not be negative")
        doc_size = F.array_size(split_words(F.col("text"))) if size is None else size
        corpus = Corpus.of(docs, size=F.greatest(doc_size.cast("long"), F.lit(0)))
        spark = docs.sparkSession
        with scratch_scope(spark) as save_result, eager_shuffle_cleanup(spark):
            sizes = save_result(
                corpus.rows.select(*KEY, _source_key("row.source"), "size")
            )
            source_weights = _compute_source_weights(sizes.frame, schedules, knots)
            sources = save_result(_with_targets(source_weights, budget, max_epochs))
            sampled_df = _sample_to_targets(sizes.frame, sources, seed)
            # Schedule each document where its source's cumulative demand reaches its midpoint.
            midpoint = F.least(
                (F.col("offset") + F.col("size") / 2) / F.col("target"), F.lit(1.0)
            )
            scheduled = save(
                lookup(sampled_df, JoinSide.of(sources), ["source"]).select(
                    *KEY,
                    "epoch",
                    "size",
                    _position_at(midpoint, knots).alias("position"),
                )
            )
            sort_keys = ["position", *KEY, "epoch"]
            copies = save_result(
                with_offset(scheduled.frame, scheduled.rows, sort_keys, "size", "start")
            )
        return cls(corpus, sizes, sources, copies)

    def sources(self) -> DataFrame:
        """Return ``(source, source_size, weight, target)``, with each source's mean weight."""
        source = F.col("source")[0].alias("source")
        return self._sources.frame.select(source, "source_size", "weight", "target")

    def documents(self) -> DataFrame:
        """Return one row per document, with its sampling statistics.

        Adds ``size``, ``source_size``, ``target``, ``taken`` (size times the number of sampled
        copies) and ``starts`` (the ``start`` offset of each copy).
        """
        starts = F.sort_array(F.collect_list("start")).alias("starts")
        starts_by_doc = JoinSide(self._copies.frame.groupBy(*KEY).agg(starts))
        sizes_df = lookup(self._sizes.frame, JoinSide.of(self._sources), ["source"])
        stats_df = balanced_join(JoinSide(sizes_df), starts_by_doc, KEY, "left").drop(
            "weights", "areas"
        )
        starts = F.coalesce("starts", F.array().cast("array<long>"))
        return unpack_row(
            balanced_join(
                JoinSide(self._corpus.rows.drop("size")), JoinSide(stats_df), KEY
            ),
            **{name: F.col(name) for name in ("size", "source_size", "target")},
            taken=F.col("size") * F.array_size(starts),
            starts=starts,
        )

    def stream(self) -> DataFrame:
        """Return one row per sampled copy, range-partitioned and sorted in training order.

        Adds ``size``, ``epoch`` (zero-based), ``position`` and ``start``, the cumulative size of
        all preceding rows. If written as is, the output files are in stream order by file name.
        """
        joined_df = balanced_join(
            JoinSide(self._corpus.rows.drop("size")), JoinSide.of(self._copies), KEY
        )
        sorted_df = joined_df.repartitionByRange(
            "position", "start"
        ).sortWithinPartitions("start")
        return unpack_row(
            sorted_df, **{n: F.col(n) for n in ("size", "epoch", "position", "start")}
        )


def _source_key(col_name: str) -> Column:
    """Wrap the source column in an array to make a null-safe join key."""
    return F.array(F.col(col_name).cast("string")).alias("source")


def _compute_source_weights(
    sizes_df: DataFrame, schedules: DataFrame, knots: Sequence[float]
) -> MaterializedTable:
    """Compute each source's size, ``weights``, cumulative ``areas`` and mean ``weight``."""
    weights = F.col("weights").cast("array<double>")
    is_valid = (F.array_size(weights) == len(knots)) & F.forall(
        weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    unique_schedules = save(
        schedules.groupBy(_source_key("source")).agg(
            F.max(weights).alias("weights"),
            (
                F.every(is_valid.eqNullSafe(True)) & (F.min(weights) == F.max(weights))
            ).alias("ok"),
        ),
        faulty=F.count_if(~F.col("ok")),
    )
    if unique_schedules.metrics["faulty"]:
        raise ValueError(
            "a source needs one schedule, with a weight of 0 or more at every knot"
        )

    areas = [F.lit(0.0)]
    for i, (start, end) in enumerate(pairwise(knots)):
        areas.append(areas[-1] + (weights[i] + weights[i + 1]) * ((end - start) / 2))
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_df = balanced_join(
        JoinSide(sources_df), JoinSide.of(unique_schedules), ["source"], "left"
    ).withColumns(
        {"areas": F.array(*areas), "weight": F.coalesce(areas[-1], F.lit(0.0))}
    )
    return save(weighted_df.drop("ok"), size=total("source_size"))


def _with_targets(
    sources: MaterializedTable, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target``, scaling weights up until the budget is used or every source is capped."""
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        capped_size, uncapped_weight = sources.frame.agg(
            total(F.when(is_capped, F.col("source_size"))),
            total(F.when(~is_capped, F.col("weight").cast(_DECIMAL_TYPE))),
        ).first()
        remaining = (
            Fraction(budget) * sources.metrics["size"]
            - Fraction(max_epochs) * capped_size
        )
        if (
            not uncapped_weight
            or (next_scale := float(remaining / Fraction(uncapped_weight))) <= scale
        ):
            return sources.frame.withColumn(
                "target", F.least(F.col("weight") * scale, cap)
            )
        scale = next_scale


def _sample_to_targets(
    sizes_df: DataFrame, sources: MaterializedTable, seed: int
) -> DataFrame:
    """Sample document copies to meet each source's target.

    ``offset`` is the cumulative size of earlier copies from the same source.
    """
    epochs = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    targets_df = sources.frame.filter("target > 0").select(
        "source", "target", epochs.alias("epochs")
    )
    candidates = save(
        lookup(
            sizes_df.filter("size > 0"), JoinSide(targets_df, sources.bytes), ["source"]
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .drop("epochs")
    )
    shortfall = F.col("target") - F.col("filled")
    fits = F.expr("offset + size <= target")
    sort_keys = [
        "epoch",
        F.col("size") > shortfall,
        F.xxhash64(F.lit(seed), "epoch", *KEY),
        *KEY,
    ]
    sampled_dfs = []
    remaining_df = candidates.frame.withColumn("filled", F.lit(0))
    # A very long document can end a pass far short of the target, so make a second pass on the rest.
    for _ in range(2):
        offsets_df = with_offset(
            remaining_df, candidates.rows, sort_keys, "size", "offset", ["source"]
        )
        ranked_df = save(
            offsets_df.withColumn("offset", F.expr("filled + offset")).drop("filled")
        ).frame
        sampled_dfs.append(ranked_df.filter(fits))
        filled_sizes = save(
            ranked_df.filter(~fits)
            .groupBy("source")
            .agg(F.min("offset").alias("filled"))
        )
        remaining_df = lookup(
            ranked_df.filter(~fits).drop("offset"),
            JoinSide.of(filled_sizes),
            ["source"],
        )

    target_error = F.abs(F.col("size") - shortfall)
    closest_df = (
        remaining_df.withColumn("offset", F.col("filled"))
        .filter(target_error < shortfall)
        .groupBy("source")
        .agg(
            F.min_by(
                F.struct(*ranked_df.columns), F.struct(target_error, *sort_keys)
            ).alias("copy")
        )
    )
    return pooled(*sampled_dfs, closest_df.select("copy.*")).drop("target")


def _position_at(fraction: Column, knots: Sequence[float]) -> Column:
    """Return the first position where cumulative demand reaches ``fraction`` (> 0) of its total.

    Demand is quadratic between knots. This form of the root also works for a constant weight.
    """
    area = fraction * F.col("weight")
    position = F.lit(1.0)
    for i, (start, end) in reversed(list(enumerate(pairwise(knots)))):
        weight = F.col("weights")[i]
        remaining_area = area - F.col("areas")[i]
        slope = (F.col("weights")[i + 1] - weight) / (end - start)
        weight_at_root = F.sqrt(
            F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
        )
        root = F.least(
            start + 2 * remaining_area / (weight + weight_at_root), F.lit(float(end))
        )
        position = F.when(area <= F.col("areas")[i + 1], root).otherwise(position)
    return position
