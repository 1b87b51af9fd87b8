"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores almost as high as a positive. Rows
that outscore the positive are excluded, since they are more likely mislabelled than hard. Each
positive therefore defines a search range just below its own score. Both searches are exact, and
read only the blocks of :class:`VectorBlocks` that can contain scores in range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import WIDE_INTEGER_TYPE, floor_divide
from wedgework.llm.rows import decode_id, encode_id, pack_row
from wedgework.llm.vector_blocks import VectorBlocks
from wedgework.operators.skew import JoinSide, balanced_join
from wedgework.sources.scratch import (
    MaterializedTable,
    eager_shuffle_cleanup,
    save,
    new_scratch_path,
    scratch_scope,
)

_FULL_SCORE_RANGE = {"low": -(1 << 63), "high": (1 << 63) - 1}


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_rows: int = 256,
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` has an integer ``vec_id``, an ``embedding`` and a ``label`` of any type, and the
    ``is_anchor`` predicate selects the anchors. Each component ``x`` is quantised to
    ``floor(scale * x)``, and a row's score is its inner product with the anchor. Rows are ranked by
    descending score, then ascending id. An anchor's positives are the top other rows with the same
    label. A positive's negatives are the top rows with a different label that score within the
    inclusive ``percent`` range of its score, numbered by ``rank`` from 1. If fewer rows qualify
    than requested, all are returned. A positive with a score below zero has no negatives.

    Rows with a null label, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Identical rows are deduplicated, but rows that only share an id are
    kept, and null ids sort last. Other columns are ignored, and empty input returns no rows.
    Raises ``ValueError`` if ``scale`` is too large for exact 64-bit scores.
    """
    if min(positives, negatives) < 1 or not 0 <= percent[0] <= percent[1] <= 100:
        raise ValueError("counts must be positive, and percent a range within 0 to 100")
    spark = embeddings.sparkSession
    with scratch_scope(spark) as save_result, eager_shuffle_cleanup(spark):
        vectors = _quantise_embeddings(embeddings, is_anchor, scale)
        blocks = VectorBlocks.write(
            vectors.frame, new_scratch_path(spark, "vectors"), block_rows=block_rows
        )
        vectors.folder.remove()

        full_range = {bound: F.lit(score) for bound, score in _FULL_SCORE_RANGE.items()}
        anchors_df = blocks.rows.filter("is_anchor").withColumn(
            "window", F.col("row_key")
        )
        positive_matches = blocks.search(
            anchors_df.withColumns(full_range), positives, same_label=True
        )
        score = F.col("positive_score").cast(WIDE_INTEGER_TYPE)
        pairs_df = save(
            _join_search_results(anchors_df, positive_matches, "positive")
            .drop("rank")
            .withColumn("window", F.monotonically_increasing_id())
            .withColumn("low", -floor_divide(-score * percent[0], 100))
            .withColumn("high", floor_divide(score * percent[1], 100))
        ).frame
        negative_matches = blocks.search(
            pairs_df.filter("low <= high"), negatives, same_label=False
        )
        triplets_df = _join_search_results(
            pairs_df, negative_matches, "negative"
        ).select(
            decode_id(F.col("id")).alias("anchor_id"),
            decode_id(F.col("positive_id")).alias("positive_id"),
            "rank",
            decode_id(F.col("negative_id")).alias("negative_id"),
            "positive_score",
            "negative_score",
        )
        return save_result(triplets_df).frame


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> MaterializedTable:
    """Drop invalid rows, then quantise and deduplicate the rest for :meth:`VectorBlocks.write`."""
    packed_df = pack_row(embeddings, is_anchor=F.coalesce(is_anchor, F.lit(False)))
    embedding = F.col("row.embedding").cast("array<double>")
    # NaN fails the comparison with infinity, and a null component makes the predicate null.
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(
        embedding,
        lambda x: F.when(F.abs(x * scale) < 1 << 31, F.floor(x * scale).cast("int")),
    )
    quantised_df = packed_df.filter(F.col("row.label").isNotNull() & is_finite).select(
        encode_id(F.col("row.vec_id")).alias("id"),
        F.xxhash64("row.label").alias("label"),
        vector.alias("vector"),
        "is_anchor",
    )
    vectors = save(
        quantised_df.distinct(), too_large=F.count_if(F.exists("vector", F.isnull))
    )
    if vectors.metrics["too_large"]:
        raise ValueError("a scaled component exceeds 32 bits; scale the vectors down")
    return vectors


def _join_search_results(
    queries_df: DataFrame, matches: MaterializedTable, prefix: str
) -> DataFrame:
    renamed_df = matches.frame.withColumnsRenamed(
        {"id": f"{prefix}_id", "score": f"{prefix}_score"}
    )
    return balanced_join(
        JoinSide(queries_df), JoinSide(renamed_df, matches.bytes), ["window"]
    )
