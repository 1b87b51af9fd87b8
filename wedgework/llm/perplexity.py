"""Document filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.batches import limit_arrow_batch_size
from wedgework.llm.kneser_ney import KneserNeyModel
from wedgework.llm.rows import KEY, KEY_SCHEMA, Corpus, unpack_row
from wedgework.operators.skew import JoinSide, balanced_join, lookup
from wedgework.sources.scratch import (
    MaterializedTable,
    eager_shuffle_cleanup,
    measure,
    save,
    new_scratch_path,
    scratch_scope,
)

FOLDS = 2

# Round log-perplexities up to a thousandth, so quantiles aggregate over few distinct values.
_QUANTISATION_SCALE = 1000


def filter_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    language: str = "lang",
    quantile: float = 0.99,
    min_trusted: int = 20,
    broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Add ``n_words``, ``perplexity``, ``tier``, ``cutoff`` and ``kept``.

    Kneser-Ney models are trained on the documents whose ``doc_id`` is in ``trusted_ids``. To avoid
    training data leakage, the corpus is split into two folds by text hash, and each fold is scored
    by a model trained on the other fold's trusted documents. A document is kept if its perplexity
    is at most the given quantile of the trusted documents in its language. ``tier`` is its tercile
    among all documents in that language: ``head``, ``middle`` or ``tail``. Ties go to the better
    tier. ``broadcast_words`` only affects the query plan: vocabulary beyond this limit is joined.

    Every language is filtered, and null is treated as its own language. A language with fewer than
    ``min_trusted`` trusted documents uses a pooled cutoff, taking only a median and a spread from
    its own log-perplexities. The median is over its trusted documents, or all its documents if none
    are trusted, and the spread is the width of its middle tier. The cutoff's distance above the
    median, in spreads, is the same quantile over the trusted documents of all languages. If there
    are no trusted documents at all, all documents are used instead.

    Null, empty and blank texts have no perplexity and are not kept. Texts are never truncated. See
    :class:`Corpus` for how null and duplicate ids are handled; a null id is never trusted. Empty
    input returns no rows.
    """
    corpus = Corpus.of(docs)
    ids = (
        trusted_ids.select(F.col("doc_id").cast("long").alias("id")).dropna().distinct()
    )
    trusted = save(
        lookup(corpus.rows.select(*KEY), JoinSide.of(save(ids)), ["id"], "semi")
    )
    scores = _score_folds(corpus, trusted, broadcast_words)

    log_perplexity = -F.col("log_probability") / (F.col("n_words") + 1)
    score_bin = F.ceil(F.col("surprise") * _QUANTISATION_SCALE)
    scored = corpus.join(scores).withColumns(
        {
            "surprise": F.when(F.col("n_words") > 0, log_perplexity),
            # Wrap the join key in an array to make it null-safe.
            "language": F.array(F.col("row")[language].cast("string")),
        }
    )
    trusted_flags = JoinSide.at_most(
        trusted.frame.withColumn("is_trusted", F.lit(True)), trusted.rows
    )
    binned_scores = balanced_join(JoinSide(scored), trusted_flags, KEY, "left").select(
        "language",
        score_bin.alias("step"),
        F.when(F.col("is_trusted"), score_bin).alias("trusted_step"),
    )
    thresholds = _compute_thresholds(binned_scores, quantile, min_trusted)
    tier = F.when(score_bin <= F.col("head"), "head").when(
        score_bin <= F.col("middle"), "middle"
    )
    return unpack_row(
        lookup(scored, JoinSide.of(thresholds), ["language"], "left"),
        n_words=F.col("n_words"),
        perplexity=F.exp("surprise"),
        tier=tier.when(score_bin.isNotNull(), "tail"),
        cutoff=F.exp(F.col("limit") / _QUANTISATION_SCALE),
        kept=F.coalesce(score_bin <= F.col("limit"), score_bin.isNotNull()),
    )


def _compute_thresholds(
    binned_scores: DataFrame, quantile: float, min_trusted: int
) -> MaterializedTable:
    """Compute each language's highest score bin for ``head``, ``middle`` and ``limit`` (cutoff)."""
    has_enough_trusted = F.count("trusted_step") >= min_trusted
    thresholds = save(
        binned_scores.groupBy("language").agg(
            _quantile("step", 1 / 3).alias("head"),
            _quantile("step", 2 / 3).alias("middle"),
            F.coalesce(_quantile("trusted_step", 0.5), _quantile("step", 0.5)).alias(
                "median"
            ),
            F.when(has_enough_trusted, _quantile("trusted_step", quantile)).alias(
                "limit"
            ),
        ),
        thin=F.count_if(F.col("limit").isNull()),
    )
    if not thresholds.metrics["thin"]:
        return thresholds
    spread = "greatest(middle - head, 1)"
    margin_exprs = (
        f"ceil(100 * ({name} - median) / {spread})" for name in ("trusted_step", "step")
    )
    pooled_margin = F.coalesce(*(_quantile(expr, quantile) for expr in margin_exprs))
    [margin] = (
        lookup(binned_scores, JoinSide.of(thresholds), ["language"])
        .agg(pooled_margin)
        .first()
    )
    pooled_limit = F.col("median") + F.ceil(F.expr(spread) * F.lit(margin) / 100)
    return thresholds.replace(
        thresholds.frame.withColumn("limit", F.coalesce("limit", pooled_limit))
    )


def _quantile(column: str, quantile: float) -> Column:
    return F.expr(f"percentile_disc({quantile:.15f}) WITHIN GROUP (ORDER BY {column})")


def _score_folds(
    corpus: Corpus, trusted: MaterializedTable, broadcast_words: int
) -> MaterializedTable:
    """Score the folds sequentially, so that only one model is on disk at a time."""
    spark = corpus.rows.sparkSession
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS))
    trusted_texts = corpus.join(trusted, "semi").select(corpus.text.alias("text"))
    score_paths = [new_scratch_path(spark, "scores") for _ in range(FOLDS)]
    for fold_index, path in enumerate(score_paths):
        with scratch_scope(spark), eager_shuffle_cleanup(spark), limit_arrow_batch_size(
            spark
        ):
            training = save(trusted_texts.filter(fold != fold_index))
            model = KneserNeyModel.train(training.frame, broadcast_words)
            training.folder.remove()
            model.score(corpus.texts.filter(fold == fold_index)).write.parquet(path)
    schema = f"{KEY_SCHEMA}, n_words long, log_probability double"
    return measure(spark.read.schema(schema).parquet(*score_paths))
