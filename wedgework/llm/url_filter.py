"""URL filtering with explicit rules, falling back to a classifier trained on rule-labelled URLs.

One character-level model is trained on allowed URLs and another on blocked URLs. Each is a
variable-order Markov model: Witten-Bell smoothing favours long contexts where they have been
observed and backs off to shorter ones otherwise. A URL's score is its per-character log-likelihood
ratio of the blocked model to the allowed model.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.llm.rows import pack_row, unpack_row
from wedgework.llm.text import ascii_lower, with_columns_once, let, positions
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join, lookup
from wedgework.sources.scratch import save

VERDICTS = ("allow", "block")

# One in this many labelled URLs is held out of training to calibrate the cutoff.
HOLDOUT_MODULUS = 5

# Control characters that mark the start and end of a URL.
_START, _END = "\x02", "\x03"
_CODE_POINTS = 0x110000

# Log ratios are summed as fixed-point integers so that scores do not depend on row order.
_FIXED_POINT_SCALE = 1e9


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    order: int = 4,
    false_blocks: float = 0.01,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``cutoff`` for each ``url``.

    The longest matching rule applies, with ties going to the first listed. An unmatched URL is
    blocked if its score, computed from contexts of up to ``order`` characters, exceeds the cutoff.
    The cutoff is the midpoint between the mean scores of the held-out allowed and blocked URLs,
    raised if needed to cap the held-out false positive rate at ``false_blocks``. If the holdout
    set lacks either class, the cutoff is null and only rules can block a URL.

    A null URL is treated as empty. Its host and path are empty, as for a URL without ``://``. URLs
    are deduplicated for training, but every input row is returned. URLs are scored without
    truncation, and empty input returns no rows.
    """
    labelled = _with_rules(pages, rules)
    is_held_out = F.pmod("key", F.lit(HOLDOUT_MODULUS)) == 0
    urls = save(
        labelled.select("key", "url", "label", is_held_out.alias("held_out")).distinct()
    ).frame
    scores = save(score_urls(urls, order))
    cutoff = F.lit(
        _calibrate_cutoff(scores.frame.filter("held_out"), false_blocks)
    ).cast("double")
    score_lookup = JoinSide.at_most(scores.frame.select("key", "score"), scores.rows)
    model_verdict = F.when(F.col("score") > cutoff, "block").otherwise("allow")
    return unpack_row(
        lookup(labelled, score_lookup, ["key"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=F.coalesce("label", model_verdict),
        score=F.col("score"),
        cutoff=cutoff,
    )


def score_urls(urls: DataFrame, order: int) -> DataFrame:
    """Return ``(key, is_blocked, held_out, score)`` for each ``(key, url, label, held_out)`` row.

    The models are trained on rows that are not held out and whose label is in ``VERDICTS``.
    """

    def extract_ngrams(characters: Column) -> Column:
        return F.transform(
            positions(F.array_size(characters) - order),
            lambda start: F.concat_ws("", F.slice(characters, start + 1, order + 1)),
        )

    characters = F.split(F.concat(F.lit(_START * order), "url", F.lit(_END)), "")
    ngrams = urls.withColumn("gram", F.explode(let(characters, extract_ngrams))).drop(
        "url"
    )
    train_counts = (
        F.count_if(~F.col("held_out") & (F.col("label") == v)).alias(v)
        for v in VERDICTS
    )
    counts = save(
        ngrams.groupBy("gram").agg(*train_counts, F.count("*").alias("uses"))
    ).frame
    log_ratio = F.round(
        _FIXED_POINT_SCALE * (F.log("p_block") - F.log("p_allow"))
    ).cast("long")
    log_ratios = save(
        _ngram_probabilities(counts, order).select("gram", log_ratio.alias("ratio"))
    )
    hot_keys = KeySizes.of_stored(counts.select("gram", "uses")).hot(["gram"])
    return (
        balanced_join(
            JoinSide(ngrams, hot=[hot_keys]), JoinSide.of(log_ratios), ["gram"]
        )
        .groupBy("key")
        .agg(
            F.max(F.col("label") == "block").alias("is_blocked"),
            F.max("held_out").alias("held_out"),
            (F.sum("ratio") / F.count("*") / _FIXED_POINT_SCALE).alias("score"),
        )
    )


def _ngram_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Return ``(gram, p_allow, p_block)``: each model's smoothed P(last character | context).

    The number of rows per window partition or join key is bounded by the alphabet size.
    """
    if order:
        counts = counts.withColumn("shorter", F.substring("gram", 2, order))
        sums = (F.sum(verdict).alias(verdict) for verdict in VERDICTS)
        backoff_counts = counts.groupBy(F.col("shorter").alias("gram")).agg(*sums)
        backoff_probs = _ngram_probabilities(
            backoff_counts, order - 1
        ).withColumnRenamed("gram", "shorter")
        counts = counts.join(backoff_probs.hint("merge"), "shorter")
    else:
        counts = counts.withColumns(
            {f"p_{v}": F.lit(1 / _CODE_POINTS) for v in VERDICTS}
        )
    context_window = Window.partitionBy(F.left("gram", F.length("gram") - 1))

    def smooth_probability(verdict: str) -> Column:
        count = F.col(verdict)
        backoff = F.col(f"p_{verdict}")
        total = F.sum(count).over(context_window)
        num_types = F.count_if(count > 0).over(context_window)
        return F.when(
            total > 0, (count + num_types * backoff) / (total + num_types)
        ).otherwise(backoff)

    return counts.select(
        "gram", *(smooth_probability(v).alias(f"p_{v}") for v in VERDICTS)
    )


def _calibrate_cutoff(holdout_scores: DataFrame, false_blocks: float) -> float | None:
    allowed_score = F.when(~F.col("is_blocked"), F.col("score"))
    blocked_score = F.when(F.col("is_blocked"), F.col("score"))
    # Round up to bound the number of distinct scores that the exact quantile has to count.
    rounded = holdout_scores.withColumn("step", F.ceil(allowed_score * 1000) / 1000)
    quantile = F.expr(
        f"percentile_disc({1 - false_blocks:.12f}) WITHIN GROUP (ORDER BY step)"
    )
    midpoint, min_cutoff = rounded.agg(
        (F.avg(allowed_score) + F.avg(blocked_score)) / 2, quantile
    ).first()
    return None if midpoint is None else max(midpoint, min_cutoff)


def _with_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    if unknown_verdicts := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(f"unknown verdicts: {sorted(unknown_verdicts)}")
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.col("host")
    path = F.col("path")
    url_pattern = "://([^/?#]*)([^?#]*)"
    parsed = with_columns_once(
        pack_row(pages, url=url, key=F.xxhash64(url)),
        host=ascii_lower(F.regexp_extract("url", url_pattern, 1)),
        path=F.regexp_extract("url", url_pattern, 2),
    )
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "label": longest_match[1]})
