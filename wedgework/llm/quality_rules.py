"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed: a document fails if it has fewer than 10 words, or if over 20% of its
words are in repeated five-word windows. The cutoffs for the additional :data:`RULES` are calibrated
per stratum on a labelled holdout.

If each of R cutoffs is exceeded by fewer than b of a stratum's n good holdout documents, the
probability that together they reject more than a fraction ``risk`` of its good documents is at most
P[Binomial(n, risk) < R * b] (Wald, "An Extension of Wilks' Method for Setting Tolerance Limits",
1943). This single exact bound covers all rules and all candidate cutoffs. The significance level is
split across strata (Bonferroni correction), so the guarantee holds for all of them simultaneously.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.llm.rows import named, pack_row, unpack_row
from wedgework.llm.text import (
    with_columns_once,
    let,
    merge_spans,
    positions,
    span_length,
    split_words,
)
from wedgework.operators.skew import JoinSide, balanced_join, lookup
from wedgework.sources.scratch import measure, save, scratch_scope

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Each rule is a ratio of two statistics, from 0 to 1. Higher values suggest lower quality.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "long_words": "1 - n_words / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
}

# Ratios are rounded up into this many bins, which bounds the histogram size per stratum.
_QUANTISATION_SCALE = 10_000


def apply_rules(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add text statistics, ``base_failed``, ``failed_rules`` and ``kept``.

    Null and empty texts have no words and fail the base rules. A stratum without cutoffs is checked
    against the base rules only, and null is treated as its own stratum. Rows are evaluated
    independently, so duplicates are preserved and ids may be null. A ratio equal to its cutoff
    passes. Texts are never truncated, and empty input returns no rows.
    """
    thresholds = cutoffs.groupBy(
        _null_safe_join_key(F.col("stratum")).alias("stratum")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")
    )
    thresholds = measure(
        thresholds.select("stratum", *(F.col("limits")[r].alias(r) for r in RULES))
    )
    rows = pack_row(docs, stratum=_null_safe_join_key(F.col(stratum)))
    doc_stats = _with_statistics(
        lookup(rows, JoinSide.of(thresholds), ["stratum"], "left")
    )
    violations = [F.when(_rule_ratio(rule) > F.col(rule), rule) for rule in RULES]
    failed_rules = F.array_compact(F.array(*violations))
    return unpack_row(
        doc_stats,
        **{
            name: F.col(name)
            for name in doc_stats.columns[doc_stats.columns.index("n_words") :]
        },
        kept=~F.col("base_failed") & (F.array_size(failed_rules) == 0),
        failed_rules=failed_rules,
    )


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    *,
    risk: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Calibrate per-stratum rule cutoffs on the labelled documents.

    Returns ``(stratum, rule, cutoff, good, good_rejected, bad_rejected)``.

    With the given confidence, the cutoffs reject at most a fraction ``risk`` of the good documents
    that pass the base rules, in every stratum. Among the cutoffs with that guarantee, each rule uses
    the one with the lowest holdout error, preferring the most lenient on a tie. A rule is omitted if
    it does not reduce the error, or if its stratum has too few labels for any guarantee.

    ``labels`` is ``(doc_id, quality)``, where 1 means good. Rows containing nulls are ignored, and
    a document with conflicting labels counts as bad. Empty documents or labels yield no cutoffs.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    with scratch_scope(docs.sparkSession) as save_result:
        return save_result(
            _select_best_cutoffs(
                _build_holdout(docs, labels, stratum), risk, confidence
            )
        ).frame


def fails_base_rules(text: Column) -> Column:
    """Compute the ``base_failed`` flag of :func:`apply_rules` directly from a text column."""
    return let(
        split_words(text),
        lambda words: _fails_base_thresholds(
            F.array_size(words), _count_repeated_words(words)
        ),
    )


def _fails_base_thresholds(n_words: Column, n_repeated: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words.cast("long")
    )


def _select_best_cutoffs(
    holdout: DataFrame, risk: float, confidence: float
) -> DataFrame:
    ratios = F.create_map(
        *(part for rule in RULES for part in (F.lit(rule), _rule_ratio(rule)))
    )
    histogram = save(
        holdout.select("stratum", "is_good", F.explode(ratios).alias("rule", "cutoff"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    ).frame
    n_good = (F.sum("good") / len(RULES)).cast("long")
    strata = save(histogram.groupBy("stratum").agg(n_good.alias("trials")))
    bounds = with_binomial_bounds(
        strata.frame, risk, (1 - confidence) / max(1, strata.rows)
    )

    above_cutoff = (
        Window.partitionBy("stratum", "rule")
        .orderBy(F.desc("cutoff"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rejected = {
        f"{label}_rejected": F.sum(label).over(above_cutoff)
        for label in ("good", "bad")
    }
    gain = F.col("bad_rejected") - F.col("good_rejected")
    candidate = F.struct(
        gain.alias("gain"), "cutoff", F.col("trials").alias("good"), *rejected
    )
    return (
        histogram.select("stratum", "rule", "cutoff", *named(rejected))
        .join(bounds.hint("merge"), "stratum")
        .filter(
            (gain > 0)
            & ((F.col("good_rejected") + 1) * len(RULES) <= F.col("allowance"))
        )
        .groupBy("stratum", "rule")
        .agg(F.max(candidate).alias("best"))
        .select(F.col("stratum")[0].alias("stratum"), "rule", "best.*")
        .drop("gain")
    )


def with_binomial_bounds(strata: DataFrame, risk: float, alpha: float) -> DataFrame:
    """Add to ``(stratum, trials)`` the largest b with P[Binomial(trials, risk) < b] <= alpha.

    The PMF is computed from the ratios of consecutive terms, for counts within 12 standard
    deviations of the mean. The omitted tails are negligible, so sums are exact to double precision.
    """
    trials, count = F.col("trials"), F.col("count")
    half_width = 12 * F.sqrt(trials * risk * (1 - risk)) + 40
    min_count = F.greatest(F.lit(0), F.floor(trials * risk - half_width))
    max_count = F.least(trials, F.ceil(trials * risk + half_width))
    log_ratio = F.when(
        count > min_count, F.log((trials - count + 1) / count * (risk / (1 - risk)))
    )
    stratum_window = Window.partitionBy("stratum")
    running_window = stratum_window.orderBy("count")
    return (
        strata.select("*", F.explode(F.sequence(min_count, max_count)).alias("count"))
        .withColumn("log_term", F.sum(log_ratio.otherwise(0.0)).over(running_window))
        .withColumn(
            "term", F.exp(F.col("log_term") - F.max("log_term").over(stratum_window))
        )
        .withColumn(
            "at_most",
            F.sum("term").over(running_window) / F.sum("term").over(stratum_window),
        )
        .filter(F.col("at_most") <= alpha)
        .groupBy("stratum", "trials")
        .agg(F.max(count + 1).alias("allowance"))
    )


def _build_holdout(docs: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """Return the labelled documents that pass the base rules, without shuffling any text."""
    valid_labels = labels.select("doc_id", "quality").dropna()
    is_good = F.min(F.col("quality").cast("int")) == 1
    doc_labels = JoinSide.of(
        save(valid_labels.groupBy("doc_id").agg(is_good.alias("is_good")))
    )
    rows = pack_row(
        docs, doc_id=F.col("doc_id"), stratum=_null_safe_join_key(F.col(stratum))
    )
    if doc_labels.fits():
        labelled = _with_statistics(
            balanced_join(JoinSide(rows), doc_labels, ["doc_id"])
        )
    else:
        labelled = lookup(
            _with_statistics(rows).drop("row"), doc_labels, ["doc_id"], keys_like=rows
        )
    return labelled.filter(~F.col("base_failed"))


def _null_safe_join_key(stratum: Column) -> Column:
    """Wrap the stratum in an array so that nulls compare equal in joins."""
    return F.array(stratum.cast("string"))


def _rule_ratio(rule: str) -> Column:
    return F.when(
        F.col("n_words") > 0,
        F.ceil(F.expr(RULES[rule]) * _QUANTISATION_SCALE) / _QUANTISATION_SCALE,
    )


def _with_statistics(rows: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("row.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    statistics = {
        "n_words": F.array_size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.array_size("lines") - F.array_size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.array_size("lines"),
    }
    doc_stats = with_columns_once(
        with_columns_once(rows, words=split_words(text), lines=lines),
        **{name: value.cast("long") for name, value in statistics.items()},
    )
    base_failed = _fails_base_thresholds(F.col("n_words"), F.col("n_repeat_words"))
    return doc_stats.drop("words", "lines").withColumn("base_failed", base_failed)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. A hash check skips the sort for most texts."""
    starts = positions(F.array_size(words) - REPEAT_WINDOW + 1)

    def slice_window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = F.get(sorted_windows, index - 1)
            after = F.get(sorted_windows, index + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return let(
            F.sort_array(F.filter(sorted_windows, is_duplicate)["start"]),
            lambda offsets: span_length(
                merge_spans(offsets, F.transform(offsets, lambda n: n + REPEAT_WINDOW))
            ),
        )

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", slice_window(start)).alias("window"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(slice_window(start)))
    all_distinct = F.array_size(F.array_distinct(hashes)) == F.array_size(starts)
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(F.transform(starts, build_entry)), count_covered_words)
    )
