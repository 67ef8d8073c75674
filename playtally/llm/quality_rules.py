"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Two fixed base rules drop very short and very repetitive texts. The other rules are calibrated per
stratum on labelled documents, following "Learn then Test" (Angelopoulos et al., 2021):

1. Hold out most of the good documents. Fit a few candidate sets of cutoffs, from conservative to
   aggressive, on the remaining good documents and the bad ones.
2. Count each candidate's false rejections on the holdout set and compute an exact binomial upper
   bound on its false rejection rate.
3. Accept candidates in order until a bound exceeds the limit (fixed-sequence testing), with the
   significance level split across strata (Bonferroni correction). Use the last accepted candidate.

With the stated confidence, and for all strata simultaneously, the selected rules reject at most the
allowed fraction of the good documents that pass the base rules.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from playtally.functions.draws import DEFAULT_SEED, uniform
from playtally.llm.corpus import null_safe_key
from playtally.llm.quality_signals import SIGNALS, text_signals
from playtally.operators.skew import lookup_join
from playtally.sources.scratch import materialize, materialize_result


class QualityRule(NamedTuple):
    """Rejects documents whose ``score`` (SQL over the signals) exceeds a cutoff in the given range."""

    name: str
    score: str
    strictest: float
    mildest: float


RULES = (
    QualityRule("symbols", "n_symbols / greatest(n_words, 1)", 0.02, 0.5),
    QualityRule("duplicate_lines", "n_dup_lines / greatest(n_lines, 1)", 0.1, 0.9),
    QualityRule("stutters", "n_stutters / greatest(n_words, 1)", 0.05, 0.6),
    QualityRule("capitals", "n_capitals / greatest(word_chars, 1)", 0.1, 0.8),
    QualityRule("non_letters", "n_non_letters / greatest(word_chars, 1)", 0.15, 0.8),
    QualityRule("long_words", "word_chars / greatest(n_words, 1)", 7, 20),
    QualityRule("short_words", "n_words / greatest(word_chars, 1)", 0.25, 0.8),
)

_BASE_FAILED_SQL = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
_HOLDOUT_SHARE = 0.7
_CUTOFF_STEPS = 32
# One factor per candidate: the cost of rejecting a good document relative to keeping a bad one.
_SAFETY_FACTORS = (27, 9, 3, 1)
_POOLED_STRATUM = "pooled"


class RiskGuarantee(NamedTuple):
    """The maximum false rejection rate per stratum, and the confidence level at which it holds."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Calibrate the rules on ``labels`` (``doc_id``, ``quality``) and apply them to every document.

    Returns ``doc_id``, the signals, ``base_failed``, ``kept`` and ``failed_rules`` for each row.
    Null and empty texts fail the base rules. Null is treated as a separate stratum. If no cutoffs
    can be certified (e.g. without labels), only the base rules apply. A score equal to its cutoff
    passes.
    """
    signals_df = materialize(compute_quality_signals(docs, stratum_col))
    return apply_cutoffs(
        signals_df, calibrate_cutoffs(signals_df, labels, guarantee, rules), rules
    ).select(
        "doc_id", *SIGNALS[:5], "base_failed", "kept", *SIGNALS[5:], "failed_rules"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``.

    Signals are computed twice to avoid shuffling the texts.
    """
    cutoffs = calibrate_cutoffs(
        compute_quality_signals(docs, stratum_col), labels, guarantee, rules
    )
    signals_df = compute_quality_signals(docs, stratum_col, struct("*").alias("row"))
    return apply_cutoffs(signals_df, cutoffs, rules).filter("kept").select("row.*")


def compute_quality_signals(
    docs: DataFrame, stratum_col: str, *extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash``, the signals and ``base_failed`` for each row."""
    keys = [
        null_safe_key(stratum_col).alias("stratum"),
        xxhash64("text").alias("text_hash"),
    ]
    # Wrap the signals in a generator so that predicate pushdown does not evaluate them twice.
    signals = inline(array(text_signals()))
    signals_df = docs.select("doc_id", *keys, signals, *extra_cols)
    return signals_df.withColumn("base_failed", expr(_BASE_FAILED_SQL))


def apply_cutoffs(
    signals_df: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` by checking each document against its stratum's cutoffs."""
    return (
        lookup_join(signals_df, cutoffs.select("stratum", "cutoffs"), "stratum")
        .withColumn("failed_rules", _failed_rules(rules))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def calibrate_cutoffs(
    signals_df: DataFrame,
    labels: DataFrame,
    guarantee: RiskGuarantee = RiskGuarantee(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return one row per certified ``stratum`` with its ``cutoffs`` and holdout metrics.

    The metrics are ``held_out``, ``false_rejections`` and ``risk_bound``. All labels are used, and
    duplicate texts count once. A text is good if none of its labels is 0; null labels are ignored.
    Strata with too few labels to certify any cutoffs are merged into one ``pool``, and the
    guarantee then holds for that pool as a whole.
    """

    def calibrate() -> DataFrame:
        examples = materialize(_build_labelled_examples(signals_df, labels))
        strata = materialize(
            examples.groupBy("stratum").agg(count_if("held_out").alias("n"))
        )
        alpha = (1 - guarantee.confidence) / max(strata.count(), 1)
        min_holdout_size = math.log(alpha) / math.log1p(-guarantee.max_false_rejection)
        pool = when(col("n") >= min_holdout_size, col("stratum")).otherwise(
            _POOLED_STRATUM
        )
        pools = strata.select("stratum", pool.alias("pool"))
        examples = lookup_join(examples, pools, "stratum")
        candidates = materialize(_candidates(examples.filter("NOT held_out"), rules))
        evaluated = _evaluate_candidates(
            examples.filter("held_out"), candidates, rules, alpha
        )
        pool_window = Window.partitionBy("pool").orderBy(desc("caution"))
        result_struct = struct("cutoffs", "held_out", "false_rejections", "risk_bound")
        selected = (
            evaluated.withColumn("worst", F.max("risk_bound").over(pool_window))
            .filter(col("worst") <= guarantee.max_false_rejection)
            .groupBy("pool")
            .agg(min_by(result_struct, "caution").alias("chosen"))
        )
        return lookup_join(pools, selected, "pool", "inner").select(
            "stratum", "pool", "chosen.*"
        )

    return materialize_result(signals_df.sparkSession, calibrate)


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound: the rate where P(X <= failures) = alpha."""
    if failures >= trials:
        return 1.0
    # Truncate the lower tail, whose contribution is below double precision.
    counts = np.arange(max(failures - 12 * math.isqrt(failures) - 50, 0), failures + 1)
    log_coeffs = math.lgamma(trials + 1) - np.array(
        [math.lgamma(k + 1) + math.lgamma(trials - k + 1) for k in counts]
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-14:
        rate = (low + high) / 2
        pmf = np.exp(
            log_coeffs + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if pmf.sum() > alpha else (low, rate)
    return high


def _build_labelled_examples(signals_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per distinct labelled text that passes the base rules."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("boolean")).alias("good")
    )
    return (
        signals_df.distinct()
        .join(doc_labels.filter("good IS NOT NULL"), "doc_id")
        .groupBy("stratum", "text_hash", *SIGNALS)
        .agg(F.min("good").alias("good"), F.max("base_failed").alias("base_failed"))
        .filter("NOT base_failed")
        .withColumn(
            "held_out",
            col("good")
            & (uniform(DEFAULT_SEED, "holdout", "text_hash") < _HOLDOUT_SHARE),
        )
    )


def _candidates(examples: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return the ``cutoffs`` that maximise the gain for each ``pool`` and ``caution`` level.

    Ties resolve to the median cutoff. A rule with no positive gain gets a null cutoff.
    """

    def best_step(rule_index: int) -> Column:
        return max_by("step", when(col("rule") == rule_index, col("gain")))

    step_sizes = [(rule.mildest - rule.strictest) / _CUTOFF_STEPS for rule in rules]
    steps_exceeded = [
        least(
            ceil((expr(rule.score) - rule.strictest) / step_size),
            lit(_CUTOFF_STEPS + 1),
        )
        for rule, step_size in zip(rules, step_sizes)
    ]
    best_steps = (
        examples.select(
            "pool", "good", posexplode(array(*steps_exceeded)).alias("rule", "exceeded")
        )
        .filter("exceeded > 0")
        .withColumn("step", expr("explode(sequence(0, exceeded - 1))"))
        .groupBy("pool", "rule", "step")
        .agg(count_if("good").alias("lost"), count_if(~col("good")).alias("caught"))
        .repartition("pool")
        .withColumn("caution", explode(lit(list(_SAFETY_FACTORS))))
        .withColumn("gain", expr("caught - caution * lost"))
        .filter("gain > 0")
        .groupBy("pool", "caution", "rule", "gain")
        .agg(expr("sort_array(collect_list(step))[count(*) DIV 2]").alias("step"))
        .groupBy("pool", "caution")
    )
    cutoffs = [
        (rule.strictest + step_size * best_step(i)).alias(rule.name)
        for i, (rule, step_size) in enumerate(zip(rules, step_sizes))
    ]
    return best_steps.agg(struct(*cutoffs).alias("cutoffs"))


def _evaluate_candidates(
    holdout: DataFrame,
    candidates: DataFrame,
    rules: Sequence[QualityRule],
    alpha: float,
) -> DataFrame:
    """Count each candidate's false rejections on the holdout set and compute its risk bound."""

    @arrow_udf("double")
    def risk_bound(failures: pa.Array, trials: pa.Array) -> pa.Array:
        pairs = zip(failures.to_pylist(), trials.to_pylist())
        return pa.array(
            [binomial_upper_bound(*pair, alpha) for pair in pairs], pa.float64()
        )

    return (
        lookup_join(holdout, candidates, "pool", "inner")
        .groupBy("pool", "caution", "cutoffs")
        .agg(
            count("*").alias("held_out"),
            count_if(size(_failed_rules(rules)) > 0).alias("false_rejections"),
        )
        .withColumn("risk_bound", risk_bound("false_rejections", "held_out"))
    )


def _failed_rules(rules: Sequence[QualityRule]) -> Column:
    failed = [
        when(expr(rule.score) > col("cutoffs")[rule.name], rule.name) for rule in rules
    ]
    return array_compact(array(*failed))
