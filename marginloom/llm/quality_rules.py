"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

Each combination of candidate cutoffs defines a null hypothesis: its false rejection rate in a stratum exceeds the
allowed maximum. The hypotheses are tested on labelled documents with an exact binomial test, corrected for the number
of combinations and strata. Only combinations whose null hypothesis is rejected may be used (Angelopoulos et al.,
"Learn then Test", 2021).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    greatest,
    lit,
    struct,
    try_element_at,
    when,
)

from marginloom.llm.columns import (
    column,
    columns_except,
    clean_text_column,
    unique_column_name,
    with_struct_fields,
)
from marginloom.llm.labelled import deduplicate_labels
from marginloom.llm.tasks import make_arrow_udf, ship_library, to_struct_array
from marginloom.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from marginloom.operators.staging import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


class QualityRule(NamedTuple):
    """A rule that rejects documents whose ratio ``part / whole`` exceeds a cutoff.

    ``part`` and ``whole`` name count columns. ``cutoffs`` lists the candidates, most lenient first.
    """

    name: str
    part: str
    whole: str
    cutoffs: tuple[float, ...]

    def measure(self) -> Column:
        """Return the ratio, treating a zero denominator as 1."""
        return col(self.part) / greatest(col(self.whole), lit(1))


RULES = (
    QualityRule(
        "symbols_per_word", "n_symbols", "n_words", (2.0, 1.0, 0.5, 0.25, 0.1, 0.05)
    ),
    QualityRule(
        "duplicate_line_share", "n_dup_lines", "n_lines", (0.9, 0.7, 0.5, 0.3, 0.2)
    ),
    QualityRule("capital_share", "n_capitals", "word_chars", (0.9, 0.7, 0.5, 0.3, 0.2)),
    QualityRule("stutter_share", "n_stutters", "n_words", (0.7, 0.5, 0.3, 0.2, 0.1)),
    QualityRule(
        "mean_word_length", "word_chars", "n_words", (40.0, 20.0, 15.0, 12.0, 10.0)
    ),
)


def add_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``compute_text_statistics`` counts and ``base_failed``, computed on the full text without a shuffle.

    A document fails the base check if it has fewer than ``MIN_WORDS`` words (including null or empty text), or if
    more than ``MAX_REPEATED_PERCENT`` percent of its words are in repeated windows.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = compute_text_statistics(texts)
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        return to_struct_array(
            **counts,
            base_failed=(n_words < MIN_WORDS)
            | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words),
        )

    return_type = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "base_failed boolean"]
    )
    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, compute_metrics, return_type)(
            clean_text_column(text_col)
        ),
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per labelled stratum with its ``cutoffs`` by rule, supporting counts and ``risk_bound``.

    Uses all labelled documents that pass the base check; a positive label means good. If they are a random sample,
    then with probability at least ``1 - error_probability`` the combined rules reject at most ``max_false_rejection``
    of such good documents, simultaneously in all strata. Among the combinations with this guarantee, the one with the
    fewest misclassifications is selected, with ties going to the most lenient. A stratum with too few labels gets no
    cutoffs. Null is treated as its own stratum.

    Each task processes one stratum's histogram, whose size depends only on the rules.
    """
    cutoffs_passed = [
        sum((rule.measure() <= cutoff).cast("int") for cutoff in rule.cutoffs)
        for rule in rules
    ]
    holdout = metrics.filter(~col("base_failed")).select(
        column(id_col).alias("id"),
        column(stratum_col).cast("string").alias("stratum"),
        array(*cutoffs_passed).alias("passed"),
    )
    is_good = col("label") > 0
    histogram = stage(
        holdout.join(deduplicate_labels(labels, id_col, label_col), "id")
        .distinct()
        .groupBy("stratum", "passed")
        .agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad")),
        "rule_histogram",
    )
    error_per_stratum = error_probability / max(
        histogram.select("stratum").distinct().count(), 1
    )

    def calibrate_stratum(stratum_histogram: pa.Table) -> pa.Table:
        return _choose_cutoffs(
            stratum_histogram, rules, max_false_rejection, error_per_stratum
        )

    ship_library(metrics.sparkSession)
    schema = (
        "stratum string, cutoffs map<string,double>, n_good long, good_rejected long, n_bad long, bad_rejected long, "
        "risk_bound double"
    )
    return stage(
        histogram.groupBy("stratum").applyInArrow(calibrate_stratum, schema),
        "rule_cutoffs",
    )


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the ``kept`` and ``failed_rules`` columns.

    A ratio equal to its cutoff passes. Only the base check applies to documents in an unknown stratum.
    """
    calibration_col = unique_column_name(metrics, "calibration")
    stratum_cutoffs = cutoffs.select(
        struct("stratum", "cutoffs").alias(calibration_col)
    )
    joined = metrics.join(
        stratum_cutoffs,
        column(stratum_col).cast("string").eqNullSafe(col(calibration_col)["stratum"]),
        "left",
    )
    cutoff_map = col(calibration_col)["cutoffs"]
    failed_rules = array_compact(
        array(
            *(
                when(
                    rule.measure() > try_element_at(cutoff_map, lit(rule.name)),
                    rule.name,
                )
                for rule in rules
            )
        )
    )
    return joined.select(
        *columns_except(metrics, ["kept", "failed_rules"]),
        (~col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def max_allowed_failures(trials: int, risk: float, error_probability: float) -> int:
    """Return the largest failure count that rejects a failure rate of ``risk`` or more, or -1 if no count does."""
    log_cdf = _binomial_log_cdf(trials, risk, math.floor(trials * risk))
    return int(np.searchsorted(log_cdf, math.log(error_probability), side="right")) - 1


def upper_risk_bound(failures: int, trials: int, error_probability: float) -> float:
    """Return the exact (Clopper-Pearson) upper confidence bound on the failure rate."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        is_rejected = _binomial_log_cdf(trials, middle, failures)[-1] <= math.log(
            error_probability
        )
        low, high = (low, middle) if is_rejected else (middle, high)
    return high


def _binomial_log_cdf(trials: int, rate: float, max_failures: int) -> np.ndarray:
    """Return the binomial log CDF at 0, 1, ... ``max_failures`` failures."""
    failures = np.arange(1, max_failures + 1)
    log_ratios = np.log((trials - failures + 1) / failures * rate / (1 - rate))
    return np.logaddexp.accumulate(
        trials * math.log1p(-rate) + np.concatenate(([0.0], np.cumsum(log_ratios)))
    )


def _choose_cutoffs(
    histogram: pa.Table,
    rules: Sequence[QualityRule],
    risk: float,
    error_probability: float,
) -> pa.Table:
    """Select one stratum's cutoffs by grid search.

    The grid has one axis per rule, where level 0 means no cutoff and level k is the k-th candidate.
    """
    shape = tuple(len(rule.cutoffs) + 1 for rule in rules)
    grid_indices = tuple(np.array(histogram["passed"].to_pylist()).T)

    def count_rejected(counts: np.ndarray) -> np.ndarray:
        accepted = np.zeros(shape, np.int64)
        accepted[grid_indices] = counts
        for axis in range(len(shape)):
            accepted = np.flip(np.flip(accepted, axis).cumsum(axis), axis)
        return counts.sum() - accepted

    good_counts = histogram["good"].to_numpy()
    bad_counts = histogram["bad"].to_numpy()
    n_good = int(good_counts.sum())
    good_rejected = count_rejected(good_counts)
    bad_rejected = count_rejected(bad_counts)

    # Tightening all rules together gives nested tests, which need no multiple-testing correction. They get half of
    # the error budget so that small strata can also be calibrated; the other half is split across the whole grid.
    error_budgets = np.full(shape, error_probability / 2 / math.prod(shape))
    for level in range(max(shape)):
        error_budgets[tuple(min(level, size - 1) for size in shape)] = (
            error_probability / 2
        )
    strictness = np.indices(shape).sum(axis=0)
    is_valid = strictness == 0
    for budget in np.unique(error_budgets):
        is_valid |= (error_budgets == budget) & (
            good_rejected <= max_allowed_failures(n_good, risk, budget)
        )

    ranking = np.lexsort(
        [
            key.ravel()
            for key in (
                strictness,
                good_rejected,
                good_rejected - bad_rejected,
                ~is_valid,
            )
        ]
    )
    best = np.unravel_index(ranking[0], shape)
    cutoffs = [
        (rule.name, rule.cutoffs[level - 1])
        for rule, level in zip(rules, best)
        if level
    ]
    return pa.table(
        {
            "stratum": histogram["stratum"][:1],
            "cutoffs": pa.array([cutoffs], pa.map_(pa.string(), pa.float64())),
            "n_good": [n_good],
            "good_rejected": [good_rejected[best]],
            "n_bad": [bad_counts.sum()],
            "bad_rejected": [bad_rejected[best]],
            "risk_bound": [
                (
                    upper_risk_bound(good_rejected[best], n_good, error_budgets[best])
                    if cutoffs
                    else 0.0
                )
            ],
        }
    )
