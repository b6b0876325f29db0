"""URL filtering by host and path rules, falling back to character n-gram models for URLs that match no rule.

One Markov model is trained on allowed URLs and one on blocked URLs. Each predicts a character from the longest
sufficiently frequent context, interpolated with the shorter ones (Witten and Bell, "The Zero-Frequency Problem",
1991). A URL's score is the per-character log-likelihood ratio of the two models. Everything uses the DataFrame API,
and the models are stored as tables, so they can scale with the data.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    left,
    length,
    lit,
    log,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from marginloom.llm.columns import (
    column,
    columns_except,
    clean_text_column,
    unique_column_name,
    with_struct_fields,
)
from marginloom.llm.skew import skew_lookup_join
from marginloom.operators.staging import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_NUM_CODE_POINTS = 0x110000
_HOLDOUT_MODULUS = 5
_SCORE_STEP = 0.001
_MAX_HOT_NGRAMS = 100_000


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """The n-gram counts of both models, the maximum n-gram order, and the score above which a URL is blocked."""

    counts: DataFrame
    order: int
    threshold: float


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Classify each URL by its matching rule, falling back to models trained on the URLs that match a rule.

    Adds ``verdict`` and the columns from ``match_rules`` and ``score_urls``.
    """
    matched = match_rules(pages, rules, url_col)
    scored = score_urls(
        matched, fit_url_model(matched, "rule_verdict", url_col=url_col), url_col
    )
    return scored.withColumn("verdict", coalesce("rule_verdict", "model_verdict"))


def match_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (its host plus path) and ``rule_verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to the next ``?`` or ``#``. Both are empty for a null URL or one without ``://``. The longest matching rule
    takes precedence, with ties broken by longer host, then block over allow. If no rule matches, ``rule`` and
    ``rule_verdict`` are null.
    """
    url = clean_text_column(url_col)
    url_parts = struct(
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("rule_verdict"),
            ),
        )
        for rule in ranked_rules
    ]
    no_match = lit(None).cast("struct<rule:string,rule_verdict:string>")
    return with_struct_fields(
        with_struct_fields(pages, url_parts), coalesce(*match_exprs, no_match)
    )


def fit_url_model(
    labelled_urls: DataFrame,
    verdict_col: str = "verdict",
    *,
    order: int = 5,
    min_context_count: int = 3,
    max_false_blocks: float = 0.01,
    url_col: str = "url",
) -> UrlModel:
    """Fit both models by counting n-grams up to ``order`` in the distinct URLs labelled allow or block.

    A context seen fewer than ``min_context_count`` times by a model backs off to its shorter suffix. A fifth of the
    allowed URLs is held out for calibration. The threshold, at least 0, is the quantile of their scores that limits the
    false positive rate on new URLs from the same distribution to ``max_false_blocks``. If the holdout set is too small
    to guarantee that, or either verdict has no training examples, nothing is blocked.
    """
    examples = labelled_urls.select(
        _normalize_url(url_col).alias("url"), column(verdict_col).alias("verdict")
    )
    examples = stage(
        examples.filter(col("verdict").isin(ALLOW, BLOCK)).distinct(), "judged_urls"
    )
    is_holdout = (col("verdict") == ALLOW) & (
        pmod(xxhash64("url"), _HOLDOUT_MODULUS) == 0
    )
    counts = stage(
        _count_ngrams(examples.filter(~is_holdout), order, min_context_count),
        "url_grams",
    )
    if examples.filter(~is_holdout).select("verdict").distinct().count() < 2:
        return UrlModel(counts, order, math.inf)

    # Safe to collect: scores are mean log ratios of counts, so the histogram has only thousands of bins at any scale.
    scores = _compute_url_scores(
        examples.filter(is_holdout).select("url"), counts, order
    )
    histogram = (
        scores.groupBy(ceil(greatest("score", lit(0.0)) / _SCORE_STEP))
        .count()
        .collect()
    )
    threshold = math.inf
    false_positive_budget = (
        max_false_blocks * (sum(count for _, count in histogram) + 1) - 1
    )
    for score_bin, count in sorted(histogram, reverse=True):
        if false_positive_budget >= 0:
            threshold = score_bin * _SCORE_STEP
        false_positive_budget -= count
    return UrlModel(counts, order, threshold)


def score_urls(pages: DataFrame, model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add ``url_score`` (higher means more similar to blocked URLs) and ``model_verdict``.

    URLs are ASCII-lowercased and stripped of their scheme before scoring. A null or empty URL scores 0 and is allowed,
    as is a URL whose score equals the threshold. Each distinct URL is scored once.
    """
    join_key, count_col, score_col = (
        unique_column_name(pages, name) for name in ("digest", "copies", "score")
    )
    url = _normalize_url(url_col)
    url_counts = stage(
        pages.groupBy(url.alias("url")).agg(F.count("*").alias("copies")), "urls"
    )
    scores = stage(
        _compute_url_scores(url_counts, model.counts, model.order).toDF(
            join_key, count_col, score_col
        ),
        "url_scores",
    )
    url_score = when(url == "", 0.0).otherwise(col(score_col))
    return skew_lookup_join(
        pages.withColumn(join_key, _url_digest(url)), scores, join_key, count_col
    ).select(
        *columns_except(pages, ["url_score", "model_verdict"]),
        url_score.alias("url_score"),
        when(url_score > model.threshold, BLOCK)
        .otherwise(ALLOW)
        .alias("model_verdict"),
    )


def _count_ngrams(examples: DataFrame, order: int, min_context_count: int) -> DataFrame:
    """Count occurrences (``seen``) and total and distinct next characters for each string and verdict."""
    verdicts = (ALLOW, BLOCK)
    max_order_counts = (
        examples.select("verdict", _explode_ngrams(order).alias("gram"))
        .groupBy("gram")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in verdicts
            )
        )
    )
    ngram_counts = (
        max_order_counts.withColumn(
            "gram", explode(array(*(right("gram", lit(n + 1)) for n in range(order))))
        )
        .groupBy("gram")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in verdicts))
    )
    ngram_and_context = array("gram", _ngram_context(col("gram")))
    exploded_counts = ngram_counts.select(
        *verdicts, posexplode(ngram_and_context).alias("as_context", "string")
    )
    agg_exprs = []
    for verdict in verdicts:
        context_count = F.sum(col(verdict) * col("as_context"))
        agg_exprs += [
            F.sum(col(verdict) * (1 - col("as_context"))).alias(f"{verdict}_seen"),
            when(context_count >= max(min_context_count, 1), context_count).alias(
                f"{verdict}_followers"
            ),
            count_if(col(verdict) * col("as_context") > 0).alias(f"{verdict}_kinds"),
        ]
    return exploded_counts.groupBy("string").agg(*agg_exprs)


def _compute_url_scores(urls: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Replace each distinct ``url`` with its digest and add its ``score``.

    Log ratios are summed as fixed-point integers so that the result does not depend on summation order.
    """
    url_ngrams = (
        urls.select(_url_digest(col("url")).alias("digest"), "*")
        .withColumn("gram", _explode_ngrams(order))
        .drop("url")
    )
    log_ratios = stage(
        _add_log_ratios(
            stage(url_ngrams.groupBy("gram").count(), "used_grams"), counts, order
        ),
        "gram_ratios",
    )
    return (
        skew_lookup_join(url_ngrams, log_ratios, "gram", "count", _MAX_HOT_NGRAMS)
        .groupBy(*url_ngrams.drop("gram").columns)
        .agg((F.sum(floor(col("log_ratio") * 1e9)) / F.count("*") / 1e9).alias("score"))
    )


def _add_log_ratios(ngrams: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Add ``log_ratio``, the block-to-allow log-likelihood ratio of each n-gram's last character given its context."""
    suffixes = [right("gram", lit(n + 1)) for n in range(order)]
    lookup_keys = ngrams.select(
        "*",
        posexplode(array(*suffixes, *map(_ngram_context, suffixes))).alias(
            "slot", "string"
        ),
    )
    # Shorter strings are suffixes of more n-grams, so treat them as the hot keys.
    joined = skew_lookup_join(
        lookup_keys,
        counts.withColumn("brevity", -length("string")),
        "string",
        "brevity",
        _MAX_HOT_NGRAMS,
    )

    def get_count(slot: int, col_name: str) -> Column:
        return F.max(when(col("slot") == slot, col(col_name)))

    def estimate_probability(verdict: str) -> Column:
        estimate = lit(1 / _NUM_CODE_POINTS)
        for n in range(order):
            context_count = get_count(order + n, f"{verdict}_followers")
            n_distinct = get_count(order + n, f"{verdict}_kinds")
            discounted_prob = coalesce(
                get_count(n, f"{verdict}_seen") / (context_count + n_distinct), lit(0.0)
            )
            estimate = (
                discounted_prob
                + coalesce(n_distinct / (context_count + n_distinct), lit(1.0))
                * estimate
            )
        return estimate

    return joined.groupBy(*ngrams.columns).agg(
        log(estimate_probability(BLOCK) / estimate_probability(ALLOW)).alias(
            "log_ratio"
        )
    )


def _explode_ngrams(order: int) -> Column:
    """Explode ``url`` into one row per character and end marker, each with its ``order - 1`` preceding characters."""
    padded = concat(lit(_START * (order - 1)), "url", lit(_END))
    return explode_outer(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))."), 1))


def _url_digest(url: Column) -> Column:
    return unhex(substring(sha2(url, 256), 1, 32))


def _ngram_context(gram: Column) -> Column:
    return left(gram, length(gram) - 1)


def _normalize_url(url_col: str) -> Column:
    return regexp_replace(
        _lower_ascii(clean_text_column(url_col)), "^[a-z][a-z0-9+.-]*://", ""
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
