"""Weighted MinHash document fingerprints using consistent weighted sampling.

Each sample selects a term and a quantised level below its weight. Two documents select the same pair with probability
equal to their generalised Jaccard similarity: the sum of per-term minimum weights divided by the sum of the maximums
(Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010). The implementation uses only the
DataFrame API. Samples are minima, so each task partially aggregates them and at most one row per document is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    count_if,
    expr,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marginloom.llm.columns import column, clean_text_column

NUM_SAMPLES = 64

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_QUANTILE_BITS = 12


def fingerprint_texts(
    docs: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``key_cols`` and the ``fingerprint`` of its full text, as an array of 16-bit samples.

    Text is split on ASCII whitespace and terms are weighted by frequency. Null text, or text with no words, gets an
    all-zero fingerprint. Keys may be null or duplicated: every input row produces one output row.
    """
    key_aliases = [f"key{i}" for i in range(len(key_cols))]
    words = regexp_extract_all(clean_text_column(text_col), lit(_WORD_PATTERN), 0)
    hashes = sort_array(transform(words, lambda word: xxhash64(word)))

    # Sorting makes identical words adjacent, so run lengths give the term frequencies without a shuffle.
    run_length = "last - nvl(get(ends, run - 1), -1)"
    terms = (
        docs.select(*map(column, key_cols), hashes)
        .toDF(*key_aliases, "hashes")
        .withColumn(
            "ends",
            expr(
                "array_compact(transform(hashes, (h, i) -> if(h = get(hashes, i + 1), NULL, i)))"
            ),
        )
        .withColumn("content", xxhash64("hashes"))
        .select("*", posexplode_outer("ends").alias("run", "last"))
        .selectExpr(
            *key_aliases,
            "content",
            "run",
            "get(hashes, last) AS term",
            f"{run_length} AS weight",
        )
    )
    row_count = count_if(coalesce("run", lit(0)) == 0).alias("copies")
    return (
        _weighted_minhash(terms, [*key_aliases, "content"], samples, row_count)
        .withColumn("copy", expr("explode(sequence(1, copies))"))
        .select(*key_aliases, "fingerprint")
        .toDF(*key_cols, "fingerprint")
    )


def fingerprint_terms(
    terms: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    term_col: str = "term",
    weight_col: str = "weight",
) -> DataFrame:
    """Compute one ``fingerprint`` per key from term rows with real-valued weights, such as TF-IDF.

    Null terms and null, non-positive or non-finite weights are ignored. Duplicate terms use their maximum weight.
    """
    key_aliases = [f"key{i}" for i in range(len(key_cols))]
    weight = column(weight_col).cast("double")
    is_valid = column(term_col).isNotNull() & (weight < float("inf"))
    hashed_terms = terms.select(
        *map(column, key_cols), xxhash64(column(term_col)), when(is_valid, weight)
    )
    return _weighted_minhash(
        hashed_terms.toDF(*key_aliases, "term", "weight"), key_aliases, samples
    ).toDF(*key_cols, "fingerprint")


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the generalised Jaccard similarity of two fingerprints as the fraction of matching samples."""
    return size(
        F.filter(zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal)
    ) / size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with four digits per sample."""
    digits = transform(
        fingerprint,
        lambda sample: lpad(F.hex(sample.cast("int").bitwiseAND(0xFFFF)), 4, "0"),
    )
    return lower(array_join(digits, ""))


def _weighted_minhash(
    terms: DataFrame, key_cols: Sequence[str], samples: int, *extra_aggs: Column
) -> DataFrame:
    gamma = _gamma_quantiles(terms.sparkSession)
    prepared = terms.withColumns(
        {
            "term": coalesce("term", lit(0)),
            "log_weight": log("weight"),
            "gamma": gamma.select("quantiles").scalar(),
            "log_gamma": gamma.selectExpr("transform(quantiles, x -> ln(x))").scalar(),
        }
    )
    min_hashes = array(*(F.min(expr(_sample_hash_expr(i))) for i in range(samples)))
    labels = expr(
        "transform(fingerprint, bid -> smallint(shiftright(shiftleft(nvl(bid, 0), 48), 48)))"
    )
    return (
        prepared.groupBy(*key_cols)
        .agg(min_hashes.alias("fingerprint"), *extra_aggs)
        .withColumn("fingerprint", labels)
    )


def _sample_hash_expr(sample_index: int) -> str:
    """Build the SQL expression for a term's hash value in one sample.

    The high bits hold the log of Ioffe's ``a`` and the low 16 bits hold a label for (term, level). The gamma variates
    ``r`` and ``c``, the uniform variate ``beta`` and the label come from disjoint bits of a single hash.
    """
    term_hash = f"xxhash64(term, {sample_index})"
    quantile_mask = (1 << _QUANTILE_BITS) - 1
    r = f"gamma[int({term_hash} & {quantile_mask})]"
    log_c = (
        f"log_gamma[int(shiftright({term_hash}, {_QUANTILE_BITS}) & {quantile_mask})]"
    )
    beta = f"(double(shiftright({term_hash}, 24) & {2**24 - 1}) * {2.0**-24!r}D)"
    level = f"floor(log_weight / {r} + {beta})"
    log_a = f"({log_c} - {r} * (double({level}) - {beta} + 1D))"
    return f"shiftleft(floor({log_a} * {2**32}D), 16) | ((shiftright({term_hash}, 48) ^ {level}) & 65535)"


def _gamma_quantiles(spark: SparkSession) -> DataFrame:
    """Build a single-row lookup table of evenly spaced Gamma(2, 1) quantiles using Newton's method.

    A lookup is cheaper than computing logarithms for each variate.
    """
    num_quantiles = 1 << _QUANTILE_BITS
    newton_step = (
        f"x - (x - log1p(x) + log1p(-(i + 0.5D) / {num_quantiles})) * (1 + x) / x"
    )
    quantile = f"aggregate(sequence(1, 30), 2D, (x, _) -> {newton_step})"
    return spark.range(0, 1, 1, 1).selectExpr(
        f"transform(sequence(id, {num_quantiles - 1}), i -> {quantile}) AS quantiles"
    )
