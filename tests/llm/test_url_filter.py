from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marginloom.llm import jobs
from marginloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_url_model,
    match_rules,
    score_urls,
)
from tests.llm.odd_rows import frame, prose, with_conflicting_columns

# All URLs here are synthetic.
CASES = {
    "https://WWW.Example.ORG/es/5?x=/en/1": (
        "www.example.org",
        "/es/5",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        BLOCK,
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://example.org?to=http://a.com/de/": ("example.org", "", None, None),
    "x://com/de/\n😀": ("com", "/de/\n😀", "com/de/", BLOCK),
    "http://É.com:80/fr/": ("É.com:80", "/fr/", None, None),
    "http://a.com/fr/"
    + "x" * 100_000: ("a.com", "/fr/" + "x" * 100_000, "com/fr/", ALLOW),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def log_likelihood(url: str, examples: list[str], order: int = 5) -> float:
    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        padded = "\x02" * (order - 1) + text + "\x03"
        return [
            (padded[end - order + 1 : end], padded[end])
            for end in range(order - 1, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    total = 0.0
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for start in range(order):
            counts_by_context[context[start:]][character] += 1
    for context, character in extract_ngrams(url):
        probability = 1 / 0x110000
        for counts in (
            counts_by_context[context[start:]] for start in reversed(range(order))
        ):
            if counts.total() >= 3:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    pages = frame(spark, [(url,) for url in [*CASES, *CASES]], "url string")
    pages = with_conflicting_columns(
        pages, "HOST", "rule", "verdict", "score", "copies", "digest", "gram"
    )
    rows = filter_urls(pages, jobs.URL_RULES).collect()
    assert len(rows) == 2 * len(CASES)
    for row in rows:
        assert (row.host, row.path, row.rule, row.rule_verdict) == CASES[row.url]
        assert (
            row.verdict == (row.rule_verdict or row.model_verdict)
            and row.score == "extra"
        )
        assert row.url or (row.url_score, row.verdict) == (0, ALLOW)


def test_block_rule_takes_precedence_on_tie(spark):
    pages = frame(spark, [("http://a.net/",)], "url string")
    assert (
        match_rules(pages, [UrlRule(ALLOW, "net", "/"), UrlRule(BLOCK, "net", "/")])
        .first()
        .rule_verdict
        == BLOCK
    )
    assert match_rules(pages, []).first().rule is None


def test_scores_match_reference_model_and_classify_unseen_urls(spark):
    def make_url(n: int) -> str:
        return f"{prose(n, 1)}.test/{prose(n + 1, 2, 'abcdefg' if n % 2 else 'fgxyzé😀').replace(' ', '-')}/{n}"

    rows = [
        (n, f"HTTP://{make_url(n)}", ALLOW if n % 2 else BLOCK) for n in range(1200)
    ]
    pages = frame(spark, rows, "page_id long, url string, verdict string")
    scored_rows = score_urls(
        pages.filter("page_id >= 1000"), fit_url_model(pages.filter("page_id < 1000"))
    ).collect()
    assert np.mean([row.model_verdict == row.verdict for row in scored_rows]) >= 0.95

    blocked_urls = [make_url(n) for n in range(0, 1000, 2)]
    allowed_urls = [
        make_url(n)
        for n in range(1, 1000, 2)
        if np.uint64(xxh64_intdigest(make_url(n).encode(), 42)).view(np.int64) % 5
    ]
    for row in scored_rows[:6]:
        url = make_url(row.page_id)
        expected = (
            log_likelihood(url, blocked_urls) - log_likelihood(url, allowed_urls)
        ) / (len(url) + 1)
        assert row.url_score == pytest.approx(expected, abs=1e-6)


def test_threshold_is_holdout_quantile_that_limits_false_positive_rate(spark):
    def make_url(n: int) -> str:
        # Every third allowed URL resembles the blocked ones.
        return f"site.test/{prose(n, 3, 'abcdef' if n % 2 and n % 3 else 'defxyz').replace(' ', '-')}"

    pages = frame(
        spark,
        [(make_url(n), ALLOW if n % 2 else BLOCK) for n in range(800)],
        "url string, verdict string",
    )
    model = fit_url_model(pages, max_false_blocks=0.1)
    blocked_urls, allowed_urls = (
        [make_url(n) for n in range(start, 800, 2)] for start in (0, 1)
    )
    holdout_urls = [
        url
        for url in allowed_urls
        if np.uint64(xxh64_intdigest(url.encode(), 42)).view(np.int64) % 5 == 0
    ]
    train_urls = [url for url in allowed_urls if url not in holdout_urls]
    scores = sorted(
        (log_likelihood(url, blocked_urls) - log_likelihood(url, train_urls))
        / (len(url) + 1)
        for url in holdout_urls
    )
    quantile = scores[math.ceil(0.9 * (len(scores) + 1)) - 1]
    assert 0 < quantile <= model.threshold < quantile + 0.011
    blocked_counts = Counter(
        row.verdict
        for row in score_urls(pages, model)
        .filter(f"model_verdict = '{BLOCK}'")
        .collect()
    )
    assert blocked_counts[BLOCK] > 300 and blocked_counts[ALLOW] <= 0.1 * len(
        allowed_urls
    )


def test_job_classifies_every_page(spark, sample_dir):
    rows = jobs.url_verdicts(spark, sample_dir).collect()
    verdicts = {rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES}
    assert len(rows) == 250 and all(
        row.verdict == verdicts[row.rule] for row in rows if row.rule
    )
    assert np.mean([row.verdict == ALLOW for row in rows if not row.rule]) > 0.6


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(frame(spark, [], "url string"), jobs.URL_RULES).collect() == []
