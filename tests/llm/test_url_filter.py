"""Tests for URL rules on handwritten cases and character n-gram models against a reference."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random
from statistics import mean

import pytest

from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, generate_words
from tillhouse.llm.queries import URL_RULES, url_filter
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    MIN_CONTEXT_COUNT,
    NGRAM_ORDER,
    UNSEEN_CHAR_PROBABILITY,
    classify_urls,
    build_rules_df,
)

# Synthetic URLs, each with its expected host, path and matching rule.
URL_EXAMPLES = [
    (
        "https://WWW.Example.COM/en/A?x=/",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    (
        "http://awww.example.com/en/1#top",
        "awww.example.com",
        "/en/1",
        "example.com/en/",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
    ("x://net/es/\n😀://y", "net", "/es/\n😀://y", "net/es/"),
    ("http://example.com?/en/", "example.com", "", None),
    ("http://example.com:80/", "example.com:80", "/", None),
    ("http://É.example.net/fr", "É.example.net", "/fr", None),
    (
        "http://example.net/fr/" + "a" * 300_000,
        "example.net",
        "/fr/" + "a" * 300_000,
        "net/fr/",
    ),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def run_url_filter(spark, rows, rules=URL_RULES):
    pages = add_conflicting_columns(make_df(spark, rows, "page_id long, url string"))
    return classify_urls(pages, build_rules_df(spark, rules))


def test_longest_matching_rule_takes_precedence(spark):
    rows = [
        *enumerate(url for url, *_ in URL_EXAMPLES),
        (None, URL_EXAMPLES[0][0]),
        (None, URL_EXAMPLES[0][0]),
    ]
    actual = collect_sorted_rows(run_url_filter(spark, rows))
    assert [row[1:4] for row in actual] == [
        row[1:] for row in (*URL_EXAMPLES, URL_EXAMPLES[0], URL_EXAMPLES[0])
    ]
    verdicts = {host + path: verdict for verdict, host, path in URL_RULES}
    for *_, rule, verdict, _, allow_prob in actual:
        assert verdict == (
            verdicts[rule] if rule else ALLOW if allow_prob >= 0.5 else BLOCK
        )


def char_ngrams(url):
    padded = "\x02" * NGRAM_ORDER + url + "\x03"
    return [
        (padded[n : n + NGRAM_ORDER], padded[n + NGRAM_ORDER])
        for n in range(len(url) + 1)
    ]


def fit_reference_model(urls):
    next_char_counts = defaultdict(Counter)
    for context, character in (
        ngram for url in set(urls) for ngram in char_ngrams(url)
    ):
        for start in range(NGRAM_ORDER + 1):
            next_char_counts[context[start:]][character] += 1

    def log_prob(context, character):
        prob = UNSEEN_CHAR_PROBABILITY
        for counts in (
            next_char_counts[context[start:]] for start in range(NGRAM_ORDER, -1, -1)
        ):
            if counts.total() >= MIN_CONTEXT_COUNT:
                prob = (counts[character] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    return lambda url: mean(log_prob(*ngram) for ngram in char_ngrams(url))


def test_unmatched_urls_are_classified_by_ngram_models(spark):
    rng = Random(1)
    syllables = {ALLOW: "news wiki é 😀".split(), BLOCK: "win 777 -- $".split()}

    def generate_url(label, domain):
        site, page = generate_words(rng, 2, syllables[label])
        return f"http://{site}.{domain}/{page}"

    training_urls = {ALLOW: [generate_url(ALLOW, "a.test") for _ in range(150)]}
    training_urls[BLOCK] = [generate_url(BLOCK, "b.test") for _ in range(80)]
    labels = [ALLOW, BLOCK] * 20
    urls = (
        [generate_url(label, "c.test") for label in labels]
        + training_urls[ALLOW]
        + training_urls[BLOCK] * 2
    )
    rules = [(ALLOW, "a.test", "/"), (BLOCK, "b.test", "")]
    actual = sorted(run_url_filter(spark, enumerate(urls), rules).collect())

    allow_model = fit_reference_model(training_urls[ALLOW])
    block_model = fit_reference_model(training_urls[BLOCK])
    expected_log_ratios = [allow_model(url) - block_model(url) for url in urls]
    assert [row.log_ratio for row in actual] == pytest.approx(expected_log_ratios)
    assert [(row.rule, row.verdict) for row in actual[:40]] == [
        (None, label) for label in labels
    ]
    assert mean(row.allow_chance for row in actual[:40:2]) > 0.95


@pytest.mark.parametrize("rows", [[], [(1, "http://example.org/")]])
def test_allows_all_urls_without_training_examples(spark, rows):
    assert collect_sorted_rows(run_url_filter(spark, rows, []), "verdict") == [
        (ALLOW,)
    ] * len(rows)


def test_url_filter_query_classifies_every_page(spark, data_root):
    actual = collect_sorted_rows(
        url_filter(spark, str(data_root / "sf0.01")), "page_id", "verdict"
    )
    pages = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
    assert [row[:1] for row in actual] == collect_sorted_rows(pages, "page_id")
    assert {verdict for _, verdict in actual} == {ALLOW, BLOCK}
