"""Test URL rules on edge cases, and character models against a reference and held-out URLs."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tableferry.llm import queries, url_filter
from tableferry.llm.corpus import URL_RULES
from tableferry.llm.url_filter import ALLOW, BLOCK, UrlRule
from tests.llm.texts import assert_no_python_udfs, generate_text, write_corpus
from tests.support import get_executed_plan, frame, collect_rows

# All URLs in this module are synthetic.
EDGE_CASE_URLS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.org/es/": ("", "", None),
    "://": ("", "", None),
    "http://example.org": ("example.org", "", None),
    "http://example.org?next=/es/": ("example.org", "", None),
    "HTTP://WWW.Éxample.ORG/ES/#/es/": ("www.Éxample.org", "/ES/", "org/"),
    "http://org/": ("org", "/", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://a.example.org/es/1?q": ("a.example.org", "/es/1", "example.org/es/"),
    "http://example.org/en/19\n🌿": ("example.org", "/en/19\n🌿", "example.org/en/1"),
    "x://a.com/de/http://b.com/fr/": ("a.com", "/de/http://b.com/fr/", "com/de/"),
    "http://a.com:80/fr/": ("a.com:80", "/fr/", None),
    "http://a.com/fr/" + "é" * 50_000: ("a.com", "/fr/" + "é" * 50_000, "com/fr/"),
}


def make_url(rng, domain, is_spam):
    slug = generate_text(rng, 3, "bb" if is_spam else "aa").replace(" ", "-")
    return f"https://{generate_text(rng, 1)}.{domain}/{slug}/{rng.randrange(999)}"


def char_ngrams(url):
    padded = (
        "\x02" * 5
        + re.sub("[0-9]", "0", (url or "").encode().lower().decode())
        + "\x03"
    )
    return [(padded[i - 5 : i], padded[i]) for i in range(5, len(padded))]


def reference_log_likelihoods(training_urls, urls):
    counts_by_context = defaultdict(Counter)
    for context, character in (
        pair for url in training_urls for pair in char_ngrams(url)
    ):
        for start in range(6):
            counts_by_context[context[start:]][character] += 1

    def probability(context, character):
        backoff_prob = probability(context[1:], character) if context else 1 / 256
        counts = counts_by_context[context]
        if counts.total() < 2:
            return backoff_prob
        return (counts[character] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return [
        sum(math.log(probability(*pair)) for pair in char_ngrams(url)) for url in urls
    ]


def test_longest_matching_rule_takes_precedence(spark, tmp_path, written_plans):
    urls = [*EDGE_CASE_URLS] * 2
    result = queries.url_verdicts(spark, write_corpus(tmp_path, pages=enumerate(urls)))
    rows = sorted(collect_rows(result))
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    assert [row[1:4] for row in rows] == [EDGE_CASE_URLS[url] for url in urls]
    assert all(
        row[4] == verdicts[row[3]] if row[3] else row[4] in (ALLOW, BLOCK)
        for row in rows
    )
    assert_no_python_udfs(get_executed_plan(result), *written_plans)


def test_scores_match_reference_markov_model(spark):
    rng = random.Random(1)
    labelled = [
        (make_url(rng, "test", n % 3 == 0), ALLOW if n % 3 else BLOCK)
        for n in range(150)
    ]
    examples = frame(
        spark, [*labelled, *labelled[:9], (None, None)], "url string, verdict string"
    )
    training_rows = collect_rows(
        examples.filter(F.pmod(F.xxhash64("url"), F.lit(5)) != 0)
    )
    urls = [
        *list(EDGE_CASE_URLS)[:-1],
        *(make_url(rng, "test", n % 2) for n in range(20)),
    ]
    allow_scores, block_scores = (
        reference_log_likelihoods(
            [url for url, label in training_rows if label == verdict], urls
        )
        for verdict in (ALLOW, BLOCK)
    )
    records = [(n, url, "x") for n, url in enumerate(urls)]
    pages = frame(spark, records, "key int, url string, score string")
    scored = url_filter.score_urls(pages, url_filter.fit_url_model(examples)).orderBy(
        "key"
    )
    expected = [
        (a - b) / len(char_ngrams(url))
        for a, b, url in zip(allow_scores, block_scores, urls)
    ]
    assert [row.score for row in scored.collect()] == pytest.approx(expected, abs=1e-7)


def test_model_generalises_rules_to_unlisted_hosts(spark):
    rng, records = random.Random(2), []
    rules = [UrlRule(BLOCK if n % 2 else ALLOW, f"site{n}.test") for n in range(4)]
    for n in range(900):
        records.append(
            (make_url(rng, f"site{n % 6}.test", n % 2), BLOCK if n % 2 else ALLOW)
        )
    classified = url_filter.classify_urls(
        frame(spark, records, "url string, truth string"), rules
    )
    unlisted = collect_rows(
        classified.filter("rule IS NULL").select("verdict", "truth")
    )
    assert len(unlisted) == 300
    assert sum(verdict == label for verdict, label in unlisted) >= 0.95 * len(unlisted)


def test_allows_all_urls_without_blocked_examples(spark):
    urls = [(f"http://{n}.{'org' if n % 2 else 'net'}/",) for n in range(40)]
    pages = frame(spark, urls, "url string")
    classified = url_filter.classify_urls(pages, [UrlRule(ALLOW, "org")])
    assert set(collect_rows(classified.select("verdict"))) == {(ALLOW,)}
