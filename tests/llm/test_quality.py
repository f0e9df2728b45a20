"""Test quality metrics against plain Python, and cascade verdicts, order and short-circuiting."""

import random
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from tableferry.llm import quality, queries
from tableferry.llm.quality import PROSE_RULES, TOO_SHORT, QualityRule, RuleProfile
from tableferry.plans.crosscheck import get_crosscheck_sql
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import get_executed_plan, read_records, collect_rows


def basic_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_metrics_match_python_reference(spark, tmp_path):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#  \n", k=rng.randrange(300))) for _ in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "x y " * 40_000, *random_texts]
    result = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert [row[1:-1] for row in sorted(collect_rows(result))] == list(
        map(basic_measures, texts)
    )
    assert result.filter("base_failed AND kept").isEmpty()
    assert_no_python_udfs(get_executed_plan(result))


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    words = generate_text(random.Random(2), 100).split()
    lines = [" ".join(words[start : start + 20]) for start in range(0, 100, 20)]
    texts = {
        None: " ".join(words[:50]) + "#" * 5,
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words * 2),
        "short_words": " ".join(map("".join, zip("abcdefghij" * 7, "klmnopq" * 10))),
        "long_words": " ".join(word * 5 for word in words),
        "symbols": " ".join(words[:50]) + "#" * 6,
        "few_letters": " ".join([*words, *map(str, range(1000, 1030))]),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\n".join(f"{line}\nhome\n{line[::-1]}" for line in lines)
        + "\nup" * 15,
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "teasers": "...\n".join(lines),
    }
    docs = documents(spark, texts.values(), kept="x", fields="y")
    for rules in (PROSE_RULES, PROSE_RULES[::-1]):
        verdicts = quality.apply_cascade(docs, rules).orderBy("doc_id")
        actual = verdicts.select("failed_rule", "kept", "fields")
        assert collect_rows(actual) == [(name, name is None, "y") for name in texts]


def test_cascade_short_circuits_after_first_failed_rule(spark):
    raising_rule = QualityRule("trap", lambda _: F.raise_error("evaluated").isNull())
    verdicts = quality.apply_cascade(
        documents(spark, EDGE_CASE_TEXTS), [TOO_SHORT, raising_rule]
    )
    assert set(collect_rows(verdicts.select("failed_rule"))) == {("too_short",)}


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"cheap": 1, "twin": 2, "dear": 50, "idle": 3}
    failures = {
        frozenset({"cheap", "twin"}): 10,
        frozenset({"dear"}): 40,
        frozenset(): 50,
    }
    assert RuleProfile(costs, failures).best_order() == [
        "cheap",
        "dear",
        "twin",
        "idle",
    ]


def test_profile_measures_both_selectivity_and_cost(spark):
    def slow_predicate(get_metric):
        payload = F.repeat(F.lit("x"), get_metric("n_words").cast("int") * 10**6)
        return F.length(F.sha2(payload, 512)) > 0

    rules = [
        QualityRule("slow", slow_predicate),
        QualityRule("never", lambda _: F.lit(False)),
        TOO_SHORT,
    ]
    profile = quality.profile_rules(documents(spark, ["few words"] * 30), rules)
    assert profile.failures == {frozenset({"slow", "too_short"}): 30}
    assert profile.best_order()[0] == "too_short"


def test_verdicts_match_quality_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    kept_by_id = dict(collect_rows(verdicts.select("doc_id", "kept")))
    labels = [
        row for row in read_records(medium_dir, "labels") if row["doc_id"] in kept_by_id
    ]
    assert sum(
        kept_by_id[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_query_matches_crosscheck_sql_on_sample_and_edge_case_texts(
    spark, medium_dir, tmp_path
):
    for data_dir in (
        medium_dir,
        write_corpus(tmp_path, documents=enumerate(EDGE_CASE_TEXTS)),
    ):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
                "documents"
            )
            expected = connection.sql(get_crosscheck_sql("quality_verdicts")).fetchall()
        assert sorted(
            collect_rows(queries.quality_verdicts(spark, data_dir))
        ) == sorted(expected)
