"""Heuristic quality rules, run as a short-circuit cascade of built-in expressions.

Evaluation stops at the first rule a document fails, so rule order affects the cost but never
whether the document passes. ``order_rules`` profiles each rule on a sample and prioritizes those
with the most rejections per unit of time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.expressions import (
    WORD_PATTERN,
    bind,
    null_to_empty,
    shingle_hashes,
    with_struct_fields,
    extract_words,
)

MetricLookup = Callable[[str], Column]


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_matching_items(items: Column, pattern: str) -> Column:
    return F.size(F.filter(items, lambda item: item.rlike(pattern)))


def _nonblank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_words_in_duplicate_ngrams(bound_words: Column, n: int) -> Column:
    """Count the words covered by any n-gram that occurs more than once in the text."""

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(ngrams, i - 1).hash == ngram.hash) | (
                F.get(ngrams, i + 1).hash == ngram.hash
            )

        starts = F.filter(ngrams, is_duplicate).start
        spans = F.transform(starts, lambda start: F.sequence(start, start + n - 1))
        return F.size(F.array_distinct(F.flatten(spans)))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            bind(F.sort_array(ngrams), count_covered_words),
        ).otherwise(0)

    return bind(shingle_hashes(bound_words, n), count_from_hashes)


# Document metrics available to rules, each computed from the text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: _count_matches(text, "[#*$%&|<>]"),
    "n_lettered_words": lambda text, words: _count_matching_items(words, r"\p{L}"),
    "n_shouted_words": lambda text, words: _count_matching_items(
        words, r"\A\p{Lu}{2}\P{Ll}*+\z"
    ),
    "n_repeat_words": lambda text, words: _count_words_in_duplicate_ngrams(words, 3),
    "n_lines": lambda text, words: F.size(_nonblank_lines(text)),
    "n_dup_lines": lambda text, words: bind(_nonblank_lines(text), _count_duplicates),
    "n_bullet_lines": lambda text, words: _count_matching_items(
        _nonblank_lines(text), r"\A\s*+[-*•]"
    ),
    "n_ellipsis_lines": lambda text, words: _count_matches(
        text, r"(?dm)(?:\.\.\.|…)[ \t\r]*+$"
    ),
}


@dataclass(frozen=True)
class QualityRule:
    """A named rejection rule. ``fails`` receives a function that looks up ``METRICS`` by name."""

    name: str
    fails: Callable[[MetricLookup], Column]


def max_percent_rule(
    name: str, percent: int, numerator: str, denominator: str
) -> QualityRule:
    """Build a rule requiring one metric to be at most a given percentage of another."""
    return QualityRule(
        name, lambda metric: 100 * metric(numerator) > percent * metric(denominator)
    )


def min_percent_rule(
    name: str, percent: int, numerator: str, denominator: str
) -> QualityRule:
    """Build a rule requiring one metric to be at least a given percentage of another."""
    return QualityRule(
        name, lambda metric: 100 * metric(numerator) < percent * metric(denominator)
    )


TOO_SHORT = QualityRule("too_short", lambda metric: metric("n_words") < 50)
REPETITIVE = max_percent_rule("repetitive", 50, "n_repeat_words", "n_words")

# Thresholds for prose with whitespace-delimited words, based on Rae et al. (2021).
PROSE_RULES = (
    TOO_SHORT,
    REPETITIVE,
    min_percent_rule("short_words", 300, "word_chars", "n_words"),
    max_percent_rule("long_words", 1000, "word_chars", "n_words"),
    max_percent_rule("symbols", 10, "n_symbols", "n_words"),
    min_percent_rule("few_letters", 80, "n_lettered_words", "n_words"),
    max_percent_rule("shouting", 50, "n_shouted_words", "n_words"),
    max_percent_rule("repeated_lines", 50, "n_dup_lines", "n_lines"),
    max_percent_rule("bullet_list", 90, "n_bullet_lines", "n_lines"),
    max_percent_rule("teasers", 30, "n_ellipsis_lines", "n_lines"),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: time per rule and document count per set of failed rules."""

    nanoseconds: dict[str, int]
    failures: dict[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order the rule names greedily by rejections per unit of time on the remaining documents."""
        order, remaining = [], self.failures
        candidates = sorted(self.nanoseconds, key=self.nanoseconds.get)
        while candidates:
            rejections_per_ns = [
                sum(count for failed, count in remaining.items() if name in failed)
                / max(self.nanoseconds[name], 1)
                for name in candidates
            ]
            order.append(
                candidates.pop(rejections_per_ns.index(max(rejections_per_ns)))
            )
            remaining = {
                failed: count
                for failed, count in remaining.items()
                if order[-1] not in failed
            }
        return order


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> RuleProfile:
    """Run every rule on about ``sample_size`` documents, timing each with the JVM clock."""

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    def time_rule(rule: QualityRule, metric: MetricLookup) -> Column:
        failed = F.when(rule.fails(metric), rule.name)
        return F.struct(
            nano_time().alias("began"),
            failed.alias("failed"),
            nano_time().alias("ended"),
        )

    sample = docs.select("text").sample(
        min(sample_size / max(docs.count(), 1), 1.0), seed=0
    )
    trials = _bind_metrics(
        report, lambda metric: F.array(*(time_rule(rule, metric) for rule in rules))
    )
    durations = [
        F.expr(f"sum(trials[{i}].ended - trials[{i}].began)") for i in range(len(rules))
    ]
    groups = (
        sample.select(trials.alias("trials"))
        .groupBy(F.array_compact("trials.failed").alias("failed"))
        .agg(F.count("*").alias("documents"), F.array(*durations).alias("times"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(group.times[i] for group in groups)
            for i, rule in enumerate(rules)
        },
        {frozenset(group.failed): group.documents for group in groups},
    )


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> list[QualityRule]:
    """Order the rules to reduce evaluation cost, based on a profile of sampled documents."""
    rules_by_name = {rule.name: rule for rule in rules}
    if not rules or len(rules_by_name) < len(rules):
        raise ValueError("give at least one rule, and each a name of its own")
    return [
        rules_by_name[name]
        for name in profile_rules(docs, rules, report, sample_size).best_order()
    ]


def apply_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the rules in order, adding ``kept`` and the first failure as ``failed_rule``.

    Metrics listed in ``report`` are computed for every row and added as columns; other metrics are
    computed only for rows that reach a rule using them. Existing columns with the same names are
    replaced. Null text is treated as empty, each row is evaluated independently on its full
    ``text``, and a metric exactly at its threshold passes.
    """

    def evaluate_rules(metric: MetricLookup) -> Column:
        first_failure = F.coalesce(
            *(F.when(rule.fails(metric), rule.name) for rule in rules)
        )
        return F.struct(
            *(metric(name).alias(name) for name in report),
            first_failure.alias("failed_rule"),
        )

    evaluated = with_struct_fields(docs, _bind_metrics(report, evaluate_rules))
    return evaluated.withColumn("kept", F.col("failed_rule").isNull())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Order the rules using a sample, then apply them to all rows with ``apply_cascade``.

    The order depends on timings, so ``failed_rule`` may vary between runs for a document that
    fails several rules.
    """
    return apply_cascade(docs, order_rules(docs, rules, report, sample_size), report)


def _bind_metrics(
    report: Sequence[str], body: Callable[[MetricLookup], Column]
) -> Column:
    """Evaluate ``body`` with words and ``report`` metrics precomputed; compute the rest lazily."""
    text = null_to_empty("text")

    def with_words(bound_words: Column) -> Column:
        def compute_metric(name: str) -> Column:
            return METRICS[name](text, bound_words).cast("bigint")

        def with_reported(precomputed: Column) -> Column:
            return body(
                lambda name: (
                    precomputed[report.index(name)]
                    if name in report
                    else compute_metric(name)
                )
            )

        return bind(F.array(*map(compute_metric, report)), with_reported)

    return bind(extract_words(text), with_words)
