"""Rule-based URL filtering, with a character-level likelihood-ratio classifier as the fallback.

URLs that match a rule serve as labelled training data. One variable-order Markov model is trained
on the allowed URLs and one on the blocked, and a URL's score is the difference of its per-character
log-likelihoods. Only built-in expressions, joins and aggregations are used.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.expressions import (
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from tableferry.operators.joins import lookup
from tableferry.sources.workspace import materialize

ALLOW, BLOCK = VERDICTS = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# Sum log-likelihoods as fixed-point integers so the result doesn't depend on summation order.
_FIXED_POINT_SCALE = 10**9
_SCORE_STEP = 0.002


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, as in ``example.org/docs/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Count tables for both Markov models, and the score threshold below which a URL is blocked.

    ``grams`` holds per-verdict counts of each n-gram (a context plus its next character).
    ``contexts`` holds per-verdict counts of each context's occurrences (``seen``) and distinct
    next characters (``kinds``).
    """

    grams: DataFrame
    contexts: DataFrame
    max_context: int
    min_support: int
    threshold: float = -math.inf


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties in
    rule length are broken by list order. If no rule matches, rule and verdict are null.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.withColumns({"host": host, "path": path})

    def build_rule_expr(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_match = F.lit(None).cast("struct<rule string, verdict string>")
    return with_struct_fields(
        parsed_df, F.coalesce(*map(build_rule_expr, longest_first), no_match)
    )


def fit_url_model(
    examples: DataFrame, max_context: int = 5, min_support: int = 2, folds: int = 5
) -> UrlModel:
    """Train both Markov models on the rows that have a ``url`` and a ``verdict``.

    A prediction uses the longest context, up to ``max_context`` characters, that its model has
    seen ``min_support`` times, interpolated with all shorter ones by Witten-Bell smoothing. One
    of ``folds`` folds is held out to choose the threshold that minimises the balanced error rate.
    If that fold lacks either verdict, the model allows everything.
    """
    examples = examples.select("url", "verdict").filter(
        F.col("verdict").isin(*VERDICTS)
    )
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(folds)) == 0
    verdict_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    verdict_sums = [F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    url_counts = (
        examples.filter(~is_holdout)
        .groupBy(_normalize_url("url").alias("shape"))
        .agg(*verdict_counts)
    )
    window_counts = (
        url_counts.withColumn("window", _explode_windows(max_context))
        .groupBy("window")
        .agg(*verdict_sums)
    )
    ngrams = window_counts.withColumn("gram", _explode_ngrams(max_context))
    ngram_counts = materialize(ngrams.groupBy("gram").agg(*verdict_sums))
    context_counts = ngram_counts.groupBy(_context().alias("context")).agg(
        *(F.sum(verdict).alias(f"{verdict}_seen") for verdict in VERDICTS),
        *(
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in VERDICTS
        ),
    )
    model = UrlModel(
        ngram_counts, materialize(context_counts), max_context, min_support
    )

    scored_df = score_urls(examples.filter(is_holdout), model)
    histogram = (
        scored_df.groupBy(F.floor(F.col("score") / _SCORE_STEP))
        .agg(*verdict_counts)
        .collect()
    )
    return replace(model, threshold=_find_best_threshold(sorted(histogram)))


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add or replace ``score``, the allow/block log-likelihood ratio in nats per character.

    Case and digit values in ``url`` are ignored, and a null URL is scored as an empty string.
    """
    normalized_urls = pages.select(_normalize_url("url").alias("shape")).distinct()
    # Key the per-character rows by digest to avoid copying a very long URL into each of them.
    hashed_urls = normalized_urls.withColumn("key", _digest("shape"))
    windows = hashed_urls.select(
        "key", _explode_windows(model.max_context).alias("window")
    )
    log_ratios = _compute_log_ratios(windows.select("window").distinct(), model)
    mean_log_ratio = F.sum("log_ratio") / F.count("*") / _FIXED_POINT_SCALE
    join_key = unique_column_name(pages, "key")
    scores = (
        lookup(windows, log_ratios, ["window"])
        .groupBy("key")
        .agg(mean_log_ratio)
        .toDF(join_key, "score")
    )
    keyed_pages = pages.drop("score").withColumn(
        join_key, _digest(_normalize_url("url"))
    )
    return lookup(keyed_pages, scores, [join_key], "left").drop(join_key)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel | None = None
) -> DataFrame:
    """Assign each row the ``verdict`` of its matching rule, falling back to the model.

    Without a ``model``, one is fitted to the rules' verdicts on these pages. The columns of
    ``match_rules`` and ``score_urls`` are added, replacing any of the same names. Duplicate rows
    are kept, equal URLs get equal verdicts, and a score exactly at the threshold is allowed.
    """
    model = model or fit_url_model(match_rules(pages.select("url"), rules))
    predicted_verdict = F.when(F.col("score") < model.threshold, BLOCK).otherwise(ALLOW)
    matched_df = match_rules(score_urls(pages, model), rules)
    return matched_df.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _normalize_url(url_col: str) -> Column:
    """Lower-case A-Z and replace digits with 0, so the models don't overfit to page numbers."""
    from_chars = string.ascii_uppercase + string.digits
    to_chars = string.ascii_lowercase + "0" * 10
    return F.translate(null_to_empty(url_col), from_chars, to_chars)


def _digest(normalized_url: Column | str) -> Column:
    return F.unhex(F.md5(normalized_url))


def _explode_windows(max_context: int) -> Column:
    """Explode ``shape`` into sliding windows ending at each character and at the end marker."""
    padded = F.concat(F.lit(_START * max_context), "shape", F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{max_context + 1}}}))."))
    )


def _explode_ngrams(max_context: int) -> Column:
    """Explode ``window`` into its suffix n-grams, one per context length."""
    return F.explode(
        F.array(*(F.right("window", F.lit(n + 1)) for n in range(max_context + 1)))
    )


def _context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def _compute_log_ratios(windows: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the allow/block log-probability ratio of each ``window``'s last character."""
    ngrams = windows.withColumn("gram", _explode_ngrams(model.max_context))
    counts_df = lookup(
        ngrams.withColumn("context", _context()), model.grams, ["gram"], "left"
    )
    counts_df = lookup(counts_df, model.contexts, ["context"], "left").fillna(0)
    count_cols = [
        f"{verdict}{suffix}"
        for verdict in VERDICTS
        for suffix in ("", "_seen", "_kinds")
    ]
    shortest_first = F.sort_array(
        F.collect_list(F.struct(F.length("gram"), *count_cols))
    )

    def estimate_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            context_count = stats[f"{verdict}_seen"]
            distinct_chars = stats[f"{verdict}_kinds"]
            smoothed = (stats[verdict] + distinct_chars * lower_order_prob) / (
                context_count + distinct_chars
            )
            return F.when(
                context_count >= max(model.min_support, 1), smoothed
            ).otherwise(lower_order_prob)

        return F.aggregate("levels", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

    log_ratio = F.round(
        _FIXED_POINT_SCALE
        * F.log(estimate_probability(ALLOW) / estimate_probability(BLOCK))
    )
    window_stats = counts_df.groupBy("window").agg(shortest_first.alias("levels"))
    return window_stats.select("window", log_ratio.cast("bigint").alias("log_ratio"))


def _find_best_threshold(histogram: Sequence[tuple[int, int, int]]) -> float:
    """Return the threshold minimising balanced error, from ascending (bin, allowed, blocked)."""
    total_allowed, total_blocked = (
        sum(row[column] for row in histogram) for column in (1, 2)
    )
    threshold, gain, best_gain = -math.inf, 0, 0
    for (score_bin, allowed, blocked), (next_bin, _, _) in zip(
        histogram, histogram[1:]
    ):
        gain += blocked * total_allowed - allowed * total_blocked
        if gain > best_gain:
            threshold = _SCORE_STEP * (score_bin + 1 + next_bin) / 2
            best_gain = gain
    return threshold
