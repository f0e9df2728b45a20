"""Test budget fitting against brute force, and source mixing against target sizes."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import mixing, queries
from tests.llm.texts import LONG_TEXT, write_corpus
from tests.support import row_multiset, get_executed_plan, frame, collect_rows


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), min_size=1, max_size=5),
    st.data(),
)
def test_knapsack_matches_brute_force_optimum(histogram, data):
    sizes, counts = np.array(list(histogram.items())).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    choices = itertools.product(*(range(count + 1) for count in counts))
    selected = mixing.fit_budget(sizes, counts, budget)
    assert np.all((selected >= 0) & (selected <= counts))
    assert abs(selected @ sizes - budget) == min(
        abs(sizes @ choice - budget) for choice in choices
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(5, 3005)
    counts = np.full(3000, 10**7)
    budget = int(sizes @ counts) // 3 + 1
    selected = mixing.fit_budget(sizes, counts, budget)
    assert selected @ sizes == budget
    assert np.allclose(selected / counts, 1 / 3, atol=0.001)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 900, None: 50, "empty": 0, "unweighted": 7}
    weights = {"a": 5, "b": 2, "c": 1, None: 0.2, "empty": 9, "absent": 3}
    targets = mixing.allocate_budget(sizes, weights, 750, max_repeats=3)
    expected = {"a": 30, "b": 120, "c": 500, None: 100, "empty": 0, "unweighted": 0}
    assert targets == pytest.approx(expected)


def test_mix_meets_targets_despite_skew_from_duplicate_rows(spark):
    rng = random.Random(1)
    sizes = [None, 0, *range(1, 300)]
    records = [
        (n, rng.choice(["a", "b", None]), rng.choice(sizes), "x") for n in range(1500)
    ]
    records += [(7, "a", 20, "y")] * 800 + [(None, "b", 5, None)] * 3
    docs = frame(spark, records, "doc_id long, source string, size int, copies string")
    weights = {"a": 1, "b": 4, None: 1}

    mixed = row_multiset(mixing.mix_sources(docs, weights, budget=240_000))
    size_by_source = Counter()
    input_counts = Counter(records)
    for row, copies in mixed.items():
        size_by_source[row[1]] += copies * (row[2] or 0)
        assert copies <= 3 * input_counts[row]
    assert size_by_source == {"a": 40_000, "b": 160_000, None: 40_000}
    assert 0 < mixed[records[1500]] < 800
    assert (
        row_multiset(mixing.mix_sources(docs.repartition(7), weights, budget=240_000))
        == mixed
    )
    assert (
        row_multiset(mixing.mix_sources(docs, weights, budget=240_000, seed=1)) != mixed
    )


def test_mix_avoids_shuffle_when_doc_ids_are_unique(spark):
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "id % 2 AS source", "1 + id % 7 AS size"
    )
    mixed = mixing.mix_sources(docs, {"0": 3, "1": 1}, budget=2000)
    plan = get_executed_plan(mixed)
    assert "Exchange hashpartitioning" not in plan and "Union" not in plan
    assert sorted(collect_rows(mixed.groupBy("source").sum("size"))) == [
        (0, 1500),
        (1, 500),
    ]


def test_quota_cutoff_within_duplicate_rows_is_exact_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = ["bigint(NULL) AS doc_id", "string(NULL) AS source", "2 AS size"]
    conflicting_columns = [
        f"'x' AS {name}" for name in ("place", "serial", "row", "_slice")
    ]
    docs = spark.range(6000).selectExpr(*columns, *conflicting_columns)
    plan = mixing.plan_mix(docs, {None: 1}, budget=5000)
    plan_rows = collect_rows(plan.selectExpr("*", "spark_partition_id()"))
    base_row = (None, None, 2, "x", "x", "x", "x", 12_000, 5000)
    assert Counter(row[:-1] for row in plan_rows) == {
        (*base_row, 1): 2500,
        (*base_row, 0): 3500,
    }
    assert max(Counter(row[-1] for row in plan_rows).values()) < 3500


def test_query_assigns_weights_in_code_point_order_with_nulls_last(spark, tmp_path):
    sources = ["Z", "a", "\uffff", "🌿", None]
    records = [(n, "two words", None, sources[n % 5]) for n in range(150)]
    records += [(150, None, None, "a"), (151, LONG_TEXT[:-1], None, "Z")]
    result = collect_rows(
        queries.source_mix(spark, write_corpus(tmp_path, documents=records[:-1]))
    )
    for source, target in zip(sources, [100, 40, 20, 100, 40]):
        source_rows = [row for row in result if row[5] == source]
        assert {row[2:4] for row in source_rows} == {(60, target)}
        assert sum(row[4] for row in source_rows) == target

    skewed = queries.source_mix(spark, write_corpus(tmp_path, documents=records))
    assert collect_rows(skewed.filter("doc_id = 151").select("size", "taken")) == [
        (70_000, 70_000)
    ]
