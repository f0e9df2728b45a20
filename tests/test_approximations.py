"""Test that estimates and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableferry.operators.ordering import sample_per_group
from tableferry.operators.sketches import build_key_filter, find_keys_not_in_filter
from tableferry.plans import assessment, audit
from tableferry.plans.crosscheck import expand_sql
from tableferry.sources.workspace import materialize
from tests.support import row_multiset, collect_rows, run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def values(folder, sql):
    return [
        value
        for (value,) in collect_rows(run_sql(folder, expand_sql(sql)))
        if value is not None
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    profile = collect_rows(assessment.approx_distinct_profile(spark, folder))
    assert len(profile) == 13
    for entity, column, value_count, estimate in profile:
        non_null_values = values(folder, f"SELECT {column} FROM legacy_{entity}")
        assert value_count == len(non_null_values)
        assert estimate == pytest.approx(len(set(non_null_values)), rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    source = values(folder, "SELECT order_amount FROM {{typed_orders(legacy_orders)}}")
    target = values(folder, "SELECT order_amount FROM reporting_orders")
    amounts = {"source": sorted(source), "target": sorted(target)}
    quantiles = sorted(collect_rows(audit.approx_amount_quantiles(spark, folder)))
    assert len(quantiles) == 14
    assert quantiles == sorted(quantiles, key=lambda row: (row[0], row[3]))
    for side, percentile, count, amount in quantiles:
        assert count == len(amounts[side])
        min_rank = bisect_left(amounts[side], amount) + 1
        max_rank = bisect_right(amounts[side], amount)
        tolerance = 0.001 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_hitter_customers_are_within_error_bounds(spark, folder):
    exact = Counter(values(folder, "SELECT customer_id FROM legacy_orders"))
    reported = dict(collect_rows(assessment.approx_heavy_customers(spark, folder)))
    n = exact.total()
    assert {customer for customer, count in exact.items() if count >= 0.005 * n} <= set(
        reported
    )
    for customer, estimate in reported.items():
        assert exact[customer] >= 0.004 * n
        assert abs(estimate - exact[customer]) <= 0.001 * n


def test_missing_orders_have_no_false_positives_and_few_false_negatives(spark, folder):
    sql = "SELECT order_id FROM legacy_orders EXCEPT SELECT order_id FROM reporting_orders"
    missing = row_multiset(run_sql(folder, sql))
    reported = row_multiset(audit.approx_missing_orders(spark, folder))
    assert reported <= missing
    assert len(missing - reported) <= max(0.02 * len(missing), 5)


def test_key_filter_is_compact_for_sparse_keys(spark, tmp_path):
    def make_keys(count):
        return spark.range(count).select(F.xxhash64("id").alias("key"))

    key_filter = materialize(
        build_key_filter(make_keys(200_000), "key"), str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 3 * 200_000
    )
    assert (
        99_700
        < find_keys_not_in_filter(make_keys(300_000), "key", key_filter).count()
        <= 100_000
    )


def test_sample_has_exact_group_sizes_and_is_subset_of_input(spark, folder):
    orders = collect_rows(
        run_sql(folder, "SELECT * EXCLUDE (load_date) FROM reporting_orders")
    )
    sizes = Counter(order[-1] for order in orders)
    sample = collect_rows(audit.sample_orders_for_review(spark, folder))
    assert Counter(row[:-1] for row in sample) <= Counter(orders)
    assert Counter(row[-2:] for row in sample) == {
        (s, n): min(n, 100) for s, n in sizes.items()
    }


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    numbers = spark.range(10_000).withColumn("group", F.lit("all"))

    def draw_sample(df, seed):
        return {
            row[0]
            for row in collect_rows(sample_per_group(df, "group", "id", 1000, seed))
        }

    sampled_ids = draw_sample(numbers, seed=1)
    assert sampled_ids == draw_sample(
        numbers.orderBy(F.desc("id")).repartition(3), seed=1
    )
    assert len(sampled_ids & draw_sample(numbers, seed=2)) < 150
    assert all(
        60 < count < 140 for count in Counter(n // 1000 for n in sampled_ids).values()
    )
