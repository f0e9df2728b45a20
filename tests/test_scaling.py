"""Physical plans chosen when tables are too large to broadcast and one key is skewed."""

import itertools
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tableferry.catalog import JOBS
from tableferry.operators.constraints import repeated_key_versions
from tableferry.operators.disposition import plan_load
from tableferry.operators.joins import (
    mark_matches,
    build_key_range_filter,
    rows_with_parent,
    rows_without_parent,
)
from tableferry.operators.ordering import find_missing_ranges, add_running_aggregates
from tableferry.plans import validation
from tableferry.sources.spec import TableSpec
from tableferry.sources.workspace import materialize
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    frame,
    make_loaded_customer,
    make_loaded_order,
    raw_customer,
    make_raw_order,
    collect_rows,
    utc,
    write_tables,
)

SPLIT_JOINS = {
    "mark_matches": lambda df, keys_df: mark_matches(df, keys_df, "key", "found"),
    "rows_with_parent": lambda df, keys_df: rows_with_parent(df, keys_df, "key"),
    "rows_without_parent": lambda df, keys_df: rows_without_parent(df, keys_df, "key"),
    "repeated_key_versions": lambda df, _: repeated_key_versions(df, "key"),
    "plan_load": lambda df, keys_df: plan_load(
        df, keys_df[keys_df.key > 0], TableSpec("any", (), "key")
    ),
}


@pytest.fixture
def like_a_cluster(configure):
    """Configure Spark to plan small test tables as if they were large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.mark.parametrize("operator", SPLIT_JOINS)
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, like_a_cluster, operator
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(30_000, numPartitions=8).select(
        key, F.md5(F.bin("id")).alias("payload")
    )
    joined_df = SPLIT_JOINS[operator](
        skewed_df, skewed_df.select("key").filter("key != 1").distinct()
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(F.xxhash64(*joined_df.columns)))
    )


def test_running_aggregates_carry_across_partitions(spark, like_a_cluster):
    rng = random.Random(5)
    records = [
        (
            rng.choice([1, None, rng.randrange(500)]),
            n,
            rng.choice([None, rng.randint(-9, 999)]),
        )
        for n in range(3000)
    ]
    expected, values_by_group = set(), {}
    for group, position, value in records:
        preceding = values_by_group.setdefault(group, [])
        expected.add(
            (group, position, value, sum(preceding), max(preceding, default=None))
        )
        preceding.extend([] if value is None else [value])
    df = frame(
        spark, rng.sample(records, len(records)), "group int, position int, value int"
    )
    value = F.col("value")
    result_df = add_running_aggregates(
        df, ["position"], {"sum": value}, {"max": value}, group="group"
    )
    assert len(result_df.inputFiles()) > 4
    assert set(collect_rows(result_df)) == expected


def test_missing_ranges_span_partitions(spark, like_a_cluster):
    rng = random.Random(6)
    sparse_keys = {rng.randrange(-(2**63), 2**63) for _ in range(3000)}
    keys = sorted({*sparse_keys, *range(-500, 500, 2), -(2**63), 2**63 - 1})
    loaded_keys = {key for key in keys if rng.random() < (0.5 if key < 0 else 0.001)}
    gaps = (
        list(run)
        for is_loaded, run in itertools.groupby(keys, loaded_keys.__contains__)
        if not is_loaded
    )
    expected_df = frame(spark, [(key,) for key in keys + keys[:99]], "id long")
    target_df = frame(
        spark, [(key,) for key in [*loaded_keys, *range(-499, 500, 2)]], "id long"
    )
    ranges_df = find_missing_ranges(expected_df, target_df, "id")
    assert sorted(collect_rows(ranges_df)) == [
        (run[0], run[-1], len(run)) for run in gaps
    ]


@pytest.mark.parametrize(
    "name", ["rerun_migration", "customer_order_history", "duplicate_orders"]
)
def test_result_is_the_same_without_broadcasts(
    spark, like_a_cluster, awkward_dir, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", ["null_profile", "blank_profile", "cleansing_impact"])
def test_profile_scans_each_table_once(spark, small_dir, name):
    plan = get_executed_plan(JOBS[name](spark, small_dir))
    assert plan.count("FileScan") == 2
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["top_customers_by_state", "sample_orders_for_review"])
def test_rank_limit_is_applied_before_shuffle(spark, small_dir, name):
    lines = get_executed_plan(JOBS[name](spark, small_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_lost_amounts_pushes_down_null_filters(spark, small_dir):
    plan = get_executed_plan(validation.lost_amounts(spark, small_dir))
    assert "IsNull(order_amount)" in plan
    assert "IsNotNull(order_amount)" in plan
    assert "order_status" not in plan


def test_filter_on_lost_amounts_is_pushed_down_to_both_scans(spark, small_dir):
    filtered_df = validation.lost_amounts(spark, small_dir).filter("order_id = 7")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(order_id,7)") == 2


def test_running_aggregates_avoid_single_partition_shuffle(
    spark, like_a_cluster, written_plans
):
    df = spark.range(1000).withColumn("group", F.col("id") % 3)
    result_df = add_running_aggregates(df, ["id"], {"sum": F.col("id")}, group="group")
    assert "SinglePartition" not in "".join(
        [*written_plans, get_executed_plan(result_df)]
    )


def first_join_or_shuffle_per_scan(plans, table_name):
    """Yield the first join or shuffle downstream of each scan of a table, or None if absent."""
    for plan in plans:
        stack = []
        for indent, node in re.findall(r"^([ :+-]*)(.+)$", plan, re.MULTILINE):
            stack = [*stack[: len(indent) // 3], node]
            if "FileScan" in node and re.search(f"/{table_name}[./]", node):
                operators = (line.split()[0] for line in reversed(stack))
                yield next(
                    (op for op in operators if re.search("Join|Exchange", op)), None
                )


@pytest.fixture(scope="module")
def small_refresh_dir(tmp_path_factory):
    refresh_metadata = utc(2025, 7, 1), date(2025, 7, 2)
    return write_tables(
        tmp_path_factory.mktemp("small_refresh"),
        reporting_customers=[make_loaded_customer(n) for n in range(200_000)],
        reporting_orders=[make_loaded_order(n, n) for n in range(200_000)],
        customer_refresh=[(*raw_customer(n), *refresh_metadata) for n in (5, -1)],
        order_refresh=[(*make_raw_order(n, 5), *refresh_metadata) for n in (5, -1)],
    )


@pytest.mark.parametrize(
    "name",
    ["upsert_customers", "upsert_orders", "migrate_refreshes", "stream_migrate_orders"],
)
def test_small_refresh_does_not_shuffle_targets(
    spark, configure, small_refresh_dir, written_plans, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    JOBS[name](spark, small_refresh_dir)
    operators = set(
        first_join_or_shuffle_per_scan(written_plans, "reporting_(customers|orders)")
    )
    assert operators == {None, "BroadcastHashJoin"}


def test_key_range_filter_is_pushed_down_and_keeps_all_matches(spark):
    stored_df = materialize(spark.range(100_000))
    keys_df = frame(spark, [(n,) for n in (None, 3, 4, 99_000)], "id long")
    assert sorted(
        collect_rows(stored_df.filter(build_key_range_filter(keys_df, "id")))
    ) == [(3,), (4,), (99_000,)]
    assert "GreaterThanOrEqual(id,99000)" in get_executed_plan(
        stored_df.filter(build_key_range_filter(keys_df, "id"))
    )
    sparse_df = stored_df.select(F.xxhash64("id").alias("id"))
    assert sparse_df.filter(build_key_range_filter(sparse_df, "id")).count() == 100_000


def test_assessment_profiles_share_one_scan(spark, small_dir, written_plans):
    JOBS["assess_legacy_data"](spark, small_dir)
    assert (
        len(list(first_join_or_shuffle_per_scan(written_plans, "legacy_orders"))) == 2
    )


@pytest.mark.parametrize("name", ["migrate_orders", "row_disposition"])
def test_orders_are_joined_to_customers_once(
    spark, like_a_cluster, small_dir, written_plans, name
):
    plans = [get_executed_plan(JOBS[name](spark, small_dir)), *written_plans]
    order_plans = [plan for plan in plans if "order_id" in plan]
    assert (
        len(list(first_join_or_shuffle_per_scan(order_plans, "reporting_customers")))
        == 1
    )
