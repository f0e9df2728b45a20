"""Full-table jobs bound their task sizes and avoid unnecessary shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tableferry.catalog import JOBS
from tableferry.operators import spreading
from tableferry.operators.joins import find_unmatched_rows, mark_matches
from tableferry.plans.validation.verdicts import customer_findings, order_findings
from tableferry.sources.sizes import is_broadcastable
from tableferry.sources.workspace import materialize
from tests.support import (
    assert_matches_sql,
    row_multiset,
    get_executed_plan,
    frame,
    make_loaded_customer,
    make_loaded_order,
    raw_customer,
    make_raw_order,
    write_tables,
)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write skewed synthetic tables in which one customer has a third of the orders."""
    customer_ids = [n if n % 3 else 0 for n in range(24_000)]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        legacy_customers=[raw_customer(n) for n in (*range(23_000), 22_000)],
        legacy_orders=[
            make_raw_order(n, customer_ids[n]) for n in (*range(24_000), 7, 19_000)
        ],
        reporting_customers=[make_loaded_customer(n) for n in range(20_000)],
        reporting_orders=[make_loaded_order(n, customer_ids[n]) for n in range(18_000)],
    )


@pytest.fixture
def plans_of(spark, configure, busy_dir, written_plans):
    """Run a job on tables too large to broadcast, check its result, and return all its plans."""

    def run_job(name, broadcast_threshold="4k"):
        configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
        assert_matches_sql(materialize(JOBS[name](spark, busy_dir)), name, busy_dir)
        return written_plans

    return run_job


def downstream_operators(plans, pattern):
    """Yield the operators downstream of each plan node matching the pattern, one per line."""
    for plan in plans:
        stack = []
        for indent, node in re.findall(r"^([ :+-]*)(.+)$", plan, re.MULTILINE):
            stack = [*stack[: len(indent) // 3], node]
            if re.search(pattern, node):
                yield "\n".join(reversed(stack[:-1]))


def assert_no_skewed_hash_aggregation(plans, key="order_id"):
    """Assert that no stage joins on customer_id and then groups by a high-cardinality key."""
    stages = [
        ops.split("Exchange")[0]
        for ops in downstream_operators(plans, r"Join \[\S*customer_id")
    ]
    assert stages
    assert not [
        stage for stage in stages if f"keys=[{key}" in stage or f"key=[{key}" in stage
    ]


def assert_raw_text_is_not_shuffled(plans):
    """Assert that only ID columns from the source tables are shuffled."""
    operator_chains = list(
        downstream_operators(plans, r"FileScan \S+ \S*(order_status|email).*/legacy_")
    )
    assert operator_chains
    assert not [ops for ops in operator_chains if "Exchange" in ops]


@pytest.mark.parametrize(
    ("stored", "packed"),
    [
        ([*range(-130, 130, 3), -(2**63), 2**63 - 1, 63, None], True),
        ([*range(-64, 64)], True),
        ([n * 64 for n in range(200)], False),
        ([1, 2, 2], False),
    ],
    ids=["dense", "full_words", "scattered", "repeated"],
)
def test_bitset_packing_preserves_matches(spark, configure, stored, packed):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    probe_keys = [*range(-200, 200), 5, 5, None, -(2**63), 2**63 - 1, 2**63 - 2]
    df = frame(spark, [("x", key) for key in probe_keys], "note string, id long")
    lookup_df = frame(spark, [(key,) for key in stored], "id long")
    marked_df = mark_matches(df, lookup_df, "id", "found", pack=True)
    assert row_multiset(marked_df) == row_multiset(
        mark_matches(df, lookup_df, "id", "found")
    )
    assert ("bit_or" in get_executed_plan(marked_df)) == packed


def test_only_files_within_threshold_are_broadcastable(spark, configure, tmp_path):
    stored_df = materialize(spark.range(10_000), f"{tmp_path}/50% of größe #1")
    assert is_broadcastable(stored_df)
    assert not is_broadcastable(spark.range(10))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1KB"})
    assert not is_broadcastable(stored_df)


def test_skew_aware_aggregate_bounds_partition_size_and_matches_group_by(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 500)
    key = F.expr("CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END")
    skewed_df = spark.range(12_000).withColumn("key", key)
    agg_exprs = F.count("*"), F.sum("id")
    grouped_df = spreading.aggregate_skew_aware(skewed_df, ["key"], *agg_exprs)
    assert row_multiset(grouped_df) == row_multiset(
        skewed_df.groupBy("key").agg(*agg_exprs)
    )
    assert max(row_multiset(grouped_df.select(F.spark_partition_id())).values()) <= 500


@pytest.mark.parametrize("broadcast_limit", ["4k", "-1"])
def test_validation_avoids_skewed_aggregation(plans_of, broadcast_limit):
    assert_no_skewed_hash_aggregation(plans_of("validation_explained", broadcast_limit))


def test_customer_spend_avoids_skewed_aggregation(plans_of):
    assert_no_skewed_hash_aggregation(plans_of("legacy_customer_spend"))


def test_migration_avoids_skewed_aggregation(plans_of):
    assert_no_skewed_hash_aggregation(plans_of("run_migration"))


def test_repair_avoids_skewed_aggregation(plans_of):
    assert_no_skewed_hash_aggregation(plans_of("repair_targets"))


def test_repeated_loads_do_not_shuffle_raw_text(plans_of):
    assert_raw_text_is_not_shuffled(plans_of("rerun_migration"))


def test_validation_does_not_shuffle_raw_text(plans_of):
    assert_raw_text_is_not_shuffled(plans_of("validate_migration"))


@pytest.mark.parametrize("findings", [customer_findings, order_findings])
def test_bitsets_and_joins_produce_same_findings(
    spark, configure, awkward_dir, findings
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    findings_df = findings(spark, awkward_dir)
    assert "bit_or" in get_executed_plan(findings_df)
    bitset_findings = row_multiset(findings_df)
    assert len({row[-1] for row in bitset_findings}) == 4
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert row_multiset(findings(spark, awkward_dir)) == bitset_findings


def test_resumed_load_does_not_shuffle_raw_text(plans_of):
    assert_raw_text_is_not_shuffled(plans_of("resume_migration"))


def test_checksums_avoid_skewed_aggregation(plans_of):
    assert_no_skewed_hash_aggregation(plans_of("order_block_checksums"))


def test_catalog_migration_does_not_shuffle_raw_text(plans_of):
    assert_raw_text_is_not_shuffled(plans_of("migrate_between_databases"))


def test_catalog_migration_stages_raw_rows_unpartitioned(plans_of, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    partition_specs = []

    def parquet_spy(writer, path, **options):
        partition_specs.append(options.get("partitionBy"))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans_of("migrate_between_databases")
    assert partition_specs
    assert not any(partition_specs)


def test_catalog_migration_above_broadcast_threshold_prefilters_before_shuffle(
    plans_of,
):
    plans = plans_of("migrate_between_databases", "1k")
    operator_chains = downstream_operators(
        plans, r"FileScan \S+ \S*(order_status|email).*/legacy_"
    )
    map_stages = [
        ops.split("Exchange")[0] for ops in operator_chains if "Exchange" in ops
    ]
    assert map_stages
    assert all(re.search(r"xxhash64(.|\n)*_bits", ops) for ops in map_stages)


@pytest.mark.parametrize("name", ["row_disposition", "migrate_orders"])
def test_prefiltered_edge_cases_match_reference_sql(
    spark, configure, awkward_dir, written_plans, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "32"})
    assert_matches_sql(materialize(JOBS[name](spark, awkward_dir)), name, awkward_dir)
    assert any(re.search(r"xxhash64\(.*\) & 255", plan) for plan in written_plans)


@pytest.mark.parametrize(
    ("stored", "kind", "sifted"),
    [
        ([*range(-2_000, 2_000, 65), 15, -(2**63), None], "long", True),
        ([*range(-2_000, 2_000, 65)], "int", True),
        ([*(n for n in range(-1_900, 2_000) if n % 61), 2**63 - 1, None], "long", True),
        ([*range(-2_000, 2_000), -(2**63), 2**63 - 1, 2**63 - 2], "long", True),
        ([*range(-2_000, 2_000)], "int", True),
        ([*range(-2_000, 2_000, 2)], "long", False),
        ([*range(-2_000, 2_000), 5], "long", False),
        ([n * 64 for n in range(600)], "long", False),
    ],
    ids=[
        "few",
        "few_narrow",
        "most",
        "all",
        "most_narrow",
        "half",
        "repeated",
        "scattered",
    ],
)
def test_prefiltering_preserves_matches(spark, configure, stored, kind, sifted):
    configure({"spark.sql.autoBroadcastJoinThreshold": "128"})
    probe_keys = [*range(-2_000, 2_000), 5, 5, None, -(2**63), 2**63 - 1, 2**63 - 2]
    df = materialize(
        frame(spark, [("x", key) for key in probe_keys], "note string, id long")
    )
    lookup_df = materialize(frame(spark, [(key,) for key in stored], f"id {kind}"))
    marked_df = mark_matches(df, lookup_df, "id", "found", pack=True, origin=df)
    assert row_multiset(marked_df) == row_multiset(
        mark_matches(df, lookup_df, "id", "found")
    )
    assert ("xxhash64" in get_executed_plan(marked_df)) == sifted
    assert row_multiset(find_unmatched_rows(df, lookup_df, "id")) == row_multiset(
        df.join(lookup_df, "id", "left_anti")
    )


def test_load_history_avoids_skewed_aggregation(plans_of):
    assert_no_skewed_hash_aggregation(plans_of("load_history"))


def test_duplicate_detection_avoids_skewed_aggregation(plans_of):
    assert_no_skewed_hash_aggregation(plans_of("duplicate_orders"), "person_id")


def test_skew_aware_join_splits_hot_key_and_preserves_rows(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 200)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key = F.expr("CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END")
    skewed_df = spark.range(12_000).withColumn("key", key)
    lookup_df = spark.range(9_000).select(
        (F.col("id") % 8_990).alias("key"), F.col("id").alias("n")
    )
    joined_df = spreading.join_skew_aware(skewed_df, lookup_df, "key")
    assert row_multiset(joined_df) == row_multiset(skewed_df.join(lookup_df, "key"))
    assert (
        max(row_multiset(joined_df.select("key", F.spark_partition_id())).values())
        < 3_000
    )
