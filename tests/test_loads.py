"""Tests for idempotency, failure handling and recovery in loads and upserts."""

import itertools
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableferry.operators.constraints import find_violations
from tableferry.operators.loading import (
    LOAD_LOG,
    load_in_chunks,
    load_new_rows,
    load_strictly,
)
from tableferry.operators.merging import upsert
from tableferry.plans.loading import (
    release_orphan_orders,
    rerun_migration,
    resume_migration,
    upsert_orders,
)
from tableferry.plans.retail import CUSTOMERS, ENTITIES, ORDERS
from tableferry.plans.warehouse import Warehouse
from tableferry.sources import folders
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import StagedWrite, Table, scan_table
from tests.support import (
    PREVIOUS_LOAD_TIME,
    row_multiset,
    frame,
    make_loaded_customer,
    make_loaded_order,
    raw_customer,
    make_raw_order,
    collect_rows,
    utc,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse seeded with customer 1 and its order 10."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for spec, row in (
        (CUSTOMERS.target, make_loaded_customer(1)),
        (ORDERS.target, make_loaded_order(10, 1)),
    ):
        warehouse.table(spec).replace(frame(spark, [row], spec.schema))
    return warehouse


def load(load_fn, warehouse, entity, records):
    return load_fn(
        frame(warehouse.spark, records, entity.source.schema), warehouse.route(entity)
    )


def get_load_counts(result):
    return (
        result.return_code,
        result.source_count,
        result.target_count,
        result.inserted_count,
        result.migrated_count,
        result.rejected_count,
    )


def test_every_row_is_loaded_skipped_or_rejected_with_reason(warehouse):
    id_pairs = [(10, 99), (11, 1), (11, 99), (12, 1), (12, 1), (13, None), (None, 1)]
    result = load(
        load_new_rows, warehouse, ORDERS, [make_raw_order(*pair) for pair in id_pairs]
    )
    assert get_load_counts(result) == (0, 7, 2, 1, 3, 4)
    assert row_multiset(
        warehouse.table(ORDERS.rejects).read().select("order_id", "disposition")
    ) == {
        (11, "orphan"): 1,
        (12, "duplicate_key"): 2,
        (13, "orphan"): 1,
        (None, "null_key"): 1,
    }
    assert collect_rows(warehouse.table(LOAD_LOG).read()) == [
        tuple(result.as_record().values())
    ]


def test_load_does_not_update_existing_rows(warehouse):
    result = load(
        load_new_rows, warehouse, CUSTOMERS, [raw_customer(1, first="Changed")]
    )
    assert get_load_counts(result) == (0, 1, 1, 0, 1, 0)
    assert collect_rows(warehouse.table(CUSTOMERS.target).read()) == [
        make_loaded_customer(1)
    ]


def test_single_length_violation_fails_entire_load(warehouse):
    result = load(
        load_new_rows,
        warehouse,
        CUSTOMERS,
        [raw_customer(2), raw_customer(3, "x" * 51)],
    )
    assert get_load_counts(result) == (1, 2, 1, 0, 0, 2)
    assert "first_name exceeds 50 characters" in result.error_message


def test_orphan_order_loads_after_customer_arrives(warehouse):
    assert (
        load(load_strictly, warehouse, ORDERS, [make_raw_order(11, 2)]).inserted_count
        == 0
    )
    load(load_strictly, warehouse, CUSTOMERS, [raw_customer(2)])
    assert (
        load(load_strictly, warehouse, ORDERS, [make_raw_order(11, 2)]).inserted_count
        == 1
    )


def test_strict_load_fails_on_duplicate_key_unless_duplicate_is_orphan(warehouse):
    duplicate_result = load(
        load_strictly,
        warehouse,
        ORDERS,
        [make_raw_order(n, 1) for n in (10, 11, 12, 12)],
    )
    assert get_load_counts(duplicate_result) == (1, 4, 1, 0, 1, 3)
    assert "primary key" in duplicate_result.error_message
    orphan_result = load(
        load_strictly,
        warehouse,
        ORDERS,
        [make_raw_order(12, 1), make_raw_order(12, 99)],
    )
    assert get_load_counts(orphan_result) == (0, 2, 2, 1, 2, 0)


def test_strict_load_returns_error_code_instead_of_raising(spark, warehouse):
    config = replace(
        warehouse.route(ORDERS), mapping={"order_status": F.col("no_such_column")}
    )
    result = load_strictly(
        frame(spark, [make_raw_order(11, 1)], ORDERS.source.schema), config
    )
    assert result.return_code == 1
    assert config.target.read().count() == 1


def test_strict_load_reports_failure_only_if_target_is_unchanged(
    spark, warehouse, monkeypatch
):
    config, steps_until_failure = warehouse.route(ORDERS), -1

    def maybe_fail():
        nonlocal steps_until_failure
        steps_until_failure -= 1
        if steps_until_failure == 0:
            raise OSError("the disk failed")

    def inject_failure_after(func):
        def wrapper(*args):
            return_value = func(*args)
            maybe_fail()
            return return_value

        return wrapper

    @contextmanager
    def inject_cleanup_failure(*args, temporary_folder=folders.temporary_folder):
        with temporary_folder(*args) as temp_dir:
            yield temp_dir
        maybe_fail()

    failure_points = [
        (Table, "read"),
        (StagedWrite, "write"),
        (StagedWrite, "publish"),
        (type(spark.range(0)), "count"),
    ]
    for cls, name in failure_points:
        monkeypatch.setattr(cls, name, inject_failure_after(getattr(cls, name)))
    monkeypatch.setattr(folders, "temporary_folder", inject_cleanup_failure)

    outcomes = set()
    for failing_step in itertools.count(1):
        steps_until_failure = failing_step
        result = load(
            load_strictly, warehouse, ORDERS, [make_raw_order(100 + failing_step, 1)]
        )
        if steps_until_failure > 0:
            break
        outcomes.add((result.return_code, result.batch_name in config.target.batches()))
    assert outcomes == {(1, False), (0, True)}


def test_rejects_after_rerun_or_restart_match_single_run(spark, awkward_dir, tmp_path):
    def run_and_get_rejects(job, name, **options):
        warehouse = Warehouse(spark, str(tmp_path / name))
        job(spark, awkward_dir, warehouse.folder, **options)
        return [
            row_multiset(warehouse.table(e.rejects).read().drop("load_date"))
            for e in ENTITIES
        ]

    baseline = run_and_get_rejects(rerun_migration, "once", runs=1)
    assert all(max(rejects.values()) > 1 for rejects in baseline)
    assert run_and_get_rejects(rerun_migration, "once", runs=1) == baseline
    assert run_and_get_rejects(resume_migration, "resumed") == baseline


def test_chunked_load_processes_each_row_once(spark, warehouse):
    keys = [None, -(2**63), 10, 20, 20, 30, 2**63 - 1]
    source_df = frame(
        spark, [make_raw_order(key, 1) for key in keys], ORDERS.source.schema
    )
    results = list(load_in_chunks(source_df, warehouse.route(ORDERS), 3))
    assert [result.inserted_count for result in results] == [1, 1, 1]
    assert sum(result.source_count for result in results) == len(keys)


def test_resumed_load_preserves_rows_written_before_interruption(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        legacy_customers=[raw_customer(2)],
        legacy_orders=[make_raw_order(11, 1), make_raw_order(12, 2)],
    )
    assert resume_migration(spark, data_dir, warehouse.folder).count() == 2
    load_dates = dict(
        collect_rows(
            warehouse.table(ORDERS.target).read().select("order_id", "load_date")
        )
    )
    assert PREVIOUS_LOAD_TIME == load_dates[10] < load_dates[11] < load_dates[12]


def test_upsert_is_atomic_and_idempotent(spark, warehouse, tmp_path, crash):
    def make_version(order_id, customer_id, amount, hour):
        return (
            *make_raw_order(order_id, customer_id, amount),
            utc(2025, 7, 1, hour),
            date(2025, 7, 2),
        )

    refresh_rows = [
        make_version(10, 1, "1", 1),
        make_version(10, 1, "2", 2),
        make_version(10, 99, "3", 3),
    ]
    data_dir = write_tables(tmp_path / "data", order_refresh=refresh_rows)
    crash("reporting_orders/generation=2")
    with pytest.raises(OSError, match="stopped"):
        upsert_orders(spark, data_dir, warehouse.folder)
    assert collect_rows(warehouse.table(ORDERS.target).read()) == [
        make_loaded_order(10, 1)
    ]

    expected_row = (10, 1, date(2021, 7, 1), Decimal(2), "Completed", utc(2026, 1, 1))
    for day, action in ((1, "updated"), (2, "kept")):
        result_df = upsert_orders(spark, data_dir, warehouse.folder, utc(2026, 1, day))
        assert collect_rows(result_df) == [(*expected_row, action)]
    rejects_df = (
        warehouse.table(ORDERS.rejects).read().select("order_amount", "disposition")
    )
    assert collect_rows(rejects_df) == [("3", "orphan")]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_incremental_upserts_match_bulk_upsert(spark, awkward_dir, tmp_path, entity):
    refresh_df = scan_table(spark, awkward_dir, entity.refresh)

    def upsert_and_snapshot(name, batches):
        config = Warehouse.open(spark, awkward_dir, str(tmp_path / name)).route(entity)
        for batch_df in batches:
            upsert(batch_df, config, "extracted_at")
        target_df = spark.read.option("mergeSchema", True).parquet(
            config.target.current_path
        )
        assert target_df.drop("batch").columns == entity.target.columns
        return [
            row_multiset(table.read().drop("load_date"))
            for table in (config.target, config.rejects)
        ]

    refresh_dates = sorted(collect_rows(refresh_df.select("refresh_date").distinct()))
    daily_batches = [
        refresh_df.filter(refresh_df.refresh_date == day) for (day,) in refresh_dates
    ]
    assert upsert_and_snapshot("nightly", daily_batches) == upsert_and_snapshot(
        "twice_at_once", [refresh_df, refresh_df]
    )


def test_unreleased_orphans_are_written_with_reason(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        legacy_orders=[
            make_raw_order(*ids) for ids in [(1, 7), (2, 7), (2, 7), (3, 8), (4, None)]
        ],
        customer_refresh=[(*raw_customer(7), utc(2025, 7, 1), date(2025, 7, 2))],
    )
    assert [
        row[0]
        for row in collect_rows(release_orphan_orders(spark, data_dir, str(tmp_path)))
    ] == [1]
    held_df = spark.read.parquet(str(next(tmp_path.glob("orphan_release/*/held"))))
    assert row_multiset(held_df["order_id", "disposition"]) == {
        (2, "duplicate_key"): 2,
        (3, "orphan"): 1,
    }


def test_finds_all_constraint_violation_types_for_custom_table(spark):
    fields = (
        Field("sku"),
        Field("maker", "int"),
        Field("label", width=3, required=True),
    )
    spec = TableSpec("products", fields, key="sku", parent_key="maker")
    makers_df = frame(spark, [(1,)], "maker int")
    valid_rows = [("a", 1, "abc   "), ("b", None, "")]
    assert find_violations(frame(spark, valid_rows, spec.schema), spec, makers_df) == {}
    rows_with_violations = [*valid_rows, ("a", 2, " abc"), (None, 1, None)]
    assert find_violations(
        frame(spark, rows_with_violations, spec.schema), spec, makers_df
    ) == {
        "sku is null": 1,
        "label is null": 1,
        "label exceeds 3 characters": 1,
        "primary key sku is repeated": 1,
        "foreign key maker is unknown": 1,
    }
