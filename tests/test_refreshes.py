"""Test refresh loads against a sequential Python reference model and verify crash recovery."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tableferry.operators.disposition import SKIP_REASONS
from tableferry.operators.refreshes import get_refresh_log
from tableferry.plans import loading
from tableferry.plans.retail import CUSTOMERS, ENTITIES, ORDERS
from tableferry.plans.warehouse import Warehouse
from tableferry.session import settings_applied
from tests.support import (
    make_loaded_customer,
    raw_customer,
    make_raw_order,
    read_records,
    collect_rows,
    utc,
    write_tables,
)


def read_loaded_ids(data_dir):
    return {
        e: {row[e.key] for row in read_records(data_dir, e.target.name)}
        for e in ENTITIES
    }


def read_refreshes_by_date(data_dir, entity):
    rows_by_date = {}
    for row in read_records(data_dir, entity.refresh.name):
        rows_by_date.setdefault(row["refresh_date"], []).append(row)
    return dict(sorted(rows_by_date.items()))


def is_too_long(row):
    email = (row.get("email") or "").strip(" ")
    is_email = "." in email[1:].partition("@")[2][2:-2]
    names = (
        (row.get(column) or "").strip(" ")
        for column in ("first_name", "last_name", "city")
    )
    return max(map(len, names)) > 50 or (is_email and len(email) > 100)


def expected_audit_log(data_dir):
    loaded_ids, log = read_loaded_ids(data_dir), []
    loads = [
        (day, e, batch)
        for e in ENTITIES
        for day, batch in read_refreshes_by_date(data_dir, e).items()
    ]
    for day, entity, batch in sorted(loads, key=lambda load: load[0]):
        keyed_rows = [row for row in batch if row[entity.key] is not None]
        new_rows = [
            row for row in keyed_rows if row[entity.key] not in loaded_ids[entity]
        ]
        non_orphans = [
            row
            for row in new_rows
            if entity is CUSTOMERS or row["customer_id"] in loaded_ids[CUSTOMERS]
        ]
        key_counts = Counter(row[entity.key] for row in non_orphans)
        unique_rows = [row for row in non_orphans if key_counts[row[entity.key]] == 1]
        valid_rows = [row for row in unique_rows if not is_too_long(row)]
        loaded_ids[entity] |= {row[entity.key] for row in valid_rows}
        stage_counts = [
            len(stage)
            for stage in (
                batch,
                keyed_rows,
                new_rows,
                non_orphans,
                unique_rows,
                valid_rows,
                [],
            )
        ]
        disposition_counts = [
            before - after for before, after in zip(stage_counts, stage_counts[1:])
        ]
        log.append(
            (day, entity.name, len(batch), *disposition_counts, len(loaded_ids[entity]))
        )
    return log


def expected_strict_loads(data_dir, entity):
    loaded_ids, log = read_loaded_ids(data_dir), []
    for day, batch in read_refreshes_by_date(data_dir, entity).items():
        new_rows = [
            row for row in batch if row[entity.key] not in loaded_ids[entity] | {None}
        ]
        if entity is ORDERS:
            new_rows = [
                row for row in new_rows if row["customer_id"] in loaded_ids[CUSTOMERS]
            ]
        new_ids = {row[entity.key] for row in new_rows}
        has_null_name = any(
            None in (row.get("first_name", ""), row.get("last_name", ""))
            for row in new_rows
        )
        failed = (
            len(new_ids) < len(new_rows)
            or has_null_name
            or any(map(is_too_long, new_rows))
        )
        if not failed:
            loaded_ids[entity] |= new_ids
        migrated_count = sum(row[entity.key] in loaded_ids[entity] for row in batch)
        rejected_count = len(batch) - migrated_count
        log.append(
            (
                day,
                int(failed),
                len(batch),
                len(loaded_ids[entity]),
                migrated_count,
                rejected_count,
            )
        )
    return log


parametrize_strict_jobs = pytest.mark.parametrize(
    ("entity", "job"),
    [
        (CUSTOMERS, loading.migrate_customers_strict),
        (ORDERS, loading.migrate_orders_strict),
    ],
    ids=["customers", "orders"],
)


@parametrize_strict_jobs
def test_strict_loads_match_reference_model(spark, medium_dir, entity, job):
    result = sorted(collect_rows(job(spark, medium_dir)))
    assert [row[:-1] for row in result] == expected_strict_loads(medium_dir, entity)
    assert {(row[1], row[-1] is None) for row in result} == {(0, True), (1, False)}


@parametrize_strict_jobs
def test_only_new_rows_can_fail_a_strict_load(spark, tmp_path, entity, job):
    ids_by_day = {2: [5, 5, 6], 3: [5, None, None], 4: [5, 5, 6], 5: [None]}
    make_row = (
        raw_customer
        if entity is CUSTOMERS
        else lambda order_id: make_raw_order(order_id, 1, "n/a")
    )
    refresh_rows = [
        (*make_row(key), utc(2025, 7, 1), date(2025, 7, day))
        for day, keys in ids_by_day.items()
        for key in keys
    ]
    tables = {
        "reporting_customers": [make_loaded_customer(1)],
        entity.refresh.name: refresh_rows,
    }
    data_dir = write_tables(tmp_path, **tables)
    result = sorted(collect_rows(job(spark, data_dir)))
    assert [row[1] for row in result] == [1, 0, 0, 0]
    assert [row[:-1] for row in result] == expected_strict_loads(data_dir, entity)


def test_null_refresh_date_fails_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, customer_refresh=[(*raw_customer(1), utc(2025, 7, 1), None)]
    )
    with pytest.raises(PySparkException, match="no refresh_date"):
        loading.migrate_refreshes(spark, data_dir)


def test_interrupted_job_resumes_and_logs_each_load_once(
    spark, awkward_dir, tmp_path, crash
):
    warehouse = Warehouse(spark, str(tmp_path))
    orders_table = warehouse.table(ORDERS.target)

    crash("rejected_customers/.*2025-07-03")
    with pytest.raises(OSError, match="stopped"):
        loading.migrate_refreshes(spark, awkward_dir, warehouse.folder)
    assert get_refresh_log(orders_table).batches() == ["refresh-2025-07-02"]

    crash("reporting_orders_log/.*2025-07-04")
    with pytest.raises(OSError, match="stopped"):
        loading.migrate_refreshes(spark, awkward_dir, warehouse.folder)
    assert "refresh-2025-07-04" in orders_table.batches()
    rows_before_restart = set(collect_rows(orders_table.read()))

    log_df = loading.migrate_refreshes(spark, awkward_dir, warehouse.folder)
    assert sorted(collect_rows(log_df)) == expected_audit_log(awkward_dir)
    assert rows_before_restart < set(collect_rows(orders_table.read()))
    for entity in ENTITIES:
        entries = log_df.filter(log_df.entity == entity.name).collect()
        skip_counts = {
            (e.refresh_date, r, e[r]) for e in entries for r in SKIP_REASONS if e[r]
        }
        rejects_df = warehouse.table(entity.rejects).read()
        assert (
            set(collect_rows(rejects_df.groupBy("refresh_date", "disposition").count()))
            == skip_counts
        )
        assert warehouse.table(entity.target).read().count() == max(
            e.target_count for e in entries
        )


@pytest.mark.parametrize("broadcast_at_run_time", ["-1", "2k"])
def test_orders_match_existing_and_new_customers_in_shuffle_joins(
    spark, tmp_path, broadcast_at_run_time
):
    refresh_metadata = utc(2025, 7, 1), date(2025, 7, 2)
    data_dir = write_tables(
        tmp_path,
        reporting_customers=[make_loaded_customer(n) for n in range(3000)],
        customer_refresh=[
            (*raw_customer(n), *refresh_metadata) for n in range(2500, 4000)
        ],
        order_refresh=[(*make_raw_order(n, n), *refresh_metadata) for n in range(5000)],
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": broadcast_at_run_time,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with settings_applied(spark, settings):
        assert sorted(
            collect_rows(loading.migrate_refreshes(spark, data_dir))
        ) == expected_audit_log(data_dir)
