"""Repairs fix incorrect rows, archive replaced rows, and are restartable and idempotent."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tableferry.operators.repairing import archive
from tableferry.plans.loading import repair_targets
from tableferry.plans.retail import ENTITIES, ORDERS
from tableferry.plans.warehouse import Warehouse
from tests.support import (
    PREVIOUS_LOAD_TIME,
    row_multiset,
    make_loaded_customer,
    raw_customer,
    make_raw_order,
    collect_rows,
    utc,
    write_tables,
)

REPAIR_TIME = utc(2026, 1, 1)


def make_stored_order(order_id, customer_id, load_date=PREVIOUS_LOAD_TIME):
    return (
        order_id,
        customer_id,
        date(2021, 7, 1),
        Decimal(10),
        "Completed",
        load_date,
    )


def snapshot_warehouse(warehouse):
    targets = [warehouse.table(entity.target) for entity in ENTITIES]
    reject_tables = [warehouse.table(entity.unusable) for entity in ENTITIES]
    return [
        row_multiset(table.read())
        for table in (*targets, *map(archive, targets), *reject_tables)
    ]


def test_repair_inserts_corrects_and_retires_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        legacy_customers=[raw_customer(1), raw_customer(1)],
        legacy_orders=[
            make_raw_order(*ids) for ids in [(10, 1), (11, 1), (12, 1), (13, 2)]
        ],
        reporting_customers=[make_loaded_customer(1), make_loaded_customer(2)],
        reporting_orders=[
            make_stored_order(*ids) for ids in [(10, 1), (11, 2), (13, 2), (14, 1)]
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "target"))
    assert sorted(
        collect_rows(repair_targets(spark, data_dir, warehouse.folder, REPAIR_TIME))
    ) == [
        ("customers", 2, "retired", None),
        ("orders", 11, "corrected", "customer_id"),
        ("orders", 12, "inserted", None),
        ("orders", 13, "retired", None),
        ("orders", 14, "retired", None),
    ]
    orders = warehouse.table(ORDERS.target)
    repaired_rows = [make_stored_order(n, 1, REPAIR_TIME) for n in (11, 12)]
    assert sorted(collect_rows(orders.read())) == [
        make_stored_order(10, 1),
        *repaired_rows,
    ]
    assert sorted(collect_rows(archive(orders).read())) == [
        (*make_stored_order(11, 2), "corrected"),
        (*make_stored_order(13, 2), "retired"),
        (*make_stored_order(14, 1), "retired"),
    ]
    assert collect_rows(warehouse.table(ORDERS.unusable).read()) == [
        (*make_raw_order(13, 2), "orphan")
    ]
    (verdict_path,) = tmp_path.glob("target/verdict/*")
    assert collect_rows(pq.read_table(verdict_path, columns=["validation_status"])) == [
        ("PASS",)
    ]


def test_repair_is_restartable_and_idempotent(spark, awkward_dir, tmp_path, crash):
    baseline, interrupted = (
        Warehouse(spark, str(tmp_path / name)) for name in ("unbroken", "stopped")
    )
    repair_targets(spark, awkward_dir, baseline.folder, REPAIR_TIME)

    crash("reporting_orders/generation=2")
    with pytest.raises(OSError, match="stopped"):
        repair_targets(spark, awkward_dir, interrupted.folder, REPAIR_TIME)
    repair_targets(spark, awkward_dir, interrupted.folder, REPAIR_TIME)
    assert repair_targets(spark, awkward_dir, interrupted.folder).isEmpty()
    assert snapshot_warehouse(interrupted) == snapshot_warehouse(baseline)
