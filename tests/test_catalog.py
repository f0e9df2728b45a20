"""Tests for loading catalog tables and persisting catalog objects across sessions."""

import pytest

from tableferry.plans import loading, reporting
from tests.support import (
    row_multiset,
    raw_customer,
    make_raw_order,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("source"),
        legacy_customers=[raw_customer(1), raw_customer(2), raw_customer(2)],
        legacy_orders=[
            make_raw_order(10, 1),
            make_raw_order(10, 2),
            make_raw_order(11, 2),
        ],
    )


def test_load_is_idempotent_for_target_and_reject_tables(spark, source):
    def load_and_snapshot():
        inserted_counts = [
            job(spark, source, "catalog:repeated").count()
            for job in (loading.migrate_customers, loading.migrate_orders)
        ]
        names = (
            "reporting_customers",
            "reporting_orders",
            "rejected_customers",
            "rejected_orders",
        )
        return inserted_counts, [
            row_multiset(spark.newSession().table(f"repeated.{name}")) for name in names
        ]

    inserted_counts, snapshots = load_and_snapshot()
    assert inserted_counts == [1, 1]
    assert [snapshot.total() for snapshot in snapshots] == [1, 1, 2, 2]
    assert load_and_snapshot() == ([0, 0], snapshots)

    loading.create_targets(spark, source, "catalog:repeated")
    assert spark.table("repeated.reporting_orders").isEmpty()
    assert spark.table("repeated.rejected_orders").isEmpty()


def test_upsert_rejects_catalog_target(spark, source):
    with pytest.raises(ValueError, match="in a folder"):
        loading.upsert_orders(spark, source, "catalog:refused")


def test_installed_views_reflect_subsequent_loads(spark, source, tmp_path):
    loading.create_targets(spark, source, str(tmp_path))
    for _ in range(2):
        assert reporting.install_reporting_objects(
            spark, str(tmp_path), "lasting"
        ).isEmpty()
    loading.migrate_customers(spark, source, str(tmp_path))
    query = "SELECT customer_id, lasting.format_phone('2125550101') FROM lasting.customer_summary"
    assert collect_rows(spark.newSession().sql(query)) == [(1, "(212) 555-0101")]
