"""Test that audits detect injected data errors without false positives."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tableferry.plans import assessment, audit, identity, learning, loading
from tableferry.plans.retail import ORDERS
from tableferry.sources.table import Table
from tests.support import (
    row_multiset,
    make_loaded_customer,
    make_loaded_order,
    raw_customer,
    make_raw_order,
    collect_rows,
    utc,
    write_tables,
)


def test_one_cent_edit_changes_exactly_one_block_checksum(spark, small_dir, tmp_path):
    work_dir = str(tmp_path)
    loading.run_migration(spark, small_dir, work_dir)
    baseline = audit.order_block_checksums(spark, small_dir, work_dir, work_dir)
    assert set(collect_rows(baseline.select("outcome"))) == {("equal",)}
    assert {path.name for path in tmp_path.glob("order_checksums/*/*")} == {
        "source",
        "target",
    }

    orders = Table(spark, work_dir, ORDERS.target)
    edited_id = orders.read().dropna().first().order_id
    delta = F.when(F.col("order_id") == edited_id, Decimal("0.01")).otherwise(0)
    orders.replace(
        orders.read().withColumn("order_amount", F.col("order_amount") + delta)
    )
    mismatches = audit.order_block_checksums(spark, small_dir, work_dir).filter(
        "outcome != 'equal'"
    )
    assert collect_rows(mismatches.select("block_start", "outcome")) == [
        (edited_id & -64, "different")
    ]


def test_only_interrupted_order_load_is_flagged(spark, medium_dir):
    interrupted = audit.load_history(spark, medium_dir).filter("stopped_midway")
    assert collect_rows(interrupted.select("entity", F.to_date("load_date"))) == [
        ("orders", date(2024, 5, 6))
    ]


def test_load_history_expects_only_rows_eligible_at_load_time(spark, tmp_path):
    def make_order(order_id, order_date, customer_id=1):
        return (order_id, customer_id, order_date, "1", "Pending")

    first_load = utc(2024, 1, 1)
    second_load = utc(2024, 2, 1)
    eligible = [
        make_order(1, "2023-12-31"),
        make_order(2, "2024-01-01"),
        make_order(3, "2024-01-20"),
    ]
    ineligible = [
        make_order(4, "2024-02-01"),
        make_order(5, "?"),
        make_order(6, "2024-01-05", customer_id=99),
    ]
    data_dir = write_tables(
        tmp_path,
        legacy_orders=[*eligible, *ineligible, *[make_order(7, "2024-01-05")] * 2],
        reporting_customers=[make_loaded_customer(1)],
        reporting_orders=[
            (*make_loaded_order(1, 1)[:-1], first_load),
            (*make_loaded_order(2, 1)[:-1], second_load),
        ],
    )
    assert sorted(
        collect_rows(audit.load_history(spark, data_dir).filter("entity = 'orders'"))
    ) == [
        ("orders", first_load, 1, 1, 0, False),
        ("orders", second_load, 1, 2, 1, True),
    ]


def test_change_log_lists_only_changes_a_merge_would_apply(spark, tmp_path):
    def make_version(raw_row, hour):
        return (*raw_row, utc(2025, 7, 1, hour), date(2025, 7, 2))

    data_dir = write_tables(
        tmp_path,
        reporting_customers=[make_loaded_customer(1)],
        reporting_orders=[
            (10, 1, date(2021, 7, 1), Decimal(10), "Completed", utc(2024, 1, 1))
        ],
        customer_refresh=[make_version(raw_customer(1, "x" * 51), 1)],
        order_refresh=[
            make_version(make_raw_order(10, 1, "$10"), 1),
            make_version(make_raw_order(10, 99, "11"), 2),
            make_version(make_raw_order(10, 1, "12"), 3),
        ],
    )
    assert collect_rows(audit.refresh_change_log(spark, data_dir)) == [
        ("orders", 10, utc(2025, 7, 1, 3), "order_amount", "10.00", "12.00")
    ]


def test_contact_is_placeholder_only_above_50_distinct_ids(spark, tmp_path):
    customers = [raw_customer(n, email=" None@Shop.test") for n in range(51)]
    customers += [raw_customer(100 + n % 50, phone="000-000-0000") for n in range(60)]
    result = identity.placeholder_contacts(
        spark, write_tables(tmp_path, legacy_customers=customers)
    )
    assert collect_rows(result) == [("none@shop.test", 51, 0)]


def test_each_lenient_parsing_rule_suggests_expected_date(spark, tmp_path):
    repairs = {
        "2021-03-04\t": ("stray_white_space", date(2021, 3, 4)),
        "2021-03-04 23:59:01": ("time_dropped", date(2021, 3, 4)),
        "20211231": ("compact", date(2021, 12, 31)),
        "3/4/49": ("two_digit_year", date(2049, 3, 4)),
        "3/4/50": ("two_digit_year", date(1950, 3, 4)),
        "13/04/2021": ("day_first", date(2021, 4, 13)),
    }
    raw_dates = [*repairs, "2021-03-04", "2021-02-30", "31/31/2021", "soon", None]
    data_dir = write_tables(
        tmp_path, legacy_orders=[(1, 1, raw, None, None) for raw in raw_dates]
    )
    suggested = assessment.suggest_date_repairs(spark, data_dir).drop(
        "entity", "row_key"
    )
    assert row_multiset(suggested) == {
        (raw, *repair): 1 for raw, repair in repairs.items()
    }


def test_flags_are_scored_against_latest_non_null_verdict_per_order(spark, tmp_path):
    normal_orders = [make_loaded_order(n, 1, Decimal("10.25")) for n in range(200)]
    verdicts = [(900, False), (900, True), (900, None), (1, False), (2, True)]
    verdicts += [(901, True), (-1, True)]
    data_dir = write_tables(
        tmp_path,
        reporting_orders=[
            *normal_orders,
            make_loaded_order(900, 1, Decimal(1025)),
            make_loaded_order(901, 1),
        ],
        amount_reviews=[
            (n, *verdict, utc(2025, 3, 1 + n)) for n, verdict in enumerate(verdicts)
        ],
    )
    assert sorted(collect_rows(learning.score_suspect_amounts(spark, data_dir))) == [
        ("lost_decimal_point", 1, 1, 1.0, 0.5),
        ("not_flagged", 2, 1, 0.5, 0.5),
    ]
