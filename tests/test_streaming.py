"""Streaming results are independent of micro-batch boundaries, failures and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tableferry import streaming
from tableferry.plans.loading import run_migration
from tableferry.plans.retail import CUSTOMER_REFRESH, ORDER_REFRESH
from tableferry.streaming import changelog, feed
from tableferry.streaming.arrivals import track_late_customers, order_outcomes
from tableferry.streaming.delays import open_delivery_delays, monitor_delays
from tableferry.streaming.totals import open_customer_totals, maintain_totals
from tests.support import (
    assert_matches_sql,
    frame,
    make_loaded_customer,
    make_loaded_order,
    raw_customer,
    make_raw_order,
    collect_rows,
    utc,
    write_tables,
)


def land_records(landing_table, day, *records):
    """Write (raw row, extraction time) pairs to the landing table as a refresh for a day in July."""
    refresh_df = frame(
        landing_table.spark,
        [(*row, ts, None) for row, ts in records],
        landing_table.spec.schema,
    )
    feed.land_refresh(landing_table, refresh_df, date(2025, 7, day))


@pytest.fixture(
    scope="module", params=[changelog.COMPACT_AFTER, 1], ids=["plain", "compacting"]
)
def restarted(spark, awkward_dir, tmp_path_factory, request):
    """Return a future of each stream's result. Each stream fails after writing its second
    micro-batch but before Spark commits it, then restarts with a different batch size.
    """
    original_for_each_trigger = feed.for_each_trigger
    failed_folders = set()

    def for_each_trigger_failing_once(stream, folder, label, apply):
        def apply_then_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            if batch_id == 1 and folder not in failed_folders:
                failed_folders.add(folder)
                raise OSError("the job was stopped")

        return original_for_each_trigger(stream, folder, label, apply_then_fail)

    def run_with_restart(name, folder):
        job = getattr(streaming, name)
        with pytest.raises(StreamingQueryException, match="the job was stopped"):
            job(spark, awkward_dir, folder, refreshes_per_trigger=1)
        return job(spark, awkward_dir, folder, refreshes_per_trigger=3).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(feed, "for_each_trigger", for_each_trigger_failing_once)
        patch.setattr(changelog, "COMPACT_AFTER", request.param)
        return {
            n: pool.submit(run_with_restart, n, str(tmp_path_factory.mktemp(n)))
            for n in streaming.__all__
        }


@pytest.mark.parametrize("name", streaming.__all__)
def test_micro_batch_replay_is_idempotent(restarted, awkward_dir, name):
    assert_matches_sql(restarted[name].result(), name, awkward_dir)


def test_running_totals_are_current_after_each_refresh(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        reporting_customers=[make_loaded_customer(1), make_loaded_customer(2)],
        reporting_orders=[make_loaded_order(10, 1, Decimal(5))],
    )
    job_dir = str(tmp_path / "job")
    landing_table = feed.open_landing_table(spark, job_dir, ORDER_REFRESH)
    totals = open_customer_totals(spark, job_dir)
    query = (
        maintain_totals(landing_table, data_dir, job_dir)
        .trigger(processingTime="0.2 seconds")
        .start()
    )
    try:
        land_records(
            landing_table, 2, (make_raw_order(10, 2, "$7"), utc(2025, 7, 1, 12))
        )
        query.processAllAvailable()
        assert sorted(collect_rows(totals.current())) == [(1, 0, 0), (2, 1, 7)]
        stale_record = (make_raw_order(10, 1, "6"), utc(2025, 7, 1, 6))
        land_records(
            landing_table,
            3,
            stale_record,
            (make_raw_order(11, 1, "n/a"), utc(2025, 7, 2)),
        )
        query.processAllAvailable()
        assert sorted(collect_rows(totals.current())) == [(1, 1, 0), (2, 1, 7)]
    finally:
        query.stop()


def test_late_customer_updates_order_outcome_after_restart(
    spark, empty_dir, tmp_path, crash
):
    job_dir = str(tmp_path)
    orders = feed.open_landing_table(spark, job_dir, ORDER_REFRESH)
    customers = feed.open_landing_table(spark, job_dir, CUSTOMER_REFRESH)
    job = track_late_customers(orders, customers, empty_dir, job_dir)
    outcomes = order_outcomes(spark, job_dir)

    land_records(orders, 2, (make_raw_order(10, 1), utc(2025, 7, 1)))
    feed.run_available_now(job)
    assert outcomes.current().first().outcome == "orphan"

    land_records(customers, 9, (raw_customer(1), utc(2025, 7, 3)))
    crash("order_outcomes")
    with pytest.raises(StreamingQueryException, match="stopped"):
        feed.run_available_now(job)
    feed.run_available_now(job)
    assert collect_rows(outcomes.current()) == [
        (10, 1, utc(2025, 7, 1), utc(2025, 7, 3), "waited")
    ]


def test_refresh_that_lands_a_month_out_of_order_is_counted(spark, tmp_path):
    landing_table = feed.open_landing_table(spark, str(tmp_path), ORDER_REFRESH)
    job = monitor_delays({"orders": landing_table}, str(tmp_path))
    for day in (30, 31, 1):
        land_records(landing_table, day, (make_raw_order(day, 1), utc(2025, 6, 30)))
        feed.run_available_now(job)
    delay_counts = sorted(
        collect_rows(open_delivery_delays(spark, str(tmp_path)).current())
    )
    assert delay_counts == [
        ("orders", date(2025, 7, day), day, 1) for day in (1, 30, 31)
    ]


def test_streaming_load_resets_with_each_migration(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        legacy_customers=[raw_customer(1)],
        order_refresh=[(*make_raw_order(10, 1), utc(2025, 7, 1), date(2025, 7, 2))],
    )
    for _ in range(2):
        run_migration(spark, data_dir, str(tmp_path / "target"))
        inserted_df = streaming.stream_migrate_orders(
            spark, data_dir, str(tmp_path / "target")
        )
        assert collect_rows(inserted_df.select("order_id")) == [(10,)]
