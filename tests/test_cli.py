"""Tests for the command-line interface."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableferry.cli import build_parser, main
from tableferry.sources.workspace import (
    freeing_intermediates,
    materialize,
    get_shared_folder,
)
from tests.support import (
    assert_matches_sql,
    raw_customer,
    make_raw_order,
    collect_rows,
    utc,
    write_tables,
)


def parse(*args):
    return build_parser().parse_args(args)


def test_options_are_parsed_as_job_parameter_types():
    assert parse("approx_amount_quantiles", "in", "--ranks", "10", "90").ranks == [
        10,
        90,
    ]
    assert parse("null_profile", "in", "--conf", "a.b=c=d").conf == [("a.b", "c=d")]
    timestamp_args = parse("upsert_orders", "in", "--load-date", "2026-01-02T03:00")
    assert timestamp_args.load_date == utc(2026, 1, 2, 3)
    assert parse("upsert_orders", "in").load_date is None
    date_args = parse("learn_missing_state", "in", "--train-before", "2022-01-01")
    assert date_args.train_before == date(2022, 1, 1)


def test_help_lists_jobs():
    assert "run_migration" in build_parser().format_help()


def test_writes_output_to_result_dir(spark, small_dir, tmp_path):
    assert (
        main(
            ["missing_orders", small_dir, "--result-dir", str(tmp_path / "out")], spark
        )
        == 0
    )
    assert_matches_sql(pq.read_table(tmp_path / "out"), "missing_orders", small_dir)


def list_shared_files(spark):
    return {
        path for path in Path(get_shared_folder(spark)).rglob("*") if path.is_file()
    }


def test_run_cleans_up_only_its_own_intermediates(spark, small_dir, tmp_path):
    existing_df = materialize(spark.range(3))
    files_before = list_shared_files(spark)
    assert (
        main(
            ["row_disposition", small_dir, "--result-dir", str(tmp_path / "out")], spark
        )
        == 0
    )
    assert_matches_sql(pq.read_table(tmp_path / "out"), "row_disposition", small_dir)
    assert list_shared_files(spark) == files_before
    assert existing_df.count() == 3


def test_failure_cleans_up_intermediates_and_exits_scratch_scope(spark):
    files_before = list_shared_files(spark)
    with pytest.raises(OSError), freeing_intermediates(spark):
        materialize(spark.range(3))
        assert list_shared_files(spark) > files_before
        raise OSError("the job was stopped")
    assert list_shared_files(spark) == files_before
    assert "/scratch/" not in materialize(spark.range(3)).inputFiles()[0]


def test_exit_code_reports_validation_and_load_failures(spark, tmp_path):
    target_args = ["--target-dir", str(tmp_path / "target")]
    invalid_dir = write_tables(
        tmp_path / "broken", legacy_customers=[raw_customer(1, "x" * 51)]
    )
    valid_dir = write_tables(tmp_path / "sound", legacy_customers=[raw_customer(1)])
    assert main(["validation_explained", valid_dir], spark) == 1
    assert main(["migrate_customers", invalid_dir, *target_args], spark) == 1
    assert main(["migrate_customers", valid_dir, *target_args], spark) == 0


@pytest.mark.parametrize("in_catalog", [False, True], ids=["folder", "catalog"])
def test_end_to_end_from_legacy_tables_to_reporting_views(spark, tmp_path, in_catalog):
    tables_dir = write_tables(
        tmp_path / "all",
        legacy_customers=[raw_customer(1)],
        legacy_orders=[make_raw_order(10, 1), make_raw_order(11, 99)],
    )
    source_dir = shutil.copytree(
        tables_dir,
        tmp_path / "source",
        ignore=lambda _, names: [n for n in names if "legacy" not in n],
    )
    target = "catalog:by_steps" if in_catalog else str(tmp_path / "target")

    def run_job(job):
        result_dir = str(tmp_path / job)
        options = ["--target-dir", target, "--result-dir", result_dir]
        assert main([job, str(source_dir), *options], spark) == 0
        return sorted(collect_rows(pq.read_table(result_dir)))

    assert run_job("create_targets") == [
        ("customers", 1, 0, 0, 0, 0, 1),
        ("orders", 2, 0, 0, 2, 0, 0),
    ]
    assert [row[0] for row in run_job("migrate_customers")] == [1]
    assert [row[-1] for row in run_job("row_disposition")] == [
        "already_loaded",
        "load",
        "orphan",
    ]
    assert [row[0] for row in run_job("migrate_orders")] == [10]
    assert [row[0] for row in run_job("clean_new_orders")] == [11]
    assert run_job("validation_explained") == [(0, 0, 1, 0, 0, "PASS")]
    assert (
        main(["install_reporting_objects", target, "--namespace", "published"], spark)
        == 0
    )
    query = "SELECT published.proper_case(customer_name), order_id FROM published.order_summary"
    assert collect_rows(spark.newSession().sql(query)) == [("Ada okafor", 10)]
