"""Count-based and reason-based validation, and their independence from the code they validate."""

import ast
from pathlib import Path

import pytest

from tableferry.operators import reconciliation
from tableferry.plans import validation
from tests.support import (
    row_multiset,
    make_loaded_customer,
    make_loaded_order,
    raw_customer,
    make_raw_order,
    write_tables,
)


@pytest.mark.parametrize(
    ("source_orders", "by_counts", "by_reasons"),
    [
        pytest.param([(10, 1)], "FAIL", "PASS", id="perfect load"),
        pytest.param([(10, 1), (11, 9)], "PASS", "PASS", id="one orphan"),
        pytest.param([(10, 1), (11, 1)], "PASS", "FAIL", id="one order lost"),
        pytest.param(
            [(10, 1), (11, 1), (11, 1), (12, None)], "FAIL", "PASS", id="many rejects"
        ),
        pytest.param(
            [(10, 1), (11, 1), (11, 9)], "FAIL", "FAIL", id="orphan twin is no excuse"
        ),
    ],
)
def test_validation_status_by_counts_and_by_reasons(
    spark, tmp_path, source_orders, by_counts, by_reasons
):
    data_dir = write_tables(
        tmp_path,
        legacy_customers=[raw_customer(1)],
        legacy_orders=[make_raw_order(*ids) for ids in source_orders],
        reporting_customers=[make_loaded_customer(1)],
        reporting_orders=[make_loaded_order(10, 1)],
    )
    assert (
        validation.validate_migration(spark, data_dir).first().validation_status
        == by_counts
    )
    assert (
        validation.validation_explained(spark, data_dir).first().validation_status
        == by_reasons
    )


def test_written_findings_match_individual_checks(spark, awkward_dir, tmp_path):
    validation.validate_migration(spark, awkward_dir, output_dir=str(tmp_path))
    (run_dir,) = (tmp_path / "validation").iterdir()
    checks = {
        ("customer", "missing_customer"): validation.missing_customers,
        ("customer", "lost_email"): validation.lost_emails,
        ("customer", "lost_phone"): validation.lost_phones,
        ("order", "missing_order"): validation.missing_orders,
        ("order", "orphan_order"): validation.rejected_orphans,
        ("order", "lost_amount"): validation.lost_amounts,
    }
    for (entity, finding), check in checks.items():
        findings_df = spark.read.parquet(str(run_dir / f"{entity}_findings"))
        expected = row_multiset(check(spark, awkward_dir).select(f"{entity}_id"))
        assert expected
        assert (
            row_multiset(
                findings_df.filter(findings_df.finding == finding).select(
                    f"{entity}_id"
                )
            )
            == expected
        )


def test_validation_imports_neither_cleansing_nor_loading():
    files = [
        *Path(validation.__file__).parent.glob("*.py"),
        Path(reconciliation.__file__),
    ]
    nodes = (node for file in files for node in ast.walk(ast.parse(file.read_text())))
    imported = {
        p for n in nodes if isinstance(n, ast.ImportFrom) for p in n.module.split(".")
    }
    assert not imported & {"functions", "mapping", "loading", "disposition"}
