"""End-to-end migration of ten customers and ten orders, small enough to verify by hand."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tableferry.plans import assessment, audit, loading, reporting, validation
from tests.support import collect_rows, write_tables

# Synthetic data with seeded defects, including a duplicate customer and an orphan order.
CUSTOMERS = [
    (
        1,
        "Ada",
        "Okafor",
        "ada@example.com",
        "(212) 555-0101",
        "New Haven",
        "CT",
        "2021-01-11",
    ),
    (
        2,
        "bruno",
        "LIMA",
        "bruno@example.com",
        "213-555-0102",
        "santa fe",
        "NM",
        "01/22/2021",
    ),
    (3, " Chen ", "Wu", "chen@example.com", "3125550103", "Boise", "ID", "2021/02/13"),
    (4, "Dara", "Novak", None, "713.555.0104", "Tulsa", "OK", "24-Feb-2021"),
    (5, "Eli", "Haddad", "eli@example.com", None, "Reno", "NV", "2021-03-05"),
    (
        6,
        "FARAH",
        "khan",
        "farah@example.com",
        "(215) 555-0106",
        "Akron",
        "OH",
        "03/06/2021",
    ),
    (
        7,
        "Ada",
        "Okafor",
        "ada@example.com",
        "(212) 555-0101",
        "New Haven",
        "CT",
        "2021-01-11",
    ),
    (8, "Gus", None, "gus@example.com", "210-555-0108", "El Paso", "TX", "2021-04-18"),
    (9, "  Hana", "Sato", "hana@example.com", "6195550109", "Long Beach", "CA", None),
    (
        10,
        "ivo",
        "petrov",
        "IVO@EXAMPLE.COM",
        "(214) 555-0110",
        "Waco",
        "TX",
        "2021-05-10",
    ),
]
ORDERS = [
    (101, 1, "2021-07-01", "310.25", "Completed"),
    (102, 2, "07/02/2021", "$42.00", "completed"),
    (103, 3, "2021/07/03", "500", "PENDING"),
    (104, 4, "04-Jul-2021", " 18.75 ", "Shipped"),
    (105, 5, None, "64.10", "Completed"),
    (106, 6, "2021-07-06", None, "Cancelled"),
    (107, 7, "2021-07-01", "310.25", "Completed"),
    (108, 9, "07/08/2021", "90.00", "pending"),
    (109, 10, "2021-07-09", "$7", "Shipped"),
    (110, 99, "2021-07-10", "33.00", "Completed"),
]
EXPECTED_OUTCOME = [(10, 10, 0, 10, 9, 1, 1, "PASS", Decimal("1342.35"))]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    return write_tables(source_dir, legacy_customers=CUSTOMERS, legacy_orders=ORDERS)


@pytest.fixture(scope="module")
def target(spark, source, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("target")
    assert (
        collect_rows(
            loading.run_migration(spark, source, str(target_dir), namespace="retail")
        )
        == EXPECTED_OUTCOME
    )
    return target_dir


def test_assessment_counts_seeded_defects(spark, source):
    assert collect_rows(assessment.assess_legacy_data(spark, source)) == [
        (10, 10, 1, 1, 2, 0, 0, 1)
    ]


def test_migration_writes_findings_and_rejects(target):
    (findings_path,) = target.glob("assessment/*/order_findings")
    assert sorted(
        collect_rows(pq.read_table(findings_path, columns=["order_id", "finding"]))
    ) == [
        (102, "invalid_order_amount"),
        (109, "invalid_order_amount"),
        (110, "orphan_order"),
    ]
    rejects = pq.read_table(
        target / "rejected_orders", columns=["order_id", "disposition"]
    )
    assert collect_rows(rejects) == [(110, "orphan")]


def test_validation_passes_with_one_expected_orphan(spark, source, target, tmp_path):
    result_df = validation.validate_migration(spark, source, str(target), str(tmp_path))
    assert collect_rows(result_df) == [(10, 10, 10, 9, 0, 1, "PASS")]
    (findings_path,) = tmp_path.glob("validation/*/order_findings")
    assert collect_rows(
        pq.read_table(findings_path, columns=["order_id", "finding"])
    ) == [(110, "orphan_order")]
    report_df = audit.migration_report(spark, source, str(target))
    assert collect_rows(report_df) == [(10, 10, 0, 10, 9, 1, 1, 1, 0, 0, 0, 0, "PASS")]


def test_newly_loaded_targets_have_no_drift(spark, source, target):
    assert audit.customer_value_drift(spark, source, str(target)).isEmpty()
    assert audit.order_value_drift(spark, source, str(target)).isEmpty()


def test_published_summary(spark, target):
    summary = {
        row[0]: row[1:] for row in collect_rows(spark.table("retail.customer_summary"))
    }
    assert summary[8][:5] == (
        "Gus Unknown",
        "gus@example.com",
        "(210) 555-0108",
        "El paso",
        "TX",
    )
    assert summary[8][-3:] == (0, 0, 0)
    assert summary[6][-3:] == (1, 0, 0)
    assert summary[1] == summary[7]
    assert summary == {
        r[0]: r[1:]
        for r in collect_rows(reporting.customer_summary(spark, str(target)))
    }


def test_failed_run_drops_views_and_next_run_restores_them(
    spark, source, target, tmp_path
):
    overlong_name_row = (11, "x" * 51, "Li", None, None, None, None, None)
    invalid_dir = write_tables(
        tmp_path, legacy_customers=[*CUSTOMERS, overlong_name_row], legacy_orders=ORDERS
    )
    result_df = loading.run_migration(
        spark, invalid_dir, str(target), namespace="retail"
    )
    assert collect_rows(result_df) == [(11, 0, 11, 10, 0, 10, 10, "FAIL", None)]
    assert not spark.catalog.tableExists("retail.order_summary")
    assert list(target.glob("validation/*/customer_findings"))
    assert (
        collect_rows(
            loading.run_migration(spark, source, str(target), namespace="retail")
        )
        == EXPECTED_OUTCOME
    )
