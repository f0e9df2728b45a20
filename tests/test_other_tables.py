"""Tests for the load operators on a string-keyed table and tables linked by foreign keys."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tableferry.functions import parse_amount
from tableferry.operators.loading import LoadConfig, load_new_rows, load_strictly
from tableferry.operators.merging import upsert
from tableferry.operators.refreshes import load_refreshes
from tableferry.operators.relations import audit_relation
from tableferry.plans.loading import migrate_product_sales
from tableferry.plans.sales import SALE_LINES
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import Table, scan_table
from tests.support import frame, collect_rows, write_tables

PRODUCTS = TableSpec(
    "products",
    (
        Field("sku", width=8),
        Field("label", width=10),
        Field("price", "decimal(10,2)"),
        Field("load_date", "timestamp", required=True),
    ),
    key="sku",
)
REJECTS = TableSpec(
    "rejected_products", (Field("sku"), Field("price"), Field("disposition"))
)

LOADS = {
    "load_new_rows": load_new_rows,
    "load_strictly": load_strictly,
    "load_refreshes": lambda source_df, config: load_refreshes([(source_df, config)]),
    "upsert": lambda source_df, config: upsert(
        source_df, config, version="refresh_date"
    ),
}


def make_route(spark, target_dir, mapping):
    return LoadConfig(
        Table(spark, str(target_dir), PRODUCTS),
        mapping,
        Table(spark, str(target_dir), REJECTS),
    )


@pytest.mark.parametrize("load", LOADS)
def test_initial_load_creates_target_table(spark, tmp_path, load):
    records = [
        ("A-1", "Kettle", "$12", date(2025, 7, 2)),
        (None, "Lid", "1", date(2025, 7, 2)),
    ]
    source_df = frame(
        spark, records, "sku string, label string, price string, refresh_date date"
    )
    config = make_route(spark, tmp_path, {"price": parse_amount(F.col("price"))})
    LOADS[load](source_df, config)
    assert collect_rows(config.target.read().drop("load_date")) == [
        ("A-1", "Kettle", 12)
    ]


def test_mapping_cannot_modify_primary_key(spark, tmp_path):
    with pytest.raises(ValueError, match="sku"):
        make_route(spark, tmp_path, {"sku": F.upper("sku")})


def test_rejections_cascade_and_audit_detects_integrity_violations(spark, tmp_path):
    def make_line_item(order_key, part_key, supplier_key):
        return (order_key, part_key, supplier_key, 1, *[None] * 7)

    data_dir = write_tables(
        tmp_path / "data",
        customer=[(1, *[None] * 4)],
        part=[(1, *[None] * 5)],
        supplier=[(1, *[None] * 3)],
        orders=[(1, 1, *[None] * 4), (2, 99, *[None] * 4)],
        lineitem=[
            make_line_item(1, 1, 1),
            make_line_item(2, 1, 1),
            make_line_item(1, 9, None),
            make_line_item(1, None, 1),
        ],
    )
    target_dir = str(tmp_path / "target")
    assert ("lineitem", 4, 1, 2, 0, 1, 1) in collect_rows(
        migrate_product_sales(spark, data_dir, target_dir)
    )
    rejects_df = Table(spark, target_dir, SALE_LINES.rejects).read()
    assert sorted(
        collect_rows(rejects_df.select("disposition", "broken_references"))
    ) == [
        ("null_key", None),
        ("orphan", ["l_orderkey"]),
        ("orphan", ["l_partkey", "l_suppkey"]),
    ]

    line_items_df = scan_table(spark, data_dir, SALE_LINES.source)
    Table(spark, target_dir, SALE_LINES.target).append(
        line_items_df.filter("l_partkey = 1")
    )
    audit = audit_relation(line_items_df, SALE_LINES, target_dir).first()
    assert (audit.bad_keys, audit.bad_references, audit.unaccounted_rows) == (1, 1, -2)
