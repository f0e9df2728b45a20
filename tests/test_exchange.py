"""Tests for delimited file I/O and the partitioned order lookup layout."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableferry.plans.exchange import (
    ingest_order_export,
    lookup,
    stage_legacy_extract,
    text_files,
)
from tableferry.plans.retail import LEGACY_ORDERS, REPORTING_ORDERS
from tableferry.sources.delimited import parse_lines, read_delimited, write_delimited
from tableferry.sources.table import scan_table
from tests.awkward import STORED_STATUSES
from tests.support import row_multiset, get_executed_plan, frame, collect_rows


def test_delimited_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic text chosen to stress quoting, escaping and encoding.
    tokens = [*"\",\n\r \\a\t\x00#\ufeff'\x1a\u2028🌿", "NULL", "\r\n"]
    rng = random.Random(1)

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        )

    records = [
        (n, None, generate_text(), generate_text(), generate_text())
        for n in range(5000)
    ]
    records += [(None,) * 5, (-1, -1, "x" * 100_000, "", ""), records[0]]
    source_df = frame(spark, records, LEGACY_ORDERS.schema)
    write_delimited(source_df, str(tmp_path / "files"))
    result_df = read_delimited(spark, str(tmp_path / "files"), LEGACY_ORDERS)
    assert row_multiset(result_df) == row_multiset(source_df)
    assert row_multiset(result_df.select("order_amount")) == row_multiset(
        source_df.select("order_amount")
    )


def test_extract_fails_on_swapped_columns(spark, small_dir, monkeypatch):
    def read_with_swapped_columns(spark, path, spec):
        a, b = spec.columns[2:4]
        return read_delimited(spark, path, spec).withColumns({a: F.col(b), b: F.col(a)})

    monkeypatch.setattr(text_files, "read_delimited", read_with_swapped_columns)
    with pytest.raises(text_files.RoundTripError):
        stage_legacy_extract(spark, small_dir)


def test_parse_lines_enforces_strict_grammar(spark):
    malformed = ("malformed", None, None, None, None, None)
    expected = {
        '1,,"", a\\,"x,""y"""': ("parsed", 1, None, "", " a\\", 'x,"y"'),
        '"-1","2",,,': ("parsed", -1, 2, None, None, None),
        '1,2,,,"' + '""' * 50_000 + '"': ("parsed", 1, 2, None, None, '"' * 50_000),
        '1,"",a,b,c': malformed,
        ",2,a,b,c": malformed,
        '1,2,a,b,"c': malformed,
        '1,2,a"a,b,c': malformed,
        "1,2,a,b": malformed,
        "9223372036854775808,2,a,b,c": malformed,
        None: malformed,
    }
    lines_df = frame(spark, [(line,) for line in expected], "line string")
    assert {
        row[0]: row[1:]
        for row in collect_rows(parse_lines(lines_df, "line", LEGACY_ORDERS))
    } == expected


def test_ingest_writes_parsed_rows_and_quarantines_malformed_rows(
    spark, awkward_dir, tmp_path
):
    outcome_counts = row_multiset(
        ingest_order_export(spark, awkward_dir, str(tmp_path)).select("outcome")
    )
    (output_dir,) = (tmp_path / "order_export").iterdir()
    assert (
        scan_table(spark, str(output_dir), LEGACY_ORDERS).count()
        == outcome_counts["parsed",]
        > 0
    )
    quarantined_rows = row_multiset(pq.read_table(output_dir / "quarantine"))
    assert quarantined_rows.total() == outcome_counts["malformed",] > 0
    assert quarantined_rows <= row_multiset(
        pq.read_table(f"{awkward_dir}/order_export.parquet")
    )


def test_status_lookup_uses_partition_pruning(spark, awkward_dir, tmp_path):
    orders_df = scan_table(spark, awkward_dir, REPORTING_ORDERS)
    path = tmp_path / "orders"
    lookup.write_for_lookup(orders_df, str(path))
    assert len(list(path.glob("status_folder=*"))) == len(STORED_STATUSES)
    for status in STORED_STATUSES:
        result_df = lookup.read_orders_by_status(spark, str(path), status)
        assert row_multiset(result_df) == row_multiset(
            orders_df.filter(F.col("order_status").eqNullSafe(status))
        )
        assert "PartitionFilters: [isnotnull(status_folder" in get_executed_plan(
            result_df
        )


def test_row_group_stats_allow_data_skipping_by_customer(
    spark, large_dir, tmp_path, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    )
    orders_df = scan_table(spark, large_dir, REPORTING_ORDERS)
    path = tmp_path / "orders"
    lookup.write_for_lookup(orders_df, str(path))
    customer_id = orders_df.agg(F.percentile_approx("customer_id", 0.6)).first()[0]
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in path.glob("*/*.parquet")
    ]
    group_stats = [(group.column(1).statistics, group.num_rows) for group in row_groups]
    assert (
        sum(n for stats, n in group_stats if stats.min <= customer_id <= stats.max)
        < orders_df.count() / 5
    )
    expected_df = orders_df.filter(F.col("customer_id") == customer_id)
    assert row_multiset(
        lookup.read_orders_by_customer(spark, str(path), customer_id)
    ) == row_multiset(expected_df)
