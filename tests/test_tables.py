"""Atomic table writes and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import Table, create_table, scan_table
from tableferry.sources.workspace import get_shared_folder, staged
from tests.support import frame, collect_rows

NOTES = TableSpec("notes", (Field("id", "bigint"), Field("note")), key="id")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), NOTES)


def ids(df):
    return sorted(row[0] for row in collect_rows(df))


def test_created_table_is_empty_with_declared_schema(spark, tmp_path):
    table = create_table(spark, str(tmp_path), NOTES)
    parquet_df = spark.read.parquet(table.current_path)
    assert parquet_df.dtypes[:2] == [("id", "bigint"), ("note", "string")]
    table.append(spark.range(2))
    assert ids(create_table(spark, str(tmp_path), NOTES).read()) == [0, 1]
    assert ids(create_table(spark, str(tmp_path), NOTES, replace=True).read()) == []


def test_append_matches_columns_by_name(spark, table):
    table.append(
        frame(spark, [("a", 1, "dropped")], "note string, id int, other string")
    )
    table.append(spark.range(2, 3))
    assert sorted(collect_rows(table.read())) == [(1, "a"), (2, None)]


def test_named_batch_append_is_idempotent(spark, table):
    table.append(spark.range(2), "monday")
    table.append(spark.range(5), "monday")
    table.append(spark.range(7, 8), "007")
    assert ids(table.read()) == [0, 1, 7]
    assert ids(table.read("007")) == [7]


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(2, 3))
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert ids(snapshot_df) == [0, 1]
    assert ids(table.read()) == [10, 11, 12]


def test_superseded_generations_are_listed_and_retained(spark, table):
    for size in (1, 2, 3):
        table.replace(spark.range(size))
    assert [ids(spark.read.parquet(path)) for path in table.superseded_paths()] == [
        [0],
        [0, 1],
    ]
    assert table.superseded_paths(keep=3) == []


def test_sql_view_reflects_appends_and_replacements(spark, table):
    table.replace(spark.range(1))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW notes AS {table.as_sql()}")
    table.append(spark.range(1, 2))
    assert ids(spark.table("notes")) == [0, 1]
    table.replace(spark.range(0))
    assert ids(spark.table("notes")) == []


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="broken row"):
        error_expr = F.when(F.col("id") == 99, F.raise_error("broken row"))
        write(table, spark.range(100).withColumn("note", error_expr.otherwise("fine")))
    assert ids(table.read()) == [0, 1]
    assert table.batches() == ["base"]


def test_scanning_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_table(spark, str(tmp_path), NOTES)


def test_catalog_table_is_read_with_declared_schema(spark):
    frame(spark, [("a", 1)], "NOTE string, ID int").write.saveAsTable(
        "default.stored_notes"
    )
    stored_df = scan_table(
        spark, "catalog:default", NOTES.extended(name="stored_notes")
    )
    assert stored_df.dtypes == [("id", "bigint"), ("note", "string")]
    assert collect_rows(stored_df) == [(1, "a")]


def test_staged_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert ids(staged_df) == [0, 1, 2]
    assert not path.exists()


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
