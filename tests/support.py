"""Helpers for writing small test tables and collecting results for comparison."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.plans import retail, sales
from tableferry.plans.crosscheck import get_crosscheck_sql

SPECS = (
    retail.LEGACY_CUSTOMERS,
    retail.LEGACY_ORDERS,
    retail.REPORTING_CUSTOMERS,
    retail.REPORTING_ORDERS,
    retail.CUSTOMER_REFRESH,
    retail.ORDER_REFRESH,
    retail.ORDER_EXPORT,
    retail.DUPLICATE_REVIEWS,
    retail.AMOUNT_REVIEWS,
    *(relation.source for relation in sales.RELATIONS),
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


PREVIOUS_LOAD_TIME = utc(2024, 1, 1)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in SPECS:
        schema = pa.schema(
            [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
        )
        records = [
            dict(zip(spec.columns, row, strict=True))
            for row in tables.pop(spec.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{spec.name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def frame(spark: SparkSession, records: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require Python workers."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in result order, with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in as_arrow(result).columns)))


def row_multiset(result: DataFrame | pa.Table) -> Counter:
    return Counter(collect_rows(result))


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for spec in SPECS:
            connection.read_parquet(f"{folder}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, folder: str
) -> None:
    """Assert that the result's columns, types and rows match the query's cross-check SQL."""
    actual = as_arrow(result)
    expected = run_sql(folder, get_crosscheck_sql(query_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert row_multiset(actual) == row_multiset(expected)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


# The customers and orders built by these helpers are synthetic test data.
def raw_customer(
    customer_id, first="Ada", last="Okafor", email=None, phone=None, city=None
):
    return (customer_id, first, last, email, phone, city, "CT", "2021-01-11")


def make_raw_order(order_id, customer_id, amount="10.00"):
    return (order_id, customer_id, "2021-07-01", amount, "Completed")


def make_loaded_customer(
    customer_id, first="Ada", last="Okafor", phone=None, city=None, state=None
):
    return (
        customer_id,
        first,
        last,
        None,
        phone,
        city,
        state,
        None,
        PREVIOUS_LOAD_TIME,
    )


def make_loaded_order(order_id, customer_id, amount=None, status="Completed"):
    return (order_id, customer_id, None, amount, status, PREVIOUS_LOAD_TIME)
