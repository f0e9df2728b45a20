"""Product sales table schemas and their foreign key relationships."""

from tableferry.operators.relations import Relation
from tableferry.sources.spec import Field, TableSpec


def _build_table_spec(name: str, **column_types: str) -> TableSpec:
    return TableSpec(name, tuple(Field(*column) for column in column_types.items()))


BUYERS = Relation(
    _build_table_spec(
        "customer",
        c_custkey="bigint",
        c_name="string",
        c_nationkey="int",
        c_acctbal="double",
        c_mktsegment="string",
    ),
    key=("c_custkey",),
)

PARTS = Relation(
    _build_table_spec(
        "part",
        p_partkey="bigint",
        p_name="string",
        p_brand="string",
        p_type="string",
        p_size="int",
        p_retailprice="double",
    ),
    key=("p_partkey",),
)

SUPPLIERS = Relation(
    _build_table_spec(
        "supplier",
        s_suppkey="bigint",
        s_name="string",
        s_nationkey="int",
        s_acctbal="double",
    ),
    key=("s_suppkey",),
)

SALES = Relation(
    _build_table_spec(
        "orders",
        o_orderkey="bigint",
        o_custkey="bigint",
        o_orderstatus="string",
        o_totalprice="double",
        o_orderdate="timestamp_ntz",
        o_orderpriority="string",
    ),
    key=("o_orderkey",),
    references={"o_custkey": BUYERS},
)

SALE_LINES = Relation(
    _build_table_spec(
        "lineitem",
        l_orderkey="bigint",
        l_partkey="bigint",
        l_suppkey="bigint",
        l_linenumber="int",
        l_quantity="double",
        l_extendedprice="double",
        l_discount="double",
        l_tax="double",
        l_returnflag="string",
        l_linestatus="string",
        l_shipdate="timestamp_ntz",
    ),
    key=("l_orderkey", "l_linenumber", "l_partkey"),
    references={"l_orderkey": SALES, "l_partkey": PARTS, "l_suppkey": SUPPLIERS},
)

RELATIONS = (BUYERS, PARTS, SUPPLIERS, SALES, SALE_LINES)
