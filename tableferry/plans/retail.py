"""Retail table schemas: legacy sources, their nightly refreshes and the reporting targets."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableferry.operators.metrics import union_with_labels
from tableferry.sources.spec import Field, TableSpec

LEGACY_CUSTOMERS = TableSpec(
    "legacy_customers",
    (
        Field("customer_id", "bigint", required=True),
        Field("first_name", width=50),
        Field("last_name", width=50),
        Field("email", width=100),
        Field("phone", width=50),
        Field("city", width=50),
        Field("state", width=50),
        Field("created_date", width=20),
    ),
)

LEGACY_ORDERS = TableSpec(
    "legacy_orders",
    (
        Field("order_id", "bigint", required=True),
        Field("customer_id", "bigint"),
        Field("order_date", width=20),
        Field("order_amount", width=20),
        Field("order_status", width=20),
    ),
)

REPORTING_CUSTOMERS = TableSpec(
    "reporting_customers",
    (
        Field("customer_id", "bigint"),
        Field("first_name", width=50, required=True),
        Field("last_name", width=50, required=True),
        Field("email", width=100),
        Field("phone", width=20),
        Field("city", width=50),
        Field("state", width=2),
        Field("created_date", "date"),
        Field("load_date", "timestamp", required=True),
    ),
    key="customer_id",
)

REPORTING_ORDERS = TableSpec(
    "reporting_orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", required=True),
        Field("order_date", "date"),
        Field("order_amount", "decimal(10,2)"),
        Field("order_status", width=20),
        Field("load_date", "timestamp", required=True),
    ),
    key="order_id",
    parent_key="customer_id",
)

_REFRESH_METADATA_FIELDS = (
    Field("extracted_at", "timestamp"),
    Field("refresh_date", "date"),
)
CUSTOMER_REFRESH = LEGACY_CUSTOMERS.extended(
    *_REFRESH_METADATA_FIELDS, name="customer_refresh"
)
ORDER_REFRESH = LEGACY_ORDERS.extended(*_REFRESH_METADATA_FIELDS, name="order_refresh")

ORDER_EXPORT = TableSpec(
    "order_export", (Field("line_id", "bigint"), Field("file_name"), Field("line_text"))
)

DUPLICATE_REVIEWS = TableSpec(
    "duplicate_reviews",
    (
        Field("review_id", "bigint"),
        Field("customer_id_a", "bigint"),
        Field("customer_id_b", "bigint"),
        Field("same_person", "boolean"),
        Field("opened_at", "timestamp"),
    ),
)

AMOUNT_REVIEWS = TableSpec(
    "amount_reviews",
    (
        Field("review_id", "bigint"),
        Field("order_id", "bigint"),
        Field("amount_wrong", "boolean"),
        Field("opened_at", "timestamp"),
    ),
)


@dataclass(frozen=True)
class Entity:
    """A business entity and its source, refresh and target table specs."""

    name: str
    source: TableSpec
    refresh: TableSpec
    target: TableSpec
    date_column: str

    @property
    def key(self) -> str:
        """The key column, shared by all of the entity's tables."""
        return self.target.key

    @property
    def details(self) -> list[str]:
        """The non-key source columns."""
        return [name for name in self.source.columns if name != self.key]

    @property
    def rejects(self) -> TableSpec:
        """The table spec for raw rows rejected by a load or merge, with the reject reason."""
        audit_fields = (Field("disposition"), Field("load_date", "timestamp"))
        return self.refresh.extended(*audit_fields, name=f"rejected_{self.name}")

    @property
    def unusable(self) -> TableSpec:
        """The table spec for raw rows rejected by the last repair, with the reject reason."""
        return self.source.extended(Field("disposition"), name=f"unusable_{self.name}")


CUSTOMERS = Entity(
    "customers", LEGACY_CUSTOMERS, CUSTOMER_REFRESH, REPORTING_CUSTOMERS, "created_date"
)
ORDERS = Entity("orders", LEGACY_ORDERS, ORDER_REFRESH, REPORTING_ORDERS, "order_date")

# Listed in dependency order: parent tables must load before their children.
ENTITIES = (CUSTOMERS, ORDERS)


def union_per_entity(query: Callable[[Entity], DataFrame]) -> DataFrame:
    """Run a query for each entity and union the results, labeled with an ``entity`` column."""
    return union_with_labels(
        "entity", {entity.name: query(entity) for entity in ENTITIES}
    )
