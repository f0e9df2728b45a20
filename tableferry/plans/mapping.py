"""Source-to-target mapping: the cleansing rule for each column. Ids pass through unchanged."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry import functions as rules
from tableferry.plans.retail import CUSTOMERS, ORDERS, Entity

Rule = Callable[[Column], Column]

RULES: dict[Entity, dict[str, Rule]] = {
    CUSTOMERS: {
        "first_name": rules.clean_name,
        "last_name": rules.clean_name,
        "email": rules.clean_email,
        "phone": rules.format_phone,
        "city": rules.clean_city,
        "state": rules.clean_state,
        "created_date": rules.parse_date,
    },
    ORDERS: {
        "order_date": rules.parse_date,
        "order_amount": rules.parse_amount,
        "order_status": rules.map_status,
    },
}


def build_column_mapping(entity: Entity, **overrides: Rule) -> dict[str, Column]:
    """Map each text column to its cleansing expression. Rules in ``overrides`` take precedence."""
    return {
        name: rule(F.col(name)) for name, rule in (RULES[entity] | overrides).items()
    }


def cleanse(df: DataFrame, entity: Entity) -> DataFrame:
    """Replace an entity's raw text columns with their cleansed values."""
    return df.withColumns(build_column_mapping(entity))
