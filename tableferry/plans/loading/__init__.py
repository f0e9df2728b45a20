"""Jobs that load and update the reporting tables, and dry-run previews of their results."""

from tableferry.plans.loading.cutover import publish_views, run_migration
from tableferry.plans.loading.incremental import (
    migrate_customers_strict,
    migrate_orders_strict,
    migrate_refreshes,
    release_orphan_orders,
    upsert_customers,
    upsert_orders,
)
from tableferry.plans.loading.loads import (
    migrate_customers,
    migrate_orders,
    rerun_migration,
    resume_migration,
)
from tableferry.plans.loading.previews import (
    clean_new_customers,
    clean_new_orders,
    legacy_customer_spend,
    pending_rows,
    row_disposition,
    sql_format_phone,
    sql_proper_case,
)
from tableferry.plans.loading.products import migrate_product_sales
from tableferry.plans.loading.repairs import repair_targets
from tableferry.plans.loading.steps import create_targets, migrate_between_databases

__all__ = [
    "clean_new_customers",
    "clean_new_orders",
    "create_targets",
    "legacy_customer_spend",
    "migrate_between_databases",
    "migrate_customers",
    "migrate_customers_strict",
    "migrate_orders",
    "migrate_orders_strict",
    "migrate_product_sales",
    "migrate_refreshes",
    "pending_rows",
    "publish_views",
    "release_orphan_orders",
    "repair_targets",
    "rerun_migration",
    "resume_migration",
    "row_disposition",
    "run_migration",
    "sql_format_phone",
    "sql_proper_case",
    "upsert_customers",
    "upsert_orders",
]
