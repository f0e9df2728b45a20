"""Sign-off audits: detailed reconciliation of loaded values and final migration statistics."""

from tableferry.plans.audit.drift import (
    customer_value_drift,
    order_value_drift,
    refresh_change_log,
)
from tableferry.plans.audit.money import amount_control_totals, approx_amount_quantiles
from tableferry.plans.audit.remote import approx_missing_orders, order_block_checksums
from tableferry.plans.audit.sign_off import (
    load_history,
    migration_report,
    orders_before_signup,
    sample_orders_for_review,
)

__all__ = [
    "amount_control_totals",
    "approx_amount_quantiles",
    "approx_missing_orders",
    "customer_value_drift",
    "load_history",
    "migration_report",
    "order_block_checksums",
    "order_value_drift",
    "orders_before_signup",
    "refresh_change_log",
    "sample_orders_for_review",
]
