"""Reports over the loaded tables, and the views that expose them to SQL users."""

from tableferry.plans.reporting.installation import install_reporting_objects
from tableferry.plans.reporting.rollups import (
    customer_order_history,
    location_report,
    monthly_status_report,
    top_customers_by_state,
)
from tableferry.plans.reporting.summaries import customer_summary, order_summary

__all__ = [
    "customer_order_history",
    "customer_summary",
    "install_reporting_objects",
    "location_report",
    "monthly_status_report",
    "order_summary",
    "top_customers_by_state",
]
