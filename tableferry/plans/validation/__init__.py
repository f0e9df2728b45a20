"""Post-migration checks that detect and explain missing rows and values.

Validation is read-only and independent of the cleansing rules and the load code. Targets are read
from ``target_dir``, or from ``data_dir`` if they are stored alongside the sources.
"""

from tableferry.plans.validation.completeness import (
    missing_customers,
    missing_order_ranges,
    missing_orders,
    reconcile_counts,
    rejected_orphans,
    unexpected_target_rows,
)
from tableferry.plans.validation.lost_values import (
    lost_amounts,
    lost_dates,
    lost_emails,
    lost_phones,
)
from tableferry.plans.validation.verdicts import (
    validate_migration,
    validation_explained,
)

__all__ = [
    "lost_amounts",
    "lost_dates",
    "lost_emails",
    "lost_phones",
    "missing_customers",
    "missing_order_ranges",
    "missing_orders",
    "reconcile_counts",
    "rejected_orphans",
    "unexpected_target_rows",
    "validate_migration",
    "validation_explained",
]
