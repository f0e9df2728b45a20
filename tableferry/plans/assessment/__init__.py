"""Pre-migration assessment of legacy data quality and the impact of the cleansing rules."""

from tableferry.plans.assessment.findings import (
    duplicate_groups,
    invalid_amounts,
    invalid_dates,
    invalid_emails,
    phone_formats,
    review_flags,
    source_orphans,
)
from tableferry.plans.assessment.profiles import (
    approx_distinct_profile,
    approx_heavy_customers,
    blank_profile,
    date_format_census,
    null_profile,
    status_distribution,
    value_shape_profile,
)
from tableferry.plans.assessment.rule_effects import (
    cleansing_impact,
    state_truncation_audit,
    suggest_date_repairs,
    suggest_status_mapping,
)
from tableferry.plans.assessment.summary import assess_legacy_data

__all__ = [
    "approx_distinct_profile",
    "approx_heavy_customers",
    "assess_legacy_data",
    "blank_profile",
    "cleansing_impact",
    "date_format_census",
    "duplicate_groups",
    "invalid_amounts",
    "invalid_dates",
    "invalid_emails",
    "null_profile",
    "phone_formats",
    "review_flags",
    "source_orphans",
    "state_truncation_audit",
    "status_distribution",
    "suggest_date_repairs",
    "suggest_status_mapping",
    "value_shape_profile",
]
