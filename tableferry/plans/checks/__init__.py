"""Checks of target table constraints against sources, refreshes and the targets themselves."""

from tableferry.plans.checks.constraints import (
    check_foreign_key,
    check_lengths,
    check_not_null,
    check_primary_key,
    check_target_formats,
)

__all__ = [
    "check_foreign_key",
    "check_lengths",
    "check_not_null",
    "check_primary_key",
    "check_target_formats",
]
