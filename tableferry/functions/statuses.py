"""Cleansing rules for columns restricted to a small set of allowed values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.text import fold

# Canonical order statuses accepted by the reporting tables.
APPROVED_STATUSES = ("Completed", "Pending", "Shipped", "Cancelled")


def map_status(status: Column, mapping: Mapping[str, str] | None = None) -> Column:
    """Map a status to its canonical value, ignoring case and padding; return null if unmapped.

    ``mapping`` maps lowercase strings to canonical values and replaces the default mapping.
    """
    if mapping is None:
        mapping = {approved.lower(): approved for approved in APPROVED_STATUSES}
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup, fold(status))


def nearest_status(
    status: Column, max_edits: int = 2, approved: Sequence[str] = APPROVED_STATUSES
) -> Column:
    """Return the closest approved status as a struct of ``edit_distance`` and ``suggested_status``.

    Ties are broken alphabetically. Return null if no status is within ``max_edits`` edits.
    """
    normalized = fold(status)
    candidates = [
        F.struct(
            F.levenshtein(normalized, F.lit(name.lower()), max_edits).alias(
                "edit_distance"
            ),
            F.lit(name).alias("suggested_status"),
        )
        for name in approved
    ]
    return F.array_min(F.filter(F.array(*candidates), lambda c: c.edit_distance >= 0))
