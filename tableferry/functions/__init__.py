"""Cleansing rules implemented as column-to-column functions.

All use built-in Spark expressions. Trimming removes only spaces, nulls propagate unless documented
otherwise, and values that cannot be converted become null instead of raising an error.
"""

from tableferry.functions.amounts import parse_amount, parse_decimal
from tableferry.functions.contacts import (
    clean_email,
    format_phone,
    is_email,
    phone_layout,
)
from tableferry.functions.dates import date_layout, parse_date, repair_date
from tableferry.functions.sql import register_sql_functions
from tableferry.functions.statuses import APPROVED_STATUSES, map_status, nearest_status
from tableferry.functions.text import (
    UNKNOWN_NAME,
    blank_to_null,
    clean_city,
    clean_name,
    clean_state,
    fold,
    full_name,
    is_blank,
    is_missing,
    proper_case,
    value_shape,
)

__all__ = [
    "APPROVED_STATUSES",
    "UNKNOWN_NAME",
    "blank_to_null",
    "clean_city",
    "clean_email",
    "clean_name",
    "clean_state",
    "date_layout",
    "fold",
    "format_phone",
    "full_name",
    "is_blank",
    "is_email",
    "is_missing",
    "map_status",
    "nearest_status",
    "parse_amount",
    "parse_date",
    "parse_decimal",
    "phone_layout",
    "proper_case",
    "register_sql_functions",
    "repair_date",
    "value_shape",
]
