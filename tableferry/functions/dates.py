"""Parsing rules for date strings in mixed formats."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_ANY_YEAR = "[0-9]{4}"
_NONZERO_YEAR = "(?!0000)[0-9]{4}"


def _normalize_year_first(text: Column) -> Column:
    return F.replace(text, F.lit("/"), F.lit("-"))


def _normalize_month_first(text: Column) -> Column:
    month_and_day = _normalize_year_first(F.substring_index(text, "/", 2))
    return F.concat_ws("-", F.substring(text, -4, 4), month_and_day)


def _normalize_month_name(text: Column) -> Column:
    month = F.find_in_set(F.lower(F.substring(text, -8, 3)), F.lit(_MONTH_NAMES)).cast(
        "string"
    )
    return F.concat_ws(
        "-", F.substring(text, -4, 4), month, F.substring_index(text, "-", 1)
    )


# Supported formats, each mapped to a function that normalizes it to yyyy-M-d.
_FORMAT_NORMALIZERS: dict[str, Callable[[Column], Column]] = {
    "yyyy-M-d": lambda text: text,
    "M/d/yyyy": _normalize_month_first,
    "yyyy/M/d": _normalize_year_first,
    "d-MMM-yyyy": _normalize_month_name,
}

# Lenient rules that rewrite a value into a supported format. Two-digit years map to 1950-2049.
_REPAIR_RULES = (
    ("time_dropped", r"(\S+)[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?", "$1"),
    ("compact", r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
    ("two_digit_year", r"(\d\d?/\d\d?)/([0-4]\d)", "$1/20$2"),
    ("two_digit_year", r"(\d\d?/\d\d?)/([5-9]\d)", "$1/19$2"),
    ("day_first", r"(\d\d?)/(\d\d?)/(\d{4})", "$2/$1/$3"),
)


def _format_to_regex(date_format: str, year_pattern: str) -> str:
    tokens = {
        "yyyy": year_pattern,
        "MMM": "[A-Za-z]{3}",
        "M": "[0-9]{1,2}",
        "d": "[0-9]{1,2}",
    }
    return (
        r"\A"
        + re.sub("|".join(tokens), lambda m: tokens[m.group()], date_format)
        + r"\z"
    )


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a date in yyyy-M-d, M/d/yyyy, yyyy/M/d or d-MMM-yyyy format; return null if invalid.

    A plain cast would also accept ``2021-03`` and trailing junk, so the format is validated first.
    Normalizing and casting the string is faster than a formatter and needs no parser config.
    ``extra_formats`` are Spark datetime patterns, tried in order as fallbacks.
    """
    trimmed = F.trim(text)
    normalized = [
        F.when(
            trimmed.rlike(_format_to_regex(date_format, _NONZERO_YEAR)),
            normalize(trimmed),
        )
        for date_format, normalize in _FORMAT_NORMALIZERS.items()
    ]
    fallbacks = [F.try_to_date(trimmed, pattern) for pattern in extra_formats]
    return F.coalesce(F.coalesce(*normalized).try_cast("date"), *fallbacks)


def date_layout(text: Column) -> Column:
    """Return the matching format (even for invalid dates), or ``null``, ``blank`` or ``other``."""
    trimmed = F.trim(text)
    label = F.when(text.isNull(), "null").when(trimmed == "", "blank")
    for date_format in _FORMAT_NORMALIZERS:
        label = label.when(
            trimmed.rlike(_format_to_regex(date_format, _ANY_YEAR)), date_format
        )
    return label.otherwise("other")


def repair_date(text: Column) -> Column:
    """Return the first successful repair rule (``reading``) and its ``suggested_date``, or null."""
    # Unlike the other cleansing rules, this also trims tabs and line breaks.
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    candidates = [
        F.struct(F.lit("stray_white_space").alias("reading"), trimmed.alias("text"))
    ]
    for rule_name, pattern, replacement in _REPAIR_RULES:
        rewritten = F.regexp_replace(trimmed, rf"\A{pattern}\z", replacement)
        candidates.append(
            F.struct(F.lit(rule_name).alias("reading"), rewritten.alias("text"))
        )
    parsed = F.transform(
        F.array(*candidates),
        lambda candidate: F.struct(
            candidate.reading.alias("reading"),
            parse_date(candidate.text).alias("suggested_date"),
        ),
    )
    return F.get(
        F.filter(parsed, lambda candidate: candidate.suggested_date.isNotNull()), 0
    )
