"""Cleansing rules for names, places and other free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_NAME = "Unknown"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def is_missing(text: Column) -> Column:
    """Check whether the text is null or blank. The result is never null."""
    return text.isNull() | is_blank(text)


def blank_to_null(text: Column) -> Column:
    """Trim the text and convert empty strings to null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def fold(text: Column) -> Column:
    """Trim and lowercase the text for case-insensitive comparison."""
    return F.lower(F.trim(text))


def proper_case(text: Column) -> Column:
    """Trim the text, uppercase the first character and lowercase the rest.

    Unlike ``initcap``, this capitalizes only the first word: ``MARY JO`` becomes ``Mary jo``.
    """
    trimmed = F.trim(text)
    return F.concat(
        F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substr(trimmed, F.lit(2)))
    )


def clean_name(name: Column, default: str = UNKNOWN_NAME) -> Column:
    """Proper-case a required name, replacing null or blank values with ``default``."""
    return F.when(is_missing(name), default).otherwise(proper_case(name))


def clean_city(city: Column) -> Column:
    """Proper-case an optional city name; return null if blank."""
    return F.when(~is_blank(city), proper_case(city))


def clean_state(state: Column) -> Column:
    """Uppercase a state and truncate or pad it to two characters: ``texas`` becomes ``TE``."""
    return F.rpad(F.upper(blank_to_null(state)), 2, " ")


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate first and last name with a space; return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def value_shape(text: Column) -> Column:
    """Return the text's format mask: ``9`` for each digit, ``A`` for each run of ASCII letters."""
    return F.translate(
        F.regexp_replace(text, "[A-Za-z]+", "A"), "012345678", "999999999"
    )
