"""Parsing rules for monetary amounts stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formatting characters that do not affect an amount's value.
AMOUNT_FORMATTING_CHARS = "$, "

_PLAIN_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"


def parse_decimal(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Parse digits with an optional sign and decimal point, rounding half away from zero.

    Return null on overflow or for any other format, including scientific notation.
    """
    trimmed = F.trim(text)
    numeric_text = F.when(trimmed.rlike(_PLAIN_NUMBER_PATTERN), trimmed)
    return numeric_text.try_cast(f"decimal({precision},{scale})")


def parse_amount(text: Column) -> Column:
    """Parse a dollar amount, ignoring all dollar signs, commas and spaces."""
    for character in AMOUNT_FORMATTING_CHARS:
        text = F.replace(text, F.lit(character))
    return parse_decimal(text)
