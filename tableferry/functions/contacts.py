"""Cleansing rules for email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# LIKE pattern for a plausible email address. This is a sanity check, far looser than the standard.
EMAIL_LIKE_PATTERN = "%_@__%.__%"

# Allowed phone number separators, and the pattern a number must match once they are removed.
PHONE_PUNCTUATION = "()-. "
TEN_DIGITS_PATTERN = r"\A[0-9]{10}\z"

# LIKE patterns for common phone formats, mapped to their assessment labels.
PHONE_FORMATS = {
    "(___) ___-____": "Format: (555) 123-4567",
    "___-___-____": "Format: 555-123-4567",
    "___.___.____": "Format: 555.123.4567",
}


def is_email(text: Column) -> Column:
    """Check whether the text matches the email pattern, without normalizing it first."""
    return text.like(EMAIL_LIKE_PATTERN)


def clean_email(email: Column) -> Column:
    """Trim and lowercase an email; return null if the result does not match the email pattern."""
    normalized = F.lower(F.trim(email))
    return F.when(is_email(normalized), normalized)


def format_phone(phone: Column) -> Column:
    """Format as ``(AAA) BBB-CCCC``; return null unless removing separators leaves ten digits."""
    digits = F.translate(phone, PHONE_PUNCTUATION, "")
    return F.when(
        digits.rlike(TEN_DIGITS_PATTERN),
        F.regexp_replace(digits, "^(...)(...)", "($1) $2-"),
    )


def phone_layout(phone: Column) -> Column:
    """Classify the format of a raw phone number."""
    trimmed = F.rtrim(phone)
    label = F.when(phone.isNull(), "NULL")
    for pattern, format_name in PHONE_FORMATS.items():
        label = label.when(trimmed.like(pattern), format_name)
    return label.when(~phone.rlike("[^0-9]"), "Format: Digits only").otherwise(
        "Format: Other/Unrecognized"
    )
