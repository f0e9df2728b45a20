"""Cleansing rules exposed as Spark SQL functions."""

from pyspark.sql import SparkSession

from tableferry.functions.contacts import PHONE_PUNCTUATION, TEN_DIGITS_PATTERN

_PHONE_DIGITS_SQL = f"translate(value, '{PHONE_PUNCTUATION}', '')"
_FUNCTION_BODIES = {
    "proper_case": "upper(left(trim(value), 1)) || lower(substr(trim(value), 2))",
    "format_phone": f"""
        CASE WHEN {_PHONE_DIGITS_SQL} RLIKE r'{TEN_DIGITS_PATTERN}'
             THEN regexp_replace({_PHONE_DIGITS_SQL}, '^(...)(...)', '($1) $2-') END""",
}


def register_sql_functions(spark: SparkSession, namespace: str | None = None) -> None:
    """Create or replace ``proper_case(text)`` and ``format_phone(text)``.

    The functions are session-scoped, or persisted in the catalog if ``namespace`` is given. Spark
    inlines their bodies, so they cost no more than the column functions of the same names.
    """
    kind, prefix = (
        ("FUNCTION", f"{namespace}.") if namespace else ("TEMPORARY FUNCTION", "")
    )
    for name, body in _FUNCTION_BODIES.items():
        spark.sql(
            f"CREATE OR REPLACE {kind} {prefix}{name}(value STRING) RETURNS STRING RETURN {body}"
        )
