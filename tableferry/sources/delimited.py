"""Lossless CSV reads and writes, and strict parsing of potentially malformed lines."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.sources.spec import Field, TableSpec

# Spark's defaults trim values, escape with backslashes and normalise line breaks inside values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def write_delimited(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, with nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read CSV written by ``write_delimited``, failing on a header mismatch or malformed record."""
    # Spark reads any value equal to nullValue as null, so use a sentinel that no file contains.
    reader = spark.read.schema(spec.schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def parse_lines(lines_df: DataFrame, column: str, spec: TableSpec) -> DataFrame:
    """Parse CSV lines, adding an ``outcome`` and the table's string and integer columns.

    The outcome is ``header``, ``parsed`` or ``malformed``; the columns are null unless parsed.
    Spark's parser silently repairs stray quotes and short lines, which would let corrupt
    records through, so each line is validated against a strict grammar instead.
    """
    line = F.col(column)
    raw_values = {
        f.name: _unquote(F.get("_tokens", i)) for i, f in enumerate(spec.fields)
    }
    is_valid = F.size("_tokens") == len(spec.fields)
    for field in spec.fields:
        is_valid &= _is_valid_value(F.col(field.name), field)
    outcome = F.when(line == ",".join(spec.columns), "header").when(is_valid, "parsed")
    is_parsed = F.col("outcome") == "parsed"
    typed_values = {
        f.name: F.when(is_parsed, F.col(f.name).try_cast(f.type)) for f in spec.fields
    }
    return (
        lines_df.withColumn("_tokens", _tokenize(line))
        .withColumns(raw_values)
        .withColumn("outcome", outcome.otherwise("malformed"))
        .withColumns(typed_values)
        .select(*lines_df.columns, "outcome", *spec.columns)
    )


def _tokenize(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, quoted_tokens
    )


def _unquote(token: Column) -> Column:
    inner = F.substr(token, F.lit(2), F.length(token) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(token.startswith('"'), unescaped).when(token != "", token)


def _is_valid_value(raw_value: Column, field: Field) -> Column:
    if field.type == "string":
        is_castable = F.lit(True)
    else:
        is_castable = (
            raw_value.rlike(_INTEGER_PATTERN)
            & raw_value.try_cast(field.type).isNotNull()
        )
    return F.when(raw_value.isNull(), not field.required).otherwise(is_castable)
