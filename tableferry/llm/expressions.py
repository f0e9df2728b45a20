"""Building blocks for text expressions that stay inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it.

    The optimizer may inline a named column into a lambda, which then computes it again for every
    element. A lambda's own argument is never inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def shingle_hashes(bound_words: Column, length: int) -> Column:
    """A 64-bit hash of each run of ``length`` words, in order; fewer words make one shingle."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(bound_words) - length, F.lit(0)))
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get(bound_words, start + i) for i in range(length))
        ),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that clashes with none of the caller's."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing any of the same names."""
    holder = unique_column_name(rows, "fields")
    held = rows.withColumn(holder, struct)
    names = held.schema[holder].dataType.names
    return held.withColumns({name: F.col(holder)[name] for name in names}).drop(holder)
