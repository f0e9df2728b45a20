"""Bitsets that store integer keys in 64-bit words, one bit per key.

Adjacent keys share a word, so a set of dense ids shrinks up to 64-fold before it is shuffled.
Sparse keys take one word each, which is no worse than listing them; Spark's built-in bitmap
functions would use four kilobytes for each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tableferry.sources.sizes import broadcast_limit, is_broadcastable
from tableferry.sources.workspace import materialize

WORD_BITS = 64


def word_index(key: str) -> Column:
    """Return the index of the word that holds a key. Word indices preserve key order."""
    return F.shiftright(key, 6)


def bit_mask(key: str) -> Column:
    """Return a 64-bit mask with only the key's bit set."""
    return F.expr(f"shiftleft(1L, int(`{key}` & {WORD_BITS - 1}))")


def can_use_bitset(df: DataFrame, lookup_df: DataFrame, on: str) -> bool:
    """Check whether ``lookup_df`` has unique integer keys whose bitset can be broadcast.

    This scans the keys eagerly. If ``df`` is too small to justify the scan, it returns False.
    """
    if not _is_bitset_candidate(df, lookup_df, on):
        return False
    word_count, has_duplicates = _count_words(lookup_df, on)
    return not has_duplicates and word_count * WORD_BITS // 8 <= broadcast_limit(
        lookup_df.sparkSession
    )


def mark_bitset_matches(
    df: DataFrame, lookup_df: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a non-null ``flag_col`` indicating whether the row's key is in ``lookup_df``.

    ``lookup_df`` must pass ``can_use_bitset``. The bitset is broadcast, so ``df`` is not shuffled
    and key skew has no effect.
    """
    joined_df = df.join(
        F.broadcast(_build_bitset(lookup_df, on)),
        word_index(on) == F.col("_word"),
        "left",
    )
    is_match = F.coalesce(F.col("_bits").bitwiseAND(bit_mask(on)), F.lit(0)) != 0
    return joined_df.select(on, *df.drop(on).columns, is_match.alias(flag_col))


def find_minority_keys(
    df: DataFrame, lookup_df: DataFrame, on: str
) -> tuple[DataFrame, bool] | None:
    """Return a small key set for ``mark_possible_matches``, and whether all other keys match.

    The set holds either the keys of ``lookup_df`` or the keys of ``df`` missing from it. Returns
    None if both are too large. The keys are scanned eagerly, so ``df`` must be file-backed to
    guarantee that later reads return the same rows.
    """
    if not _is_bitset_candidate(df, lookup_df, on) or not df.inputFiles():
        return None
    key_count = lookup_df.count()
    capacity = _max_filter_bits(lookup_df) // 2
    if key_count <= capacity:
        return lookup_df.select(on), False
    word_count, has_duplicates = _count_words(lookup_df, on)
    # For sparse keys, comparing bitsets would cost as much as the join it is meant to avoid.
    if has_duplicates or 2 * word_count > key_count:
        return None
    joined_words = _build_bitset(df, on).join(
        _build_bitset(lookup_df, on).toDF("_word", "_held"), "_word", "left"
    )
    bitset_diff = joined_words.selectExpr(
        "_word", "_bits & ~coalesce(_held, 0L) AS _bits"
    )
    missing_bitset = materialize(bitset_diff.filter("_bits != 0"))
    if (missing_bitset.agg(F.sum(F.bit_count("_bits"))).first()[0] or 0) > capacity:
        return None
    bit_positions = missing_bitset.withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))
    )
    key = F.col("_word") * WORD_BITS + F.col("_place")
    return bit_positions.filter("getbit(_bits, _place) = 1").select(key.alias(on)), True


def mark_possible_matches(
    df: DataFrame, keys_df: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a non-null ``flag_col`` that is true if the row's key may be in ``keys_df``.

    The keys are hashed into a bitset that fits the broadcast threshold, so ``df`` is not shuffled.
    False positives are possible, but false negatives are not.
    """
    hash_slot = (
        F.xxhash64(F.col(on).cast("long"))
        .bitwiseAND(_max_filter_bits(keys_df) - 1)
        .alias("_slot")
    )
    return mark_bitset_matches(
        df.select("*", hash_slot), keys_df.select(hash_slot), "_slot", flag_col
    ).drop("_slot")


def _is_bitset_candidate(df: DataFrame, lookup_df: DataFrame, on: str) -> bool:
    has_integer_keys = all(
        isinstance(side.schema[on].dataType, IntegralType) for side in (df, lookup_df)
    )
    return (
        broadcast_limit(lookup_df.sparkSession) > 0
        and has_integer_keys
        and not is_broadcastable(df)
    )


def _build_bitset(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(word_index(key)).agg(F.bit_or(bit_mask(key))).toDF("_word", "_bits")
    )


def _count_words(df: DataFrame, key: str) -> tuple[int, bool]:
    """Return the number of words needed to store the keys, and whether any key is duplicated."""
    word_has_duplicates = F.count(key) > F.bit_count(F.bit_or(bit_mask(key)))
    words_df = df.groupBy(word_index(key)).agg(word_has_duplicates.alias("repeats"))
    word_count, has_duplicates = words_df.agg(
        F.count("*"), F.bool_or("repeats")
    ).first()
    return word_count, bool(has_duplicates)


def _max_filter_bits(keys_df: DataFrame) -> int:
    """Return the largest power-of-two bit count that fits the broadcast threshold."""
    return 8 << (broadcast_limit(keys_df.sparkSession).bit_length() - 1)
