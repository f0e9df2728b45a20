"""Compact document fingerprints by one-permutation MinHash, in built-in expressions alone.

Each shingle is hashed once. The top bits of the hash choose a bin, and each bin keeps its least
hash (Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava,
2017), and only the lowest bits of each bin are stored (Li and König, 2010).
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.expressions import bind, shingle_hashes, extract_words

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins * bits`` bits over the lower-cased word shingles of a text."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < _WORD_BITS
            or self.bins.bit_count() > 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits one from 1 to 16"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """The fingerprint of a whole text, in hexadecimal digits.

        Too few words make one shingle, so null, empty and blank texts share one fingerprint.
        """
        tokens = extract_words(F.lower(text))
        hashes = bind(tokens, lambda bound: shingle_hashes(bound, self.shingle_words))
        minima = bind(F.sort_array(hashes), self._least_per_bin)
        return bind(bind(minima, self._densify), self._pack)

    def similarity(self, a: Column | str, b: Column | str) -> Column:
        """The Jaccard similarity of two texts' shingles, estimated from their fingerprints.

        Unrelated bins agree by chance once in ``2 ** bits``. That bias is taken out, and the
        result is kept from 0 to 1. It is null if either fingerprint is.
        """
        starts = F.lit(list(range(1, self.bins * self.bits // 4, _WORD_DIGITS)))
        lowest_of_each_bin = sum(
            1 << shift for shift in range(0, _WORD_BITS, self.bits)
        )

        def differing_bins(difference: Column) -> Column:
            shifted = (F.shiftright(difference, shift) for shift in range(self.bits))
            folded = reduce(lambda x, y: x.bitwiseOR(y), shifted)
            return F.bit_count(folded.bitwiseAND(lowest_of_each_bin))

        def compare(pair: Column) -> Column:
            def add_word(total: Column, start: Column) -> Column:
                x, y = (_read_word(pair[side], start) for side in (0, 1))
                return total + bind(x.bitwiseXOR(y), differing_bins)

            differing = F.aggregate(starts, F.lit(0), add_word)
            estimate = 1 - differing / (self.bins * (1 - 0.5**self.bits))
            return bind(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

        return bind(F.array(a, b), compare)

    def _bin(self, hash: Column) -> Column:
        """The bin that the top bits choose, numbered so that bins ascend with signed hashes."""
        return (F.shiftright(hash, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _least_per_bin(self, ascending: Column) -> Column:
        def opens_bin(hash: Column, i: Column) -> Column:
            return ~self._bin(hash).eqNullSafe(self._bin(F.get(ascending, i - 1)))

        return F.filter(ascending, opens_bin)

    def _densify(self, minima: Column) -> Column:
        """A value for every bin: its own minimum, or else one that it borrows.

        An empty bin probes the others in an order of its own, the same for all documents, until
        one is filled. That order is by a hash of both bins, so the filled bin with the least such
        hash is where the probing would stop. A borrowed value is hashed again with its new bin;
        otherwise all bins of two short texts would agree or differ together.
        """

        def fill(filled: Column) -> Column:
            def value(slot: Column) -> Column:
                def probe(other: Column, place: Column) -> Column:
                    return (
                        F.xxhash64(slot, other).bitwiseAND(-self.bins).bitwiseOR(place)
                    )

                donor = F.array_min(F.transform(filled, probe)).bitwiseAND(
                    self.bins - 1
                )
                own = F.get(minima, (F.array_position(filled, slot) - 1).cast("int"))
                return F.coalesce(
                    own, F.xxhash64(slot, F.get(minima, donor.cast("int")))
                )

            return F.transform(F.sequence(F.lit(0), F.lit(self.bins - 1)), value)

        sparse = bind(F.transform(minima, lambda hash: self._bin(hash)), fill)
        return F.when(F.size(minima) == self.bins, minima).otherwise(sparse)

    def _pack(self, values: Column) -> Column:
        per_word = _WORD_BITS // self.bits
        mask = (1 << self.bits) - 1

        def word(first: Column) -> Column:
            parts = (
                F.shiftleft(
                    values[first + i].bitwiseAND(mask), _WORD_BITS - (i + 1) * self.bits
                )
                for i in range(per_word)
            )
            return F.lpad(F.hex(reduce(operator.add, parts)), _WORD_DIGITS, "0")

        firsts = F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(per_word))
        return F.lower(F.concat_ws("", F.transform(firsts, word)))


def fingerprint_documents(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Add or replace the ``fingerprint`` of each row's ``text``; equal texts get equal ones."""
    return docs.withColumn("fingerprint", scheme.fingerprint("text"))


def _read_word(fingerprint: Column, start: Column) -> Column:
    return F.conv(F.substr(fingerprint, start, F.lit(_WORD_DIGITS)), 16, 10).cast(
        "bigint"
    )
