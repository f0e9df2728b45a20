"""Train two contrastive zstandard dictionaries that differ only where their classes differ.

The built-in zstandard trainer selects the most frequent content. That is the same everyday
language in toxic and non-toxic text, so the few discriminative words are lost in selection noise.
This trainer also greedily covers its samples with segments, but scores them against the other
class. The toxic dictionary contains words indicative of toxic text. The non-toxic dictionary
contains similar segments from non-toxic text, so incidental matches give no compression advantage.
"""

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_MATCH = 4

_STEM_LENGTHS, _MAX_WORD = list(range(3, 11)), 32
_CANDIDATE_STEMS, _DICTIONARY_WORDS = 2000, 1500
# Thresholds for a stem's lift (toxic vs. non-toxic frequency) and log-likelihood ratio.
_MIN_LIFT, _MIN_SIGNIFICANCE = 20, 6.0
# Stop counting a text once this many selected stems cover it, so its other words aren't selected.
_STEMS_PER_TEXT = 3


def train_segments(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Return the segments for the toxic and non-toxic dictionaries.

    ``sample`` has a boolean ``label`` (true for toxic) and each text's distinct ``words``.
    """
    stems = _select_toxic_stems(
        sample.select("label", _extract_stems("words").alias("stems"))
    )
    if not stems:
        return [], []
    exploded = sample.select("label", F.explode("words").alias("word"))
    counts = exploded.groupBy("label", "word").count()
    has_toxic_stem = F.arrays_overlap(_extract_stems(F.array("word")), F.lit(stems))
    candidates = counts.filter(
        F.col("label") & has_toxic_stem & (F.length("word") <= _MAX_WORD)
    )
    top_words = candidates.orderBy(F.desc("count"), "word").take(_DICTIONARY_WORDS)
    toxic = sorted(f" {row.word} " for row in top_words)
    return toxic, _find_shared_segments(
        counts.filter(~F.col("label") & ~has_toxic_stem), toxic
    )


def _extract_stems(words: Column | str) -> Column:
    """Return each word's prefixes, plus the full word with a trailing space."""

    def word_stems(word: Column) -> Column:
        lengths = F.filter(F.lit(_STEM_LENGTHS), lambda length: length < F.length(word))
        prefixes = F.transform(lengths, lambda length: F.left(word, length))
        return F.array_append(prefixes, F.concat(word, F.lit(" ")))

    return F.flatten(F.transform(words, word_stems))


def _select_toxic_stems(docs: DataFrame) -> list[str]:
    """Greedily select the stems that best cover the remaining uncovered toxic texts."""
    n_toxic, n_nontoxic = docs.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    if not n_toxic or not n_nontoxic:
        return []
    prior = n_toxic / (n_toxic + n_nontoxic)

    def score_stem(toxic: int, nontoxic: int) -> float:
        if toxic * n_nontoxic <= _MIN_LIFT * nontoxic * n_toxic:
            return 0.0
        classes = ((toxic, prior), (nontoxic, 1 - prior))
        return sum(n * math.log(n / (toxic + nontoxic) / p) for n, p in classes if n)

    counts = (
        docs.select("label", F.explode(F.array_distinct("stems")).alias("stem"))
        .groupBy("stem")
        .agg(
            F.count_if("label").alias("toxic"),
            F.count_if(~F.col("label")).alias("ordinary"),
        )
        .filter(F.col("toxic") * n_nontoxic > F.col("ordinary") * _MIN_LIFT * n_toxic)
    )
    candidates = counts.orderBy(F.desc("toxic"), "stem").take(_CANDIDATE_STEMS)
    nontoxic_counts = {
        stem: nontoxic
        for stem, toxic, nontoxic in candidates
        if score_stem(toxic, nontoxic) >= _MIN_SIGNIFICANCE
    }
    matched_stems = F.array_intersect("stems", F.lit(list(nontoxic_counts)))
    uncovered = [
        set(stems) for (stems,) in docs.filter("label").select(matched_stems).collect()
    ]

    selected: set[str] = set()
    while toxic_counts := Counter(
        s for stems in uncovered for s in stems if s in nontoxic_counts
    ):
        scores = (
            (score_stem(n, nontoxic_counts[s]), len(s), s)
            for s, n in toxic_counts.items()
        )
        gain, _, best = max(scores)
        if gain < _MIN_SIGNIFICANCE:
            break
        selected.add(best)
        for overlapping in [
            s for s in nontoxic_counts if s.startswith(best) or best.startswith(s)
        ]:
            del nontoxic_counts[overlapping]
        uncovered = [
            stems for stems in uncovered if len(stems & selected) < _STEMS_PER_TEXT
        ]
    return sorted(selected)


def _find_shared_segments(nontoxic_words: DataFrame, toxic: list[str]) -> list[str]:
    """Return the maximal substrings of non-toxic words that the toxic dictionary would match."""
    substrings = {
        w[i:j]
        for w in toxic
        for i in range(len(w))
        for j in range(i + MIN_MATCH, len(w) + 1)
    }

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for substring in substrings:
            automaton.add_word(substring, substring)
        automaton.make_automaton()
        for batch in batches:
            matches = {
                s for _, s in automaton.iter(f" {' '.join(batch['word'].to_pylist())} ")
            }
            yield pa.record_batch({"part": pa.array(matches, pa.string())})

    rows = (
        nontoxic_words.select("word")
        .mapInArrow(find_matches, "part string")
        .distinct()
        .collect()
    )
    shared = {row.part for row in rows}
    return sorted(shared - {shorter for s in shared for shorter in (s[1:], s[:-1])})
