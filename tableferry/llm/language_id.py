"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number
of distinct character n-grams, up to a maximum length, that two texts share, normalised to 1 for
identical texts. The Nyström method restricts the solution to a few landmark passages, so that
fitting solves one small linear system for all one-vs-rest problems at once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.batches import iter_row_blocks, find_run_starts, iter_text_blocks
from tableferry.llm.expressions import with_struct_fields
from tableferry.llm.sampling import sample_per_label
from tableferry.sources.workspace import staged

UNDETERMINED = "und"

# Vary the landmark length so that short texts also have similar landmarks.
_LANDMARK_LENGTHS = (30, 120, 500, 2000)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 1 << 20
_BLOCK_BYTES = 2 << 20
_FITTING_TASKS = 8


@dataclass(frozen=True)
class NgramVocabulary:
    """The n-grams that occur in the landmarks; only these can contribute to a kernel value."""

    grams: np.ndarray
    max_length: int

    def project(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by a matrix with a row per n-gram."""
        batch_size = max(_MATRIX_CELLS // len(self.grams), 1)
        batches = (
            texts[start : start + batch_size]
            for start in range(0, len(texts), batch_size)
        )
        return np.concatenate([self.presence(batch) @ matrix for batch in batches])

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a normalised presence vector per text. The norm includes unknown n-grams."""
        rows = np.zeros((len(texts), len(self.grams)))
        for row, text in zip(rows, texts):
            ngrams = hash_distinct_ngrams(text, self.max_length)
            indices = np.searchsorted(self.grams[:-1], ngrams)
            row[indices[self.grams[indices] == ngrams]] = len(ngrams) ** -0.5
        return rows


class Landmarks:
    """Landmark passages, stored as bit-packed presence vectors to save memory during fitting."""

    def __init__(self, passages: Sequence[str], max_length: int):
        ngrams = np.unique(
            np.concatenate([hash_distinct_ngrams(p, max_length) for p in passages])
        )
        self.spectrum = NgramVocabulary(ngrams, max_length)
        self._bits, self._scales = map(np.array, zip(*map(self._pack, passages)))

    def __len__(self) -> int:
        return len(self._scales)

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        values = np.empty((len(texts), len(self)))
        for row, (bits, scale) in zip(values, map(self._pack, texts)):
            row[:] = (
                scale * self._scales * np.bitwise_count(self._bits & bits).sum(axis=1)
            )
        return values

    def _pack(self, text: str) -> tuple[np.ndarray, float]:
        (row,) = self.spectrum.presence([text])
        return (
            np.packbits(np.pad(row > 0, (0, -len(row) % 64))).view(np.uint64),
            row.max(),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the product of the landmarks' presence vectors and their dual coefficients, so
    multiplying by it is equivalent to multiplying the kernel values by the coefficients.
    """

    languages: tuple[str, ...]
    spectrum: NgramVocabulary
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-scoring language and its score for each text."""
        raw_scores = self.spectrum.project(texts, self.weights)
        scores = raw_scores.max(axis=1).clip(0, 1).round(6)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(self.languages)[raw_scores.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, scores, 0.0
        )


def hash_distinct_ngrams(text: str, max_length: int) -> np.ndarray:
    """Return sorted, distinct character n-gram hashes after normalising case and whitespace."""
    normalised = f" {' '.join(text.lower().split())} "
    char_codes = np.frombuffer(normalised.encode("utf-32-le"), "<u4") + np.uint64(1)
    hashes_by_length = [char_codes]
    for prefix_len in range(1, max_length):
        hashes_by_length.append(
            hashes_by_length[-1][:-1] * _HASH_MULTIPLIER + char_codes[prefix_len:]
        )
    hashes = np.sort(np.concatenate(hashes_by_length))
    return hashes[find_run_starts(hashes)]


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 2000,
    n_landmarks: int = 384,
    max_ngram_length: int = 4,
    reg_param: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using up to ``texts_per_language`` texts per language.

    Rows with a null in either column or with no letters are ignored, and duplicates count once.
    If no training rows remain, the model labels every text as undetermined.
    """
    examples = docs.select(F.col("lang").alias("label"), "text")
    examples = examples.filter(F.col("text").rlike(r"\p{L}"))
    with staged(sample_per_label(examples, "text", texts_per_language)) as sample:
        languages = tuple(
            sorted(row.label for row in sample.select("label").distinct().collect())
        )
        if not languages:
            placeholder_vocab = NgramVocabulary(
                np.zeros(1, np.uint64), max_ngram_length
            )
            return LanguageModel((UNDETERMINED,), placeholder_vocab, np.zeros((1, 1)))
        passages = _sample_landmarks(sample, max(n_landmarks // len(languages), 1))
        basis = Landmarks(passages, max_ngram_length)
        products = _compute_kernel_products(sample, basis, languages)

    system_matrix = products[:, : len(basis)] + reg_param * basis.kernel(passages)
    coefficients = np.linalg.lstsq(
        system_matrix, products[:, len(basis) :], rcond=1e-12
    )[0]
    weights = sum(
        basis.spectrum.presence([p]).T * row for p, row in zip(passages, coefficients)
    )
    return LanguageModel(languages, basis.spectrum, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` in [0, 1], based only on the full ``text``.

    Text that is null or has no letters is labelled ``und`` with score 0. Identical texts get
    identical results, and ties go to the language that sorts first.
    """

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(texts, _BLOCK_BYTES):
            columns = model.predict(block.to_pylist())
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return with_struct_fields(docs, predict("text"))


def is_identified(min_score: float = 0.1) -> Column:
    """Check whether ``identify_language`` found a language. Unseen scripts score near 0."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)


def _sample_landmarks(sample: DataFrame, n_per_language: int) -> list[str]:
    """Sample passages at random offsets from random texts in each language."""
    text_hash = F.xxhash64(F.lit("landmark"), "text")
    rank = F.row_number().over(Window.partitionBy("label").orderBy(text_hash))
    length = F.lit(list(_LANDMARK_LENGTHS[::-1]))[(rank - 1) % len(_LANDMARK_LENGTHS)]
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length("text") - length + 1, F.lit(1))
    ).cast("int")
    passages = sample.select(
        F.substr("text", start, length).alias("passage"), rank.alias("place")
    )
    return sorted(
        {
            row.passage
            for row in passages.filter(F.col("place") <= n_per_language).collect()
        }
    )


def _compute_kernel_products(
    sample: DataFrame, basis: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Sum ``K'[K Y]`` across partitions, for kernel matrix ``K`` and one-hot labels ``Y``."""
    shape = len(basis), len(basis) + len(languages)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for block in iter_row_blocks(batches, _BLOCK_BYTES):
            kernel = basis.kernel(block["text"].to_pylist())
            targets = np.array(block["label"].to_pylist())[:, None] == np.array(
                languages
            )
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(accumulate, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)
