"""Compression-based toxicity classification using two zstandard dictionaries.

Each sliding window of a text is compressed with one dictionary trained on toxic text and one
trained on non-toxic text. A window's gain is the number of bytes the first saves over the second.
A holdout set calibrates the log odds of each gain and the decision threshold.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.batches import lengths_to_offsets, iter_text_blocks
from tableferry.llm.contrast_dictionaries import MIN_MATCH, train_segments
from tableferry.llm.sampling import sample_per_label
from tableferry.session import run_concurrently
from tableferry.sources.workspace import staged

# The score that the calibrated threshold is mapped to.
TOXICITY_THRESHOLD = 0.7

# Below 64 bytes zstandard stores literals raw, so only dictionary matches affect compressed size.
_WINDOW, _STRIDE = 60, 44
# zstandard stores input raw if it barely compresses. Zero padding makes every window compressible.
_ZERO_RUN = 24
_MAX_GAIN = 6
_MIN_THRESHOLD = 1.0
_WINDOWS_PER_CALL = 1 << 15
_BLOCK_BYTES = 1 << 20
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class Dictionaries:
    """The raw content of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, sample: DataFrame) -> "Dictionaries":
        """Train both dictionaries, padded so match offsets take the same number of bits in each."""
        contents = [
            "\x01".join(segments).encode() for segments in train_segments(sample)
        ]
        pad_length = 1 << (max(map(len, contents)) + 4 * _WINDOW).bit_length()
        return cls(
            *(
                b"\x01" * _WINDOW + content + b"\x01" * pad_length
                for content in contents
            )
        )


class WindowCompressor:
    """Compresses windows with both dictionaries."""

    def __init__(self, dictionaries: Dictionaries):
        self._compressors = [
            _build_compressor(dictionaries.ordinary),
            _build_compressor(dictionaries.toxic),
        ]

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's per-window gains in bytes, clipped to ``[0, _MAX_GAIN]``."""
        windows_per_text = [_sliding_windows(text) for text in texts]
        windows = np.pad(np.concatenate(windows_per_text), ((0, 0), (0, _ZERO_RUN)))
        batches = np.split(
            windows, range(_WINDOWS_PER_CALL, len(windows), _WINDOWS_PER_CALL)
        )
        ordinary_lengths, toxic_lengths = (
            np.concatenate(
                [_compressed_lengths(compressor, batch) for batch in batches]
            )
            for compressor in self._compressors
        )
        gains = (ordinary_lengths - toxic_lengths).clip(0, _MAX_GAIN).astype(np.uint8)
        return np.split(
            gains, lengths_to_offsets([len(rows) for rows in windows_per_text])[1:-1]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the toxicity log odds of each gain, and the decision threshold."""

    dictionaries: Dictionaries
    log_odds: np.ndarray
    threshold: float

    def score(self, gains: np.ndarray) -> float:
        """Scale a text's log odds to [0, 1], mapping ``threshold`` to ``TOXICITY_THRESHOLD``."""
        margin = math.asinh(
            compute_toxicity_log_odds(gains, self.log_odds)
        ) - math.asinh(self.threshold)
        return TOXICITY_THRESHOLD / (
            TOXICITY_THRESHOLD + (1 - TOXICITY_THRESHOLD) * math.exp(-1.5 * margin)
        )


def compute_toxicity_log_odds(gains: np.ndarray, log_odds: np.ndarray) -> float:
    """Return the log odds that a text is toxic either as a whole or in some span.

    The highest-scoring span is penalized by the number of spans to avoid length bias.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(log_odds[gains])])
    max_span_score = (
        prefix_sums - np.minimum.accumulate(prefix_sums)
    ).max() - 2 * math.log(len(gains))
    return float(np.logaddexp(prefix_sums[-1], max_span_score)) - math.log(2)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, texts_per_class: int = 4000
) -> ToxicityModel:
    """Fit a model on at most ``texts_per_class`` texts for each ``labels.toxic`` value (1 and 0).

    The tables are joined on ``doc_id``. Null texts, ids and labels are ignored, and duplicates
    count once. A third of the sample is held out to calibrate dictionaries trained on the rest;
    the final dictionaries are trained on the full sample. Without examples of both classes, the
    model classifies nothing as toxic.
    """

    @F.arrow_udf("array<string>")
    def distinct_words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(texts, _BLOCK_BYTES):
            words = [set(_normalize(text).split()) for text in block.to_pylist()]
            yield pa.array(words, pa.list_(pa.string()))

    examples = _sample_labelled_texts(docs, labels, texts_per_class)
    # The sample is small but CPU-intensive, so repartition it to use all cores.
    repartitioned = examples.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    )
    with staged(repartitioned.withColumn("words", distinct_words("text"))) as sample:
        dictionaries, (log_odds, threshold) = run_concurrently(
            docs.sparkSession,
            lambda: Dictionaries.train(sample),
            lambda: _calibrate(sample),
        )
    return ToxicityModel(dictionaries, log_odds, threshold)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``predicted`` columns.

    ``predicted`` is 1 if the score is at least ``TOXICITY_THRESHOLD`` and 0 otherwise. The score
    depends only on the full ``text``, so identical texts get identical scores. Null text is
    treated as empty and scores low. No shuffle is required.
    """

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_gains = WindowCompressor(model.dictionaries)
        for block in iter_text_blocks(texts, _BLOCK_BYTES):
            yield pa.array(
                [model.score(gains) for gains in compute_gains(block.to_pylist())]
            )

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, texts_per_class: int
) -> DataFrame:
    """Sample labels first, then fetch texts, to avoid shuffling texts or joining them to all labels."""
    doc_labels = labels.select((F.col("toxic") == 1).alias("label"), "doc_id")
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = F.broadcast(
        sample_per_label(doc_labels, "doc_id", texts_per_class)
    )
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
        .dropna()
        .distinct()
    )


def _calibrate(sample: DataFrame) -> tuple[np.ndarray, float]:
    """Estimate the log odds of each gain and the decision threshold on a holdout set."""
    held_out = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    dictionaries = Dictionaries.train(sample.filter(~held_out))

    @F.arrow_udf("binary")
    def window_gains(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_gains = WindowCompressor(dictionaries)
        for block in iter_text_blocks(texts, _BLOCK_BYTES):
            yield pa.array(
                [gains.tobytes() for gains in compute_gains(block.to_pylist())]
            )

    rows = sample.filter(held_out).select("label", window_gains("text")).collect()
    examples = [(is_toxic, np.frombuffer(gains, np.uint8)) for is_toxic, gains in rows]
    counts = np.zeros((2, _MAX_GAIN + 1))
    for is_toxic, gains in examples:
        counts[int(is_toxic)] += np.bincount(gains, minlength=_MAX_GAIN + 1)
    ordinary_log_probs, toxic_log_probs = np.log(
        (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    )
    # Log odds must be non-decreasing in gain, and zero gain must never indicate toxicity.
    log_ratios = toxic_log_probs - ordinary_log_probs
    log_odds = np.maximum.accumulate([min(log_ratios[0], 0), *log_ratios[1:]])
    scored = sorted(
        (compute_toxicity_log_odds(gains, log_odds), is_toxic)
        for is_toxic, gains in examples
    )
    return log_odds, _find_best_threshold(scored)


def _find_best_threshold(scored: list[tuple[float, bool]]) -> float:
    """Return the lowest midpoint between ascending scores that minimizes misclassifications."""
    scored = [(0.0, False), *(example for example in scored if example[0] > 0)]
    threshold, errors, min_errors = 0.0, 0, math.inf
    for (score, is_toxic), (next_score, _) in zip(scored, scored[1:]):
        errors += 1 if is_toxic else -1
        if next_score > score and errors < min_errors:
            threshold = (score + next_score) / 2
            min_errors = errors
    return max(threshold, _MIN_THRESHOLD)


def _normalize(text: str) -> bytes:
    """Lowercase the text, strip ASCII punctuation and surround each word with spaces."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split(), b""]
    )


def _sliding_windows(text: str) -> np.ndarray:
    content = _normalize(text)
    steps = max(math.ceil((len(content) - _WINDOW) / _STRIDE), 0)
    padded = content.ljust(steps * _STRIDE + _WINDOW, b"\0")
    return np.ndarray((steps + 1, _WINDOW), np.uint8, padded, strides=(_STRIDE, 1))


def _build_compressor(content: bytes) -> "zstandard.ZstdCompressor":
    size_log = max(len(content).bit_length(), 15)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=MIN_MATCH,
        window_log=size_log + 1,
        hash_log=size_log,
        chain_log=size_log,
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_lengths(
    compressor: "zstandard.ZstdCompressor", rows: np.ndarray
) -> np.ndarray:
    n_rows, width = rows.shape
    spans = np.column_stack([np.arange(n_rows) * width, np.full(n_rows, width)]).astype(
        np.uint64
    )
    windows = zstandard.BufferWithSegments(rows.tobytes(), spans.tobytes())
    return np.fromiter(
        map(len, compressor.multi_compress_to_buffer(windows)), np.int16, n_rows
    )
