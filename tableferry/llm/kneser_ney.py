"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Text is split on ASCII whitespace, with A-Z lowercased. Each text is padded with start tokens and
terminated by one end token, which is predicted like a word. The lowest order is interpolated
with a uniform distribution over the vocabulary plus one token for out-of-vocabulary words.

Spark counts one order at a time, from highest to lowest, into hash-partitioned shards. Lower
orders need continuation counts (numbers of distinct longer n-grams). These are first computed as
if each longer n-gram occurred only once, as most do, and then corrected for the repeated ones
using the next higher order. Counts are pre-aggregated map-side and partitioned by the full
n-gram, so frequent words do not create hot keys.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.llm.array_files import (
    resolve_path,
    is_local_path,
    map_file,
    write_file_atomically,
)
from tableferry.llm.batches import lengths_to_offsets, split_words, iter_text_blocks
from tableferry.llm.expressions import with_struct_fields
from tableferry.llm.hash_arrays import (
    ShardedHashTable,
    hash_rows,
    downcast_unsigned,
    write_shard,
)
from tableferry.llm.ngram_blocks import BLOCK_SCHEMA, merge_counts, pack_counts
from tableferry.session import settings_applied
from tableferry.sources.folders import exists
from tableferry.sources.workspace import materialize, scratch_folder

# Id 0 is reserved for out-of-vocabulary words.
_START, _END, _FIRST_WORD = 1, 2, 3
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_BASE_SMOOTHING = 0.1
_COUNTING_BYTES, _SCORING_BYTES = 8 << 20, 4 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# How often an n-gram ends at or precedes a predicted token, then the higher-order corrections.
_COUNT_NAMES = (
    "ends",
    "precedes",
    "less_count",
    "less_total",
    "less_once",
    "twice",
    "more",
)
# Each shard emits correction blocks for the next lower order, plus one row of count statistics.
_RESULT_SCHEMA = BLOCK_SCHEMA.append(pa.field("tally", pa.list_(pa.int64())))
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class KneserNeyModel:
    """Metadata for a trained model: the location of its tables and its summary statistics.

    ``discounts`` holds the discounts for counts 1, 2 and 3+ at each order, starting from 1.
    ``root`` holds the total unigram count, then the number of unigrams with counts 1, 2 and 3+.
    """

    folder: str
    shards: int
    vocabulary_shards: int
    n_texts: int
    n_tokens: int
    vocabulary_size: int
    discounts: list[list[float]]
    root: list[int]

    @classmethod
    def load(cls, folder: str | os.PathLike) -> "KneserNeyModel":
        """Load a model from a folder written by ``train_language_model``."""
        folder = resolve_path(folder)
        return cls(
            **json.loads(map_file(f"{folder}/model.json").to_pybytes())
            | {"folder": folder}
        )


def train_language_model(
    docs: DataFrame,
    folder: str | os.PathLike,
    order: int = 3,
    shard_size: int = 1_500_000,
) -> KneserNeyModel:
    """Train a model on ``text`` and write it to a new ``folder`` accessible to all executors.

    Each shard holds at most about ``shard_size`` entries. Null text is treated as empty, and rows
    are not deduplicated. Empty input produces a model that assigns every token probability 1.
    """
    spark = docs.sparkSession
    folder = resolve_path(folder)
    texts = docs.select("text")
    if order < 2:
        raise ValueError("the order must be at least 2")
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    with scratch_folder(spark) as scratch, settings_applied(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        word_counts = materialize(_count_words(texts), f"{scratch}/words")
        n_texts = texts.count()
        n_distinct_words, n_words = (
            word_counts.agg(F.count("*"), F.sum("count")).fillna(0).first()
        )
        n_shards = (n_words + n_texts) // shard_size + 1
        counter = _NgramCounter(
            folder, order, n_shards, 4 * n_distinct_words // shard_size + 1
        )
        unigrams = materialize(
            counter.number_words(word_counts, n_texts), f"{scratch}/unigrams"
        )

        corrections, count_stats = counter.empty_blocks(spark), []
        for n in range(order, 0, -1):
            blocks = counter.count(texts, n) if n > 1 else unigrams
            results = materialize(
                counter.store(blocks.union(corrections), n), f"{scratch}/{n}"
            )
            corrections = results.drop("tally")
            count_stats.insert(
                0, results.agg(*(F.sum(results.tally[i]) for i in range(6))).first()
            )

    total, n1, n2, *n3_plus = count_stats[0]
    model = KneserNeyModel(
        folder,
        counter.shards,
        counter.vocabulary_shards,
        n_texts,
        n_tokens=n_words + n_texts,
        vocabulary_size=n_distinct_words + (n_texts > 0),
        discounts=[estimate_discounts(stats[1:5]) for stats in count_stats],
        root=[total, n1, n2, sum(n3_plus)],
    )
    write_file_atomically(f"{folder}/model.json", [json.dumps(asdict(model)).encode()])
    return model


def estimate_discounts(count_of_counts: tuple[int, ...]) -> list[float]:
    """Estimate the three discounts from counts-of-counts 1 to 4, using defaults if too sparse."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def score_documents(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add the log10 probability of each full ``text`` as ``score``, along with its ``perplexity``.

    Also adds ``n_tokens`` (including the end token), ``n_known`` (tokens seen in training) and
    ``base_score`` (a unigram baseline with add-0.1 smoothing). Existing columns with these names
    are replaced. Null text is treated as empty. Scoring is deterministic and requires no shuffle.
    """
    if not is_local_path(model.folder):
        docs.sparkSession.sparkContext.addFile(model.folder, recursive=True)

    @F.arrow_udf(f"struct<{_SCORE_SCHEMA}>")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        return map(scorer.score, iter_text_blocks(texts, _SCORING_BYTES))

    return with_struct_fields(docs, score("text"))


class _TokenBatch:
    """A batch of texts as a flat array of token ``ids``, with start and end tokens per text."""

    def __init__(self, texts: pa.Array, vocabulary: ShardedHashTable, order: int):
        hashes, self._indices, self._offsets = _hash_words(texts)
        ids, self._counts = vocabulary.find(hashes)
        positions = np.column_stack(
            [*[self._offsets[:-1]] * (order - 1), self._offsets[1:]]
        ).ravel()
        special_tokens = np.tile([*[_START] * (order - 1), _END], len(texts))
        self.ids = np.insert(
            downcast_unsigned(ids)[self._indices], positions, special_tokens
        )
        self.is_predicted = self.ids != _START
        self.per_text = np.diff(self._offsets) + 1

    def grams(self, end_positions: np.ndarray, n: int) -> list[np.ndarray]:
        """Return the n-grams ending at the given positions, as one column per word."""
        return [self.ids[end_positions - lag] for lag in range(n - 1, -1, -1)]

    def training_counts(self, n_texts: int) -> np.ndarray:
        """Return the frequency of each predicted token in the training data."""
        return np.insert(self._counts[self._indices], self._offsets[1:], n_texts)


@dataclass(frozen=True)
class _NgramCounter:
    """Spark jobs that count n-grams and write the model's tables."""

    folder: str
    order: int
    shards: int
    vocabulary_shards: int

    def empty_blocks(self, spark: SparkSession) -> DataFrame:
        """Create an empty block per shard, so that shards with no n-grams are still written."""
        return spark.range(self.shards).select("id", F.lit(0), F.lit(None), F.lit(None))

    def number_words(self, word_counts: DataFrame, n_texts: int) -> DataFrame:
        """Write each word's id and count to the vocabulary, and return the unigram blocks.

        Ids are ranked by frequency per shard, so frequent words get small ids that compress well.
        """

        def write_vocab_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by([("count", "descending"), ("hash", "ascending")])
            shard_id = table["shard"][0].as_py()
            counts = table["count"].drop_null().to_numpy()
            hashes = table["hash"].drop_null().to_numpy().view(np.uint64)
            ids = (
                _FIRST_WORD + shard_id + self.vocabulary_shards * np.arange(len(hashes))
            )
            shard_args = f"{self.folder}/vocabulary", shard_id, self.vocabulary_shards
            write_shard(*shard_args, hashes, [ids, counts], compact=False)
            blocks = pack_counts(
                [ids], {"ends": counts, "precedes": counts}, self.shards
            )
            if shard_id == 0:
                special_counts = {
                    "ends": np.array([0, n_texts]),
                    "precedes": np.array([n_texts, 0]),
                }
                blocks += pack_counts(
                    [np.array([_START, _END])], special_counts, self.shards
                )
            return pa.Table.from_pylist(blocks, BLOCK_SCHEMA)

        shard_id = F.shiftright(
            F.shiftrightunsigned("hash", 32) * self.vocabulary_shards, 32
        )
        all_shards = word_counts.sparkSession.range(self.vocabulary_shards).toDF(
            "shard"
        )
        sharded = word_counts.withColumn("shard", shard_id).unionByName(
            all_shards, allowMissingColumns=True
        )
        return sharded.groupBy("shard").applyInArrow(
            write_vocab_shard, from_arrow_schema(BLOCK_SCHEMA)
        )

    def count(self, texts: DataFrame, n: int) -> DataFrame:
        """Count how often each n-gram ends at a predicted token or is its context, as blocks."""

        def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary = ShardedHashTable(
                f"{self.folder}/vocabulary", self.vocabulary_shards, 2
            )
            for block in iter_text_blocks(
                (batch["text"] for batch in batches), _COUNTING_BYTES
            ):
                tokens = _TokenBatch(block, vocabulary, self.order)
                masks = {"ends": tokens.is_predicted}
                if n < self.order:
                    masks["precedes"] = np.roll(tokens.is_predicted, -1)
                positions = np.flatnonzero(np.logical_or.reduce(list(masks.values())))
                counts = {name: mask[positions] for name, mask in masks.items()}
                blocks = pack_counts(tokens.grams(positions, n), counts, self.shards)
                yield pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)

        return texts.mapInArrow(count_blocks, from_arrow_schema(BLOCK_SCHEMA))

    def store(self, blocks: DataFrame, n: int) -> DataFrame:
        """Write each n-gram's count and, below the highest order, its successor counts."""

        def write_ngram_shard(table: pa.Table) -> pa.Table:
            shard_id = table["shard"][0].as_py()
            words, sums = merge_counts(table, n, _COUNT_NAMES)
            counts = sums["ends"] - sums["less_count"]
            columns = [counts]
            if n < self.order:
                total, n1 = (
                    sums["precedes"] - sums[f"less_{name}"]
                    for name in ("total", "once")
                )
                columns += [total, n1, sums["twice"], sums["more"]]
            write_shard(
                f"{self.folder}/order-{n}",
                shard_id,
                self.shards,
                hash_rows(words),
                columns,
            )
            stats = [
                int(counts.sum()),
                *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
            ]
            rows = [{"shard": shard_id, "size": 0, "tally": stats}]
            if n > 1:
                rows += self._corrections(words, sums["ends"], counts)
            return pa.Table.from_pylist(rows, _RESULT_SCHEMA)

        return blocks.groupBy("shard").applyInArrow(
            write_ngram_shard, from_arrow_schema(_RESULT_SCHEMA)
        )

    def _corrections(
        self, words: list[np.ndarray], raw_counts: np.ndarray, counts: np.ndarray
    ) -> list:
        """Build the blocks that correct the next lower order's counts for repeated n-grams."""
        repeated = np.flatnonzero(raw_counts > 1)
        words, raw_counts, counts = (
            [w[repeated] for w in words],
            raw_counts[repeated],
            counts[repeated],
        )
        context_corrections = {
            "less_total": raw_counts - counts,
            "less_once": raw_counts - (counts == 1),
            "twice": counts == 2,
            "more": counts > 2,
        }
        suffix_blocks = pack_counts(
            words[1:], {"less_count": raw_counts - 1}, self.shards
        )
        return suffix_blocks + pack_counts(words[:-1], context_corrections, self.shards)


class _Scorer:
    """Scores texts on a worker using the model's memory-mapped tables."""

    def __init__(self, model: KneserNeyModel):
        folder, self._order, self._model = model.folder, len(model.discounts), model
        if not is_local_path(folder):
            folder = SparkFiles.get(os.path.basename(folder))
        self._vocabulary = ShardedHashTable(
            f"{folder}/vocabulary", model.vocabulary_shards, 2
        )
        self._tables = [
            ShardedHashTable(
                f"{folder}/order-{n}", model.shards, 5 if n < self._order else 1
            )
            for n in range(1, self._order + 1)
        ]

    def score(self, texts: pa.Array) -> pa.StructArray:
        model = self._model
        tokens = _TokenBatch(texts, self._vocabulary, self._order)
        starts = lengths_to_offsets(tokens.per_text)[:-1]
        counts = tokens.training_counts(model.n_texts)
        smoothed_total = model.n_tokens + _BASE_SMOOTHING * (model.vocabulary_size + 1)
        unigram_probs = (counts + _BASE_SMOOTHING) / smoothed_total
        score = np.add.reduceat(np.log10(self._probabilities(tokens)), starts)
        columns = {
            "n_tokens": tokens.per_text,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": score,
            "perplexity": 10 ** (-score / tokens.per_text),
        }
        return pa.record_batch(columns).to_struct_array()

    def _probabilities(self, tokens: _TokenBatch) -> np.ndarray:
        target_positions = np.flatnonzero(tokens.is_predicted)
        all_positions = np.arange(len(tokens.ids))
        probs = 1 / (self._model.vocabulary_size + 1)
        total, *successor_counts = self._model.root
        for n, (table, discounts) in enumerate(
            zip(self._tables, self._model.discounts), 1
        ):
            counts, *context_stats = table.find(
                hash_rows(tokens.grams(all_positions, n))
            )
            counts = counts[target_positions]
            discounted_counts = (
                counts - np.array([0, *discounts])[np.minimum(counts, 3)]
            )
            backoff_mass = sum(
                discount * count for discount, count in zip(discounts, successor_counts)
            )
            interpolated = (discounted_counts + backoff_mass * probs) / np.maximum(
                total, 1
            )
            probs = np.where(total > 0, interpolated, probs)
            if context_stats:
                total, *successor_counts = (
                    column[target_positions - 1] for column in context_stats
                )
        return probs


def _count_words(texts: DataFrame) -> DataFrame:
    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(
            (batch["text"] for batch in batches), 4 * _COUNTING_BYTES
        ):
            hashes, indices, _ = _hash_words(block)
            yield pa.record_batch(
                {"hash": hashes.view(np.int64), "count": np.bincount(indices)}
            )

    partial_counts = texts.mapInArrow(count_blocks, "hash bigint, count bigint")
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and the per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    words = words.dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)
    return hashes, words.indices.to_numpy(), offsets
