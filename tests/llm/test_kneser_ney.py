"""Test the Kneser-Ney model against a recursive, dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tableferry.llm import queries
from tableferry.llm.hash_arrays import (
    ShardedHashTable,
    hash_rows,
    assign_shards,
    write_shard,
)
from tableferry.llm.kneser_ney import (
    KneserNeyModel,
    score_documents,
    train_language_model,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    write_corpus,
)
from tests.support import collect_rows

START, END = "<start token>", "<end token>"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        self.vocabulary = list(self.followers.get((), ()))
        self.sums = {
            context: (
                sum(next_counts.values()),
                sum(self.discount(context, c) for c in next_counts.values()),
            )
            for context, next_counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return discounts
        return [0.5, 1.0, 1.5]

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3) - 1] if count else 0

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(ngram[-1], 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def generate_markov_text(rng):
    """Generate text from a Markov chain in which each word strongly depends on the previous one."""
    word_id, words = 0, []
    for _ in range(rng.randrange(60)):
        word_id = (3 * word_id + int(rng.paretovariate(1))) % 400
        words.append(f"w{word_id}")
    return " ".join(words)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS[::2],
        *(generate_markov_text(rng) for _ in range(150)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts[-20:],
        *(generate_markov_text(rng) for _ in range(20)),
        LONG_TEXT,
    ]
    train_language_model(
        documents(spark, train_texts), tmp_path / "model", order, shard_size=700
    )
    model = KneserNeyModel.load(tmp_path / "model")
    reference = ReferenceModel(train_texts, order)
    assert model.discounts[-1] == pytest.approx(reference.discounts[order])
    assert model.discounts[-1] != [0.5, 1.0, 1.5]

    context = reference.grams(train_texts[-1])[-1][:-1]
    outcomes = [*reference.vocabulary, "unknown"]
    assert sum(
        reference.probability((*context, word)) for word in outcomes
    ) == pytest.approx(1)

    scored = (
        score_documents(documents(spark, texts, score="x"), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [reference.score(text) for text in texts]
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-9)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scored
    )


def test_query_excludes_held_out_texts_from_training_and_beats_unigram_baseline(
    spark, tmp_path
):
    rng = random.Random(9)
    texts = [*EDGE_CASE_TEXTS, *(generate_markov_text(rng) for _ in range(400))]
    held_out = [zlib.crc32(str(n).encode()) % 10 == 0 for n in range(len(texts))]
    token_lists = [[*split_lowercase_words(text), END] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(token_lists, held_out)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    result = queries.language_model_scores(spark, data_dir).orderBy("doc_id").collect()
    for row, tokens, is_held_out in zip(result, token_lists, held_out, strict=True):
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        unigram_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
    assert sum(row.score - 0.6 * row.base_score for row in result if row.held_out) > 0


def test_model_trained_on_empty_corpus_assigns_probability_one(spark, tmp_path):
    model = train_language_model(documents(spark, []), tmp_path / "model")
    scored = score_documents(documents(spark, ["any text"]), model)
    assert collect_rows(
        scored.select("n_tokens", "n_known", "score", "perplexity")
    ) == [(3, 0, 0, 1)]


@pytest.mark.parametrize("compact", [True, False])
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(tmp_path, compact):
    keys = np.arange(20_000)
    hashes = hash_rows([keys])
    columns = np.stack([keys + 1, keys % 3 << 40])
    for shard in range(3):
        mask = (assign_shards(hashes, 3) == shard) & (keys % 2 == 0)
        write_shard(str(tmp_path), shard, 3, hashes[mask], columns[:, mask], compact)
    actual = ShardedHashTable(str(tmp_path), shards=3, width=2).find(hashes)
    assert np.array_equal(actual, columns * (keys % 2 == 0))
