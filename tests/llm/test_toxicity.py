"""Test compression-based toxicity scoring on held-out texts with synthetic and dataset labels."""

import random
import zlib

import pytest

from tableferry.llm import queries, toxicity
from tests.llm.texts import (
    INSULTS,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    insert_insults,
    write_corpus,
)
from tests.support import frame, read_records, collect_rows


def generate_labelled_texts(seed, n_texts):
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.randint(30, 200), rng.choice([*SYLLABLES]))
        for _ in range(n_texts)
    ]
    return [
        (insert_insults(rng, t), 1) if n % 5 == 0 else (t, 0)
        for n, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(
        *generate_labelled_texts(1, 300), (None, 1), ("unlabelled", None)
    )
    label_rows = [*enumerate(labels), (0, labels[0]), (None, 1), (9999, 1)]
    return toxicity.fit_toxicity_model(
        documents(spark, texts, toxic="x", label="y"),
        frame(spark, label_rows, "doc_id long, toxic int"),
    )


def score_texts(spark, model, texts):
    scored = toxicity.score_toxicity(
        documents(spark, texts, score="x", predicted="y"), model
    )
    return collect_rows(scored.orderBy("doc_id").select("score", "predicted"))


def test_insults_appear_only_in_toxic_dictionary(model):
    for insult in map(str.encode, INSULTS):
        assert insult in model.dictionaries.toxic
        assert insult not in model.dictionaries.ordinary


def test_unseen_texts_are_classified_correctly(spark, model):
    texts, labels = zip(*generate_labelled_texts(2, 300))
    results = score_texts(spark, model, texts)
    assert tuple(predicted for _, predicted in results) == labels
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for score, predicted in results
    )


def test_edge_case_and_long_clean_texts_are_not_flagged(spark, model):
    assert all(
        0 <= score < 0.7
        for score, _ in score_texts(spark, model, [*EDGE_CASE_TEXTS, LONG_TEXT])
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    passage = insert_insults(rng, generate_text(rng, 60), 8).upper().replace(" ", ", ")
    assert score_texts(spark, model, [f"{LONG_TEXT} {passage}"])[0][1] == 1


def test_held_out_precision_and_recall(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_records(large_dir, "labels")}
    held_out = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.8 * (true_positives + pairs.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + pairs.count((0, 1)))


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts, labels = zip(*generate_labelled_texts(4, 300))
    held_out = [n for n in range(300) if zlib.crc32(str(n).encode()) % 3 == 1]
    label_rows = [(n, 1, labels[n]) for n in held_out]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), labels=label_rows)
    result = queries.toxicity_scores(spark, data_dir).select(
        "doc_id", "held_out", "predicted"
    )
    assert sorted(collect_rows(result)) == [(n, n in held_out, 0) for n in range(300)]
