"""Test the string kernel against a set-based reference, and the classifier on held-out texts."""

import math
import random
import zlib

import numpy as np
import pytest

from tableferry.llm import language_id, queries
from tableferry.llm.language_id import Landmarks
from tableferry.llm.sampling import sample_per_label
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import frame, read_records, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labelled_rows = [
        (generate_text(rng, rng.randint(3, 200), lang), lang)
        for lang in [*SYLLABLES] * 60
    ]
    invalid_rows = [(None, "dd"), ("123 !", "dd"), ("unlabelled", None)]
    docs = frame(spark, labelled_rows + invalid_rows, "text string, lang string")
    return language_id.fit_language_model(docs)


def predict_languages(spark, model, texts):
    predictions = language_id.identify_language(
        documents(spark, texts, score="x", lang="dd"), model
    )
    return collect_rows(predictions.orderBy("doc_id").select("lang_pred", "score"))


def test_kernel_equals_normalised_shared_substring_count():
    def extract_substrings(text):
        return {
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        }

    landmarks = ["banana band", "éa 🌿"]
    texts = ["bandana", "banana band", "🌿 xyz", "q"]
    basis = Landmarks(landmarks, 3)
    spectrum = basis.spectrum
    expected = [
        [
            len(a & b) / math.sqrt(len(a) * len(b))
            for b in map(extract_substrings, landmarks)
        ]
        for a in map(extract_substrings, texts)
    ]
    assert np.allclose(basis.kernel(texts), expected)
    assert np.allclose(
        spectrum.project(texts, spectrum.presence(landmarks).T), expected
    )


def test_identifies_language_of_short_and_long_unseen_texts(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 40
    texts = [generate_text(rng, rng.choice([4, 300]), lang) for lang in languages]
    predictions = predict_languages(spark, model, texts)
    assert model.languages == tuple(SYLLABLES)
    assert [language for language, _ in predictions] == languages


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, (language, score) in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS)
    ):
        assert (language == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= 1


def test_identifies_single_known_words_but_not_unseen_scripts(spark, model):
    texts = [
        "это русский текст о разных вещах",
        "日本語のテキストです",
        None,
        "Lichkeit.",
        "ther",
    ]
    predictions = language_id.identify_language(documents(spark, texts), model)
    assert sorted(
        collect_rows(predictions.filter(language_id.is_identified())[["doc_id"]])
    ) == [(3,), (4,)]


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{generate_text(random.Random(3), 12, 'bb')} " * 300 + LONG_TEXT
    assert predict_languages(spark, model, [text])[0][0] == "aa"


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_records(medium_dir, "documents")
    }
    held_out = (
        queries.predicted_languages(spark, medium_dir).filter("held_out").collect()
    )
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(40) if zlib.crc32(str(n).encode()) % 4 == 2]
    records = [
        (n, f"text {n}", "secret" if n in held_out_ids else None) for n in range(40)
    ]
    result = collect_rows(
        queries.predicted_languages(spark, write_corpus(tmp_path, documents=records))
    )
    assert sorted(result) == [(n, n in held_out_ids, "und", 0) for n in range(40)]


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    label_expr = "if(id < 7, 'rare', 'common') AS label"
    df = spark.range(5000).selectExpr(label_expr, "id % 4000 AS n")
    first, second = (
        sample_per_label(df.repartition(n_partitions), "n", 50)
        for n_partitions in (2, 5)
    )
    assert sorted(collect_rows(first.groupBy("label").count())) == [
        ("common", 50),
        ("rare", 7),
    ]
    assert sorted(collect_rows(first)) == sorted(collect_rows(second))
