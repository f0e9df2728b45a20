"""Test the pipeline on synthetic data, its stages on edge cases, and all queries on empty tables."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tableferry.llm import corpus, queries
from tests.llm.texts import (
    LONG_TEXT,
    SYLLABLES,
    generate_text,
    insert_insults,
    write_corpus,
)
from tests.support import frame

QUERIES = [
    queries.stored_token_ids,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.url_verdicts,
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.source_mix,
    queries.byte_pair_round_trip,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.keep_known_languages, [1, 2, 2, None]),
        (corpus_pipeline.drop_toxic, [1, 2, 2, 3, 4, None]),
        (corpus_pipeline.drop_near_duplicates, [1, 2, 3, None]),
        (corpus_pipeline.mix_sources, [1, *[2, 2, 3, 4, None] * 3]),
        (corpus_pipeline.encode_tokens, [1, 2, 2, 3, 4, None]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_column_name_conflicts(
    spark, tmp_path, stage, kept_ids
):
    records = [
        (1, LONG_TEXT, "aa", "long", None),
        *[(2, "ther hean onre", "aa", None, 14)] * 2,
        (3, None, None, None, None),
        (4, "", "aa", None, 0),
        (None, "inedth haaten", None, None, 13),
    ]
    docs = frame(
        spark, records, "doc_id long, text string, lang string, source string, n long"
    )
    conflicting = (
        "score lang_pred predicted label fingerprint key size copies kind ids".split()
    )
    docs = docs.toDF(*corpus.DOCUMENTS.columns).selectExpr(
        "*", *(f"'x' {c}" for c in conflicting)
    )
    result = stage(spark, docs, write_corpus(tmp_path))
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept_ids)
    assert (
        result.columns == corpus.DOCUMENTS.columns
        or stage is corpus_pipeline.encode_tokens
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    languages = [rng.choice([*SYLLABLES]) for _ in range(240)]
    texts = [
        generate_text(rng, rng.randint(40, 160), language) for language in languages
    ]
    toxic_ids = set(range(0, 240, 6))
    texts = [
        insert_insults(rng, text) if n in toxic_ids else text
        for n, text in enumerate(texts)
    ]
    texts += [texts[1], texts[2].replace(" ", "\n"), None, "", "12 34"]
    languages += [languages[1], None, None, "aa", "bb"]
    records = [(n, *row, f"s{n % 4}") for n, row in enumerate(zip(texts, languages))]
    labels = [(n, 1, int(n in toxic_ids)) for n in range(200)]
    data_dir = write_corpus(tmp_path, documents=records, labels=labels)

    encoded = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    (run_dir,) = tmp_path.glob("corpus/*")
    stages = [pq.read_table(run_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(stage.column_names == corpus.DOCUMENTS.columns for stage in stages)
    identified, non_toxic, deduplicated, mixed = (
        sorted(s["doc_id"].to_pylist()) for s in stages
    )
    assert identified == list(range(242))
    assert non_toxic == [n for n in identified if n not in toxic_ids]
    assert deduplicated == non_toxic[:-2]

    word_counts = Counter()
    total_words = sum(len(texts[n].split()) for n in deduplicated)
    for n in mixed:
        word_counts[n % 4] += len(texts[n].split())
    assert set(mixed) <= set(deduplicated)
    targets = [total_words * weight / 13 for weight in (5, 2, 1, 5)]
    assert [word_counts[n] for n in range(4)] == pytest.approx(targets, abs=20)

    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path(corpus.BYTE_TOKENIZER))
    assert sorted(row.doc_id for row in encoded) == mixed
    assert all(row.ids == tokenizer.encode(texts[row.doc_id]).ids for row in encoded)
