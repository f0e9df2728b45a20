"""Queries that run each operator on a table in a data directory, one row per document or page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm import (
    bpe,
    corpus,
    kneser_ney,
    language_id,
    mixing,
    quality,
    simhash,
    token_store,
    toxicity,
    url_filter,
)
from tableferry.llm.corpus import read_documents
from tableferry.llm.sampling import fold
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import materialize, new_output_path

_BASIC_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store and read back their offsets, lengths and checksums."""
    store_dir = store_dir or new_output_path(spark, "token_store")
    tokenizer_path = corpus.get_tokenizer_path(corpus.WORD_TOKENIZER, tokenizer_dir)
    docs = read_documents(spark, data_dir)
    token_store.write_token_store(
        docs, store_dir, tokenizer_path, corpus.END_OF_DOCUMENT
    )
    stored = token_store.read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, short-or-repetitive flag and overall pass flag."""
    evaluated = quality.evaluate_quality(
        read_documents(spark, data_dir), report=_BASIC_METRICS
    )
    base_failed = quality.TOO_SHORT.fails(F.col) | quality.REPETITIVE.fails(F.col)
    return evaluated.select(
        "doc_id", *_BASIC_METRICS, base_failed.alias("base_failed"), "kept"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every document with a trigram model trained on a 90% split."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", fold("doc_id", 10) == 0
    )
    model_dir = model_dir or new_output_path(spark, "language_model")
    model = kneser_ney.train_language_model(docs.filter(~F.col("held_out")), model_dir)
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return kneser_ney.score_documents(docs, model).select(
        *("doc_id", "held_out", "n_tokens", "n_known", train_tokens),
        *("base_score", "score", "perplexity"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the URL rules or a model trained on them."""
    classified = url_filter.classify_urls(
        scan_table(spark, data_dir, corpus.PAGES), corpus.URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on a 75% split."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", fold("doc_id", 4) == 2
    )
    model = language_id.fit_language_model(docs.filter(~F.col("held_out")))
    predictions = language_id.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = fold("doc_id", 3) == 1
    labels = scan_table(spark, data_dir, corpus.LABELS).filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    size = corpus.word_count().alias("size")
    doc_sizes = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    plan = mixing.plan_mix(doc_sizes, corpus.assign_source_weights(doc_sizes))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.from_file(
        corpus.get_tokenizer_path(corpus.BYTE_TOKENIZER, tokenizer_dir)
    )
    return bpe.encode(read_documents(spark, data_dir), codec, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
