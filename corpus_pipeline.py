"""Convert raw documents to token IDs: filter by language and toxicity, deduplicate, mix, encode.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return the ``documents`` schema. Every stage accepts nulls in any column, processes texts
without truncation, drops extra columns regardless of their names, and returns an empty DataFrame
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm import bpe, corpus, language_id, mixing, simhash, toxicity
from tableferry.llm.corpus import DOCUMENTS, LABELS
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import materialize, new_output_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's labelled languages.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from
    training, but if every ``lang`` is null, the result is empty. Duplicate rows are kept or
    dropped together.
    """
    identified = language_id.identify_language(
        docs, language_id.fit_language_model(docs)
    )
    return identified.filter(language_id.is_identified()).select(DOCUMENTS.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Null and empty texts are kept. Nothing is dropped unless the labelled documents include both
    classes. Duplicate rows are kept or dropped together.
    """
    model = toxicity.fit_toxicity_model(docs, scan_table(spark, sf_dir, LABELS))
    scored = toxicity.score_toxicity(docs, model)
    return scored.filter(F.col("predicted") == 0).select(DOCUMENTS.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Rows with the same ID are deduplicated, and rows with a
    null ID are identified by a hash of their text.
    """
    return simhash.drop_near_duplicates(docs).select(DOCUMENTS.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight; upsampled copies keep their ID.

    Null is treated as a separate source, and duplicate rows count as separate documents. A text
    with no words is included only once per full pass over its source.
    """
    sized = docs.select(DOCUMENTS.columns).withColumn("size", corpus.word_count())
    return mixing.mix_sources(sized, corpus.assign_source_weights(docs)).drop("size")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``source``, ``n_tokens`` and token ``ids``.

    Every row is encoded, including duplicates. A null or empty text produces no tokens.
    """
    codec = bpe.BytePairCodec.from_file(
        corpus.get_tokenizer_path(corpus.BYTE_TOKENIZER)
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return bpe.encode(docs, codec).select("doc_id", "source", n_tokens, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Output is written to a new directory under ``output_dir`` (default: the shared directory).
    """
    docs = corpus.read_documents(spark, sf_dir)
    run_dir = new_output_path(spark, "corpus", output_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
