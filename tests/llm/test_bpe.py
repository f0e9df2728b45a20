"""Test byte-pair encoding and decoding against the ``tokenizers`` library."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableferry.llm import bpe, queries
from tableferry.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tests.support import frame, read_records, collect_rows


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("ab \n'sl0.-", max_size=60), min_size=1, max_size=6)
)
def test_encoding_matches_library_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_edge_case_and_long_texts_round_trip(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT.replace(" ", "")]
    docs = documents(spark, texts, ids="x", fields="kept")
    result = bpe.decode(bpe.encode(docs, codec), codec).orderBy("doc_id")
    assert collect_rows(result.select("ids", "decoded", "fields")) == [
        (library.encode(text or "").ids, text or "", "kept") for text in texts
    ]


def test_decoding_invalid_ids_matches_library(spark, codec, library):
    partial_char_ids = library.encode("🌿").ids[:-1]
    id_lists = [[], [*partial_char_ids, 64], [64, 999_999, 50_256], list(range(256))]
    ids_df = frame(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row[1] for row in collect_rows(bpe.decode(ids_df, codec))] == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_file(get_tokenizer_path(WORD_TOKENIZER))


def test_query_returns_digests_of_ids_and_text(spark, small_dir, library):
    def build_expected_row(row):
        ids = library.encode(row["text"]).ids
        payloads = ",".join(map(str, ids)), row["text"]
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(p.encode()).hexdigest() for p in payloads),
        )

    expected = map(build_expected_row, read_records(small_dir, "documents"))
    assert sorted(
        collect_rows(queries.byte_pair_round_trip(spark, small_dir))
    ) == sorted(expected)
