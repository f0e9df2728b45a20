"""Test the token store against the tokenizers library, and Elias-Fano coding against lists."""

import itertools
import random
import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableferry.llm import queries
from tableferry.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tableferry.llm.elias_fano import EliasFano
from tableferry.llm.token_store import TokenShard, read_token_store, write_token_store
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tests.support import frame, read_records, collect_rows


def expected_documents(records, tokenizer_name, end_id=2):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    offset = 0
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=400))
@example([0] * 300 + [2**40] * 300)
@example([2**64 - 1])
def test_select_returns_every_value(values):
    values = sorted(values)
    reversed_indices = np.arange(len(values))[::-1]
    assert EliasFano.encode(values).select(reversed_indices).tolist() == values[::-1]


def test_encoded_offsets_use_near_minimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 100_000))
    bits_per_offset = (
        8 * sum(part.nbytes for part in EliasFano.encode(offsets)) / len(offsets)
    )
    assert bits_per_offset < np.log2(offsets[-1] / len(offsets)) + 2.3


def test_descending_values_and_out_of_range_indices_raise():
    with pytest.raises(ValueError, match="descend"):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 2), (BYTE_TOKENIZER, 70_000)]
)
def test_stored_ids_match_reference_tokenizer_in_order(spark, tmp_path, name, end_id):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *EDGE_CASE_TEXTS]
    docs = documents(spark, texts, start="x", shard="y")
    write_token_store(docs, tmp_path, get_tokenizer_path(name), end_id, shard_bytes=200)
    stored = collect_rows(read_token_store(spark, tmp_path).orderBy("start"))
    assert stored == list(expected_documents(enumerate(texts), name, end_id))

    shards = [
        TokenShard(str(path.with_suffix(""))) for path in sorted(tmp_path.glob("*.ids"))
    ]
    assert len(shards) > 3
    shard_docs = [ids.astype("<u4").tobytes() for ids in itertools.chain(*shards)]
    assert shard_docs == [row[-1] for row in stored]


def test_word_boundaries_are_preserved_under_unicode_normalisation(spark, tmp_path):
    rng = random.Random(1)
    characters = "aAs'1.  \n\u00a0İΣ\u0301\u0323\u0344\u0f73\u1100\u1161🌿"
    texts = ["".join(rng.choices(characters, k=200)) for _ in range(300)]
    write_token_store(
        documents(spark, texts), tmp_path, get_tokenizer_path(WORD_TOKENIZER), 2
    )
    stored = collect_rows(read_token_store(spark, tmp_path).orderBy("start"))
    assert stored == list(expected_documents(enumerate(texts), WORD_TOKENIZER))


def test_null_duplicate_and_extreme_doc_ids_are_stored(spark, tmp_path):
    records = [
        (None, "a"),
        (-(2**63), "b"),
        (7, "c"),
        (7, "c"),
        (7, "d"),
        (2**63 - 1, None),
    ]
    docs = frame(spark, records[::-1], "doc_id bigint, text string")
    write_token_store(docs, tmp_path, get_tokenizer_path(WORD_TOKENIZER), 2)
    stored = collect_rows(read_token_store(spark, tmp_path).orderBy("start"))
    assert stored == list(expected_documents(records, WORD_TOKENIZER))
    with pytest.raises(FileExistsError):
        write_token_store(docs, tmp_path, get_tokenizer_path(WORD_TOKENIZER), 2)


def test_query_returns_offset_and_checksum_per_document(spark, small_dir):
    records = sorted(
        (row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")
    )
    reference_docs = expected_documents(records, WORD_TOKENIZER)
    expected = [(*row[:3], zlib.crc32(row[3])) for row in reference_docs]
    assert sorted(collect_rows(queries.stored_token_ids(spark, small_dir))) == expected
