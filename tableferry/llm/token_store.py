"""Token ids stored in flat binary files, with Elias-Fano encoded document boundaries.

A store is a directory with two files per shard. ``<shard>.ids`` contains the concatenated token
ids as little-endian 16-bit or 32-bit integers. ``<shard>.index`` contains two Elias-Fano
sequences: the document boundaries and the document ids. The Parquet table ``manifest`` lists the
shards with their global token offsets. It is written last, so a store without a manifest is
incomplete. Shard writes are idempotent: a retried task rewrites the same files.
"""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableferry.llm.array_files import (
    resolve_path,
    map_arrays,
    map_file,
    write_arrays,
    write_file_atomically,
)
from tableferry.llm.batches import (
    to_list_array,
    expand_pieces,
    lengths_to_offsets,
    iter_row_blocks,
    split_words,
    iter_text_blocks,
)
from tableferry.llm.elias_fano import EliasFano
from tableferry.sources.folders import exists
from tableferry.sources.workspace import staged

_SHARD_SCHEMA = "shard string, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_BYTES_PER_CALL, _WORDS_PER_CALL = 128 << 10, 256

# Tokenizer steps whose output never depends on context across a whitespace boundary.
_WORDWISE_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WHITESPACE_PRETOKENIZERS = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
_REGEX_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class TokenShard:
    """A memory-mapped shard that gives training loops random access to its documents."""

    def __init__(self, path: str):
        (id_bytes, self._first_doc_id), *sequences = map_arrays(f"{path}.index")
        self.boundaries = EliasFano(*sequences[:4])
        self._doc_ids = EliasFano(*sequences[4:])
        self.ids = np.frombuffer(map_file(f"{path}.ids"), f"<u{id_bytes}")

    def __len__(self) -> int:
        return self.boundaries.size - 1

    def __getitem__(self, index: int) -> np.ndarray:
        start, stop = self.boundaries.select([index, index + 1])
        return self.ids[start:stop]

    def doc_ids(self) -> pa.Array:
        """Return the document ids in storage order, nulls first."""
        id_offsets = self._doc_ids.select(np.arange(self._doc_ids.size)).view(np.int64)
        null_ids = pa.nulls(len(self) - len(id_offsets), pa.int64())
        return pa.concat_arrays([null_ids, pa.array(id_offsets + self._first_doc_id)])

    @staticmethod
    def write(
        path: str, doc_ids: pa.Array, ids: np.ndarray, boundaries: np.ndarray
    ) -> None:
        """Write a shard. ``doc_ids`` must be sorted in ascending order, nulls first."""
        non_null_ids = doc_ids.drop_null().to_numpy()
        first_doc_id = non_null_ids[0] if len(non_null_ids) else 0
        sequences = EliasFano.encode(boundaries), EliasFano.encode(
            (non_null_ids - first_doc_id).view(np.uint64)
        )
        write_file_atomically(f"{path}.ids", [ids])
        write_arrays(
            f"{path}.index",
            [np.array([ids.itemsize, first_doc_id]), *chain(*sequences)],
        )


def write_token_store(
    docs: DataFrame,
    store_dir: str | os.PathLike,
    tokenizer_path: str | os.PathLike,
    eos_id: int,
    shard_bytes: int = 32 << 20,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and store all ids in ascending ``doc_id`` order.

    ``store_dir`` must be accessible to all executors and must not already contain a store. Each
    shard covers about ``shard_bytes`` of text. Null or empty text is stored as just ``eos_id``.
    Every row is stored, with null ids first and duplicate ids ordered by text. Other columns are
    ignored, and empty input produces a store with no shards.
    """
    store_dir, tokenizer_json = resolve_path(store_dir), Path(tokenizer_path).read_text(
        encoding="utf-8"
    )
    by_word = _encodes_word_by_word(json.loads(tokenizer_json))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        dtype = (
            "<u2" if max(tokenizer.get_vocab_size() - 1, eos_id) < 1 << 16 else "<u4"
        )
        for block_index, block in enumerate(iter_row_blocks(batches, shard_bytes)):
            encoded = (_encode_words if by_word else _encode_texts)(
                tokenizer, block["text"], dtype
            )
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
            shard_name = f"part-{TaskContext.get().partitionId():07}-{block_index:05}"
            boundaries = offsets + np.arange(len(offsets))
            TokenShard.write(
                f"{store_dir}/{shard_name}", block["doc_id"], ids, boundaries
            )
            yield pa.record_batch(
                {
                    "shard": [shard_name],
                    "n_documents": [len(block)],
                    "n_tokens": [len(ids)],
                }
            )

    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    if exists(docs.sparkSession, f"{store_dir}/manifest"):
        raise FileExistsError(f"{store_dir} holds a token store already")
    with staged(sorted_docs.mapInArrow(write_shards, _SHARD_SCHEMA)) as shards:
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        shards.withColumn("start", start).write.parquet(f"{store_dir}/manifest")


def read_token_store(spark: SparkSession, store_dir: str | os.PathLike) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian unsigned 32-bit integers, regardless of on-disk width.
    """
    store_dir = resolve_path(store_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{store_dir}/{entry['shard']}")
            bounds = shard.boundaries.select(np.arange(len(shard) + 1)).astype(np.int64)
            ids = [
                tokens.astype("<u4").tobytes()
                for tokens in np.split(shard.ids, bounds[1:-1])
            ]
            columns = [
                shard.doc_ids(),
                bounds[:-1] + entry["start"],
                np.diff(bounds),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.parquet(f"{store_dir}/manifest")
    n_partitions = max(manifest.count(), 1)
    return manifest.repartition(n_partitions, "shard").mapInArrow(
        read_shards, _DOCUMENT_SCHEMA
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array, dtype: str) -> pa.ListArray:
    blocks = (block.to_pylist() for block in iter_text_blocks([texts], _BYTES_PER_CALL))
    encoded = (
        tokenizer.encode_batch_fast(block, add_special_tokens=False) for block in blocks
    )
    return _build_id_lists(
        (encoding.ids for encoding in chain.from_iterable(encoded)), dtype
    )


def _encode_words(tokenizer: Tokenizer, texts: pa.Array, dtype: str) -> pa.ListArray:
    """Return the same ids as ``_encode_texts``, tokenizing each distinct word only once.

    Words containing only a-z need no preprocessing, so they go directly to the tokenizer's model.
    """
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    is_piece = np.array(pc.match_substring_regex(words.dictionary, r"\A[a-z]+\z"))
    piece_ids = (
        [t.id for t in tokenizer.model.tokenize(piece)] for piece in distinct[is_piece]
    )
    ids = _build_id_lists(
        chain(piece_ids, _encode_joined(tokenizer, distinct[~is_piece])), dtype
    )
    indices = (
        np.where(is_piece, is_piece.cumsum(), is_piece.sum() + (~is_piece).cumsum()) - 1
    )
    return expand_pieces(ids.take(indices), words.indices, offsets)


def _encode_joined(tokenizer: Tokenizer, words: np.ndarray) -> Iterator[list[int]]:
    """Yield each word's token ids, batching words to amortize the tokenizer's per-call overhead."""
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        prefixed = [
            f" {word}" for word in words[batch_start : batch_start + _WORDS_PER_CALL]
        ]
        encoding = tokenizer.encode("".join(prefixed), add_special_tokens=False)
        ids, token_starts = encoding.ids, [start for start, _ in encoding.offsets]
        bounds = np.searchsorted(
            token_starts, lengths_to_offsets(list(map(len, prefixed)))
        ).tolist()
        yield from (ids[start:stop] for start, stop in pairwise(bounds))


def _build_id_lists(id_lists: Iterable[list[int]], dtype: str) -> pa.ListArray:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return to_list_array(np.array(ids, dtype), offsets)


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether the config guarantees per-word tokenization and never pre-splits a-z runs."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            n["type"] in _WORDWISE_NORMALIZERS or n == _COLLAPSE_SPACES
            for n in normalizers
        )
        and (
            first["type"] in _WHITESPACE_PRETOKENIZERS
            or first == _REGEX_SPLIT_PRETOKENIZER
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and all(
            re.fullmatch(r"\S*[^a-z\s]\S*", t["content"])
            for t in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
