"""Byte-level BPE encoding and decoding with a vocabulary in the ``tokenizer.json`` format.

Each task pre-tokenizes its texts into pieces, then uses a ``PairIndex`` to apply merges to all
distinct pieces in a block at once. No shuffle is required.
"""

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tableferry.llm.batches import (
    to_list_array,
    expand_pieces,
    lengths_to_offsets,
    iter_text_blocks,
)
from tableferry.llm.expressions import with_struct_fields
from tableferry.llm.pair_index import Merges, PairIndex

# Byte-level pre-tokenization pattern: contractions, words, numbers, symbols and whitespace.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level vocabulary and its merge rules."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> "BytePairCodec":
        """Load a ``tokenizer.json``. Raise ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, t))
            for t, i in vocab.items()
            if t not in special_ids
        }
        id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        return cls(
            pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
                pa.binary(),
            ),
            np.array([vocab[character] for character in alphabet], np.int32),
            Merges.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            special_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        pieces, offsets = self._pieces(texts)
        n_special = len(self.special_ids)
        special_id_lists = pa.array(
            [[i] for i in self.special_ids.values()], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays(
            [special_id_lists, self._merge(pieces.dictionary[n_special:])]
        )
        return expand_pieces(ids, pieces.indices[n_special:], offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        empty_id = len(self.token_bytes) - 1
        flat = ids.flatten().fill_null(empty_id).to_numpy()
        tokens = self.token_bytes.take(
            np.where((flat < 0) | (flat > empty_id), empty_id, flat)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts, returning dictionary-encoded pieces and per-text offsets.

        The special tokens are prepended so that they become the first dictionary entries. The
        offsets exclude this prefix.
        """
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_regex = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        per_text = [
            pa.array(_pretokenize(text.as_py(), special_regex), pa.binary())
            for text in texts
        ]
        special_tokens = pa.array(list(self.special_ids), pa.binary())
        pieces = pa.concat_arrays([special_tokens, *per_text]).dictionary_encode()
        return pieces, lengths_to_offsets(
            [len(text_pieces) for text_pieces in per_text]
        )

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        piece_bytes = pc.binary_join(to_list_array(pieces, [0, len(pieces)]), b"")[
            0
        ].as_py()
        symbols = self.byte_ids[np.frombuffer(piece_bytes, np.uint8)]
        return to_list_array(*PairIndex(self.merges, symbols, offsets).merge_all())


def encode(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Add token ``ids`` for each ``text``, without truncation; ``round_trip`` adds ``decoded``.

    Null text is treated as empty and produces no tokens. Special token strings map to their IDs.
    Each row is encoded independently, including duplicates. The output columns replace any
    existing columns of the same name.
    """
    fields = "ids array<int>, decoded string" if round_trip else "ids array<int>"

    @F.arrow_udf(f"struct<{fields}>")
    def encode_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(texts, _BLOCK_BYTES):
            ids = codec.encode(block)
            columns = (
                {"ids": ids, "decoded": codec.decode(ids)}
                if round_trip
                else {"ids": ids}
            )
            yield pa.record_batch(columns).to_struct_array()

    return with_struct_fields(docs, encode_texts("text"))


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids``, including special tokens, adding or replacing the ``decoded`` column.

    A null array decodes to an empty string, unknown and null IDs are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn("decoded", decode_ids("ids"))


def _pretokenize(text: str, special_regex: "regex.Pattern") -> list[str]:
    """Split text into pieces, keeping each special token as a separate piece."""
    pieces = []
    for index, part in enumerate(special_regex.split(text)):
        if index % 2:
            pieces.append(part)
        elif part.isascii() or "Cn" not in map(unicodedata.category, set(part)):
            pieces += _PRETOKENIZE_PATTERN.findall(part, concurrent=False)
        else:
            # Regex engines disagree on recently assigned Unicode characters.
            spans = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(
                part
            )
            pieces += (part[start:stop] for _, (start, stop) in spans)
    return pieces


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, else to the next unused one from U+0100."""
    unused = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(unused)
        for c in map(chr, range(256))
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(token[o] for token in config["added_tokens"] for o in token_options)
    )
