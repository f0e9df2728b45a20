"""Synthetic test texts and corpus helpers. The edge-case texts are deliberately malformed."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tableferry.llm import corpus
from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "the same text",
    "the same text",
    "  It's 12,345.6 o'clock -- isn't   it?\n\n\tYes.  \r\n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "no\u00a0break\u2003em\u0085next\x1cfile\u200bzero",
    "日本語のテキスト 🌿🌿 \U0001e4d0\U00011de0\u058b \x00\x01\x02\x03",
    "a<|endoftext|>b <|endoftext|><|startoftext|> <|endoftext",
    "12 34 !! ## $$",
    "a a a a a a a b\na a\n \na a\n \nc",
    "=" * 1001 + " " * 333 + "a" * 777,
]

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es ti ou".split(),
    "bb": "ch ei ung sch ge be ver zu keit lich ü ö en er st".split(),
    "cc": "eau ou ai oi é è que ment tre ier le en on aux ç".split(),
}
# Nonsense words used as placeholders for real insults.
INSULTS = ["blorgwit", "snarfhead", "grumkin", "zibbler"]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def insert_insults(rng: random.Random, text: str, n_insults: int = 4) -> str:
    words = text.split()
    for _ in range(n_insults):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


LONG_TEXT = generate_text(random.Random(0), 70_000)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def documents(spark, texts, **extra_columns):
    """Build a three-partition DataFrame of texts with zero-based IDs and constant extra columns."""
    records = [(n, text, *extra_columns.values()) for n, text in enumerate(texts)]
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"`{name}` string" for name in extra_columns),
        ]
    )
    return frame(spark, records, schema).repartition(3)


def write_corpus(folder: Path, **tables) -> str:
    """Write the corpus tables to a folder as Parquet. Omitted tables are written empty."""
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    for spec in (corpus.DOCUMENTS, corpus.LABELS, corpus.PAGES):
        schema = pa.schema([(field.name, types[field.type]) for field in spec.fields])
        records = [dict(zip(spec.columns, row)) for row in tables.get(spec.name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{spec.name}.parquet"
        )
    return str(folder)


def assert_no_python_udfs(*plans: str) -> None:
    assert not re.search(r"EvalPython|InPandas|InArrow|PythonRDD", "".join(plans))
