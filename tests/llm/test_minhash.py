"""Test MinHash estimates against the exact Jaccard similarity."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tableferry.llm.minhash import MinHash, fingerprint_documents
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, assert_no_python_udfs, documents
from tests.support import get_executed_plan, frame, collect_rows


def jaccard(*texts):
    a, b = ({*zip(*(text.split()[i:] for i in range(5)))} for text in texts)
    return len(a & b) / len(a | b)


def estimate_similarities(spark, scheme, pairs):
    similarity = scheme.similarity(scheme.fingerprint("a"), scheme.fingerprint("b"))
    return [
        row[0]
        for row in collect_rows(
            frame(spark, pairs, "a string, b string").select(similarity)
        )
    ]


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(bins=256, bits=1), MinHash(64, 16)], ids=str
)
@pytest.mark.parametrize("n_words", [14, 1500], ids=["mostly empty bins", "full bins"])
def test_estimate_is_unbiased_and_within_error_bound(spark, scheme, n_words):
    rng, pairs = random.Random(n_words), []
    for _ in range(80):
        words = [str(rng.getrandbits(40)) for _ in range(2 * n_words)]
        shift = rng.randrange(n_words // 2)
        pairs.append(
            (" ".join(words[:n_words]), " ".join(words[shift : shift + n_words]))
        )
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, scheme, pairs), pairs)
    ]
    assert abs(statistics.mean(errors)) < 0.02
    assert statistics.stdev(errors) < 0.6 / scheme.bins**0.5 / (1 - 0.5**scheme.bits)


def test_unrelated_single_word_texts_have_low_similarity(spark):
    pairs = [(f"left{n}", f"right{n}") for n in range(600)]
    similarities = estimate_similarities(spark, MinHash(), pairs)
    assert min(similarities) == 0
    assert max(similarities) < 0.1


def test_fingerprint_is_always_defined_and_depends_only_on_words(spark):
    texts = [*EDGE_CASE_TEXTS, "THE  same\ntext", LONG_TEXT]
    result = fingerprint_documents(documents(spark, texts, fingerprint="x"), MinHash())
    fingerprints = dict(collect_rows(result.select("text", "fingerprint")))
    assert {
        len(bytes.fromhex(fingerprint)) for fingerprint in fingerprints.values()
    } == {128}
    assert fingerprints[None] == fingerprints[""] == fingerprints[EDGE_CASE_TEXTS[2]]
    assert fingerprints["the same text"] == fingerprints["THE  same\ntext"]
    assert len(set(fingerprints.values())) == len(fingerprints) - 3
    assert_no_python_udfs(get_executed_plan(result))

    similarity_exprs = (
        MinHash().similarity("fingerprint", other)
        for other in ("fingerprint", F.lit(None))
    )
    assert set(collect_rows(result.select(*similarity_exprs))) == {(1.0, None)}
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_fingerprints_long_text_without_truncation(spark):
    first_half = LONG_TEXT[: len(LONG_TEXT) // 2]
    assert estimate_similarities(spark, MinHash(), [(LONG_TEXT, first_half)]) == [
        pytest.approx(0.5, abs=0.15)
    ]


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="power of two"):
        MinHash(bins=100)
