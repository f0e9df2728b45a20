"""Test SimHash fingerprints, pairs and groups against a brute-force all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from tableferry.llm import queries, simhash
from tableferry.llm.vantage_tree import (
    HALVES,
    VantageTree,
    hamming_distance,
    neighbours,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    write_corpus,
)
from tests.support import frame, collect_rows


def plain_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(fingerprints):
    labels = list(range(len(fingerprints)))
    for i, j in brute_force_near_pairs(np.array(fingerprints, np.uint64), 3):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_pairs(points, radius):
    return sorted(
        zip(
            *np.nonzero(np.triu(hamming_distance(points[:, None], points) <= radius, 1))
        )
    )


def generate_clustered_fingerprints(seed, size):
    """Generate distinct fingerprints: some isolated, some chained, a third in one dense cluster."""
    rng, points = random.Random(seed), [0, 2**64 - 1]
    while len(points) < size:
        base = rng.choice([rng.getrandbits(64), points[-1], points[1]])
        points.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(sorted(set(points)), np.uint64)


@pytest.fixture(scope="module")
def edited_texts():
    """Return texts generated by chains of single-word edits, in random order."""
    rng, texts = random.Random(3), []
    for _ in range(6):
        words = generate_text(rng, 250).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_tree_search_finds_each_near_pair_once(radius):
    points = generate_clustered_fingerprints(radius, 2500)
    blocks = [
        block
        for half in HALVES
        for block in neighbours(points, len(points), radius, half)
    ]
    actual = [pair for a, b in blocks for pair in zip(a, b)]
    assert sorted(actual) == brute_force_near_pairs(points, radius)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    _, leaves = VantageTree.fit(points, 8, HALVES[0]).reach(points[:1000], radius=1)
    assert len(leaves) < 0.04 * 1000 * 2**8


def test_no_missing_or_duplicate_pairs_at_shard_boundaries(spark):
    points = generate_clustered_fingerprints(4, 2000)
    signed = points.view(np.int64).tolist()
    input_df = frame(
        spark, [(p,) for p in [*signed, *signed[:9], None]], "fingerprint bigint"
    )
    actual = sorted(
        map(sorted, collect_rows(simhash.find_near_pairs(input_df, shard_size=150)))
    )
    assert actual == sorted(
        sorted((signed[i], signed[j])) for i, j in brute_force_near_pairs(points, 3)
    )


def test_groups_are_merged_across_shards(spark, edited_texts):
    expected = reference_components(list(map(plain_fingerprint, edited_texts)))
    groups = simhash.group_near_duplicates(
        documents(spark, edited_texts), shard_size=20
    )
    assert [row[-1] for row in sorted(collect_rows(groups))] == expected
    assert 6 < len(set(expected)) < 75


def test_query_matches_reference_on_edge_case_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "two words", LONG_TEXT, f"{LONG_TEXT} more"]
    fingerprints = list(map(plain_fingerprint, texts))
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    result = queries.near_duplicate_components(spark, data_dir)
    expected = zip(
        range(len(texts)),
        (f"{fp:016x}" for fp in fingerprints),
        reference_components(fingerprints),
    )
    assert sorted(collect_rows(result)) == list(expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    records = [
        (5, "a copy of this text", "x"),
        (3, "A COPY of this  text", "y"),
        *[(8, "a repeated row", None)] * 3,
        (None, "a row without an id", "z"),
        (6, None, "v"),
        (7, "", "w"),
    ]
    docs = frame(spark, records, "doc_id long, text string, key string")
    deduplicated = simhash.drop_near_duplicates(docs)
    assert sorted(collect_rows(deduplicated), key=records.index) == [
        records[i] for i in (1, 2, 5, 6)
    ]
