"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated, then partitioned into shards by trees fitted to a bounded sample.
Each is also replicated to shards that overlap its search radius. Another tree within each shard
finds the pairs. The sample affects only shard balance: no pair is missed.
"""

from collections.abc import Callable, Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.batches import iter_text_blocks
from tableferry.llm.expressions import unique_column_name
from tableferry.llm.vantage_tree import (
    HALVES,
    Pairs,
    VantageTree,
    compute_tree_depth,
    neighbours,
)
from tableferry.operators.graph import connected_components
from tableferry.operators.joins import lookup
from tableferry.sources.workspace import materialize

SHARD_SIZE = 50_000
_HASH_SEED = 42
_SAMPLE_PER_SHARD = 256
_MAX_SAMPLE = 4_000_000
_ROUTING_BLOCK_SIZE = 2048
_VOTING_BLOCK_SIZE = 60_000


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint of the bits set in more than half of the shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined by spaces and hashed with XXH64; every
    occurrence counts. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    or blank text returns zero.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(texts, 4 << 20):
            lowercased = pc.ascii_lower(block).cast(pa.binary()).to_pylist()
            packed = b"".join(
                _compute_fingerprint(text.split(), shingle_words) for text in lowercased
            )
            yield pa.array(np.frombuffer(packed, "<i8"))

    return fingerprints(text)


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return unique pairs (``a``, ``b``) of distinct fingerprints within ``max_distance`` bits."""
    return _search_shards(fingerprints, max_distance, shard_size, neighbours)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are connected components, where edges join fingerprints within a Hamming distance of
    ``max_distance``. Null and empty texts have fingerprint zero and so share a group. Duplicate
    rows are preserved, null ids are excluded from the minimum, and other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    edges = _search_shards(fingerprints, max_distance, shard_size, _find_spanning_edges)
    components = connected_components(edges).toDF("fingerprint", "component")
    members = lookup(fingerprints, components, ["fingerprint"], "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, min_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, preserving all columns.

    Rows with the same id are deduplicated, keeping the first text in sort order. Rows with a null
    id are keyed by a hash of their text.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    keyed = docs.withColumn(
        key_col, F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    )
    texts = keyed.select(F.col(key_col).alias("doc_id"), "text")
    groups = group_near_duplicates(texts, shingle_words, max_distance, shard_size)
    min_ids = (
        groups.filter("doc_id = component_id")
        .select(F.col("doc_id").alias(key_col))
        .distinct()
    )
    deduped = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy("text"))
    )
    deduped = deduped.filter(F.col(rank_col) == 1)
    return deduped.join(
        min_ids, deduped[key_col] == min_ids[key_col], "left_semi"
    ).drop(key_col, rank_col)


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTING_BLOCK_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTING_BLOCK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _search_shards(
    fingerprints: DataFrame, radius: int, shard_size: int, search: Callable[..., Pairs]
) -> DataFrame:
    """Partition the distinct fingerprints into overlapping shards and run ``search`` on each."""
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    trees = _fit_shard_trees(distinct, shard_size)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, half in product(
                range(0, len(batch), _ROUTING_BLOCK_SIZE), (0, 1)
            ):
                points = _to_uint64(
                    batch["fingerprint"][start : start + _ROUTING_BLOCK_SIZE]
                )
                point_indices, leaves = trees[half].reach(points, radius // 2)
                home_leaves = trees[half].home(points)[point_indices]
                # Neighbours overlap each other's shards, so replicate in only one direction per shard pair.
                should_emit = (home_leaves == leaves) | (
                    (home_leaves < leaves) == ((home_leaves + leaves) % 2 == 0)
                )
                columns = [
                    2 * leaves + half,
                    points[point_indices].view(np.int64),
                    home_leaves != leaves,
                ]
                yield pa.record_batch(
                    columns, ["shard", "fingerprint", "visitor"]
                ).filter(should_emit)

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(list(batches))
        shard = shard.sort_by([("visitor", "ascending"), ("fingerprint", "ascending")])
        points = _to_uint64(shard["fingerprint"])
        half = HALVES[shard["shard"][0].as_py() % 2]
        for a, b in search(
            points, len(shard) - pc.sum(shard["visitor"]).as_py(), radius, half
        ):
            yield pa.record_batch(
                {"a": points[a].view(np.int64), "b": points[b].view(np.int64)}
            )

    routed = distinct.mapInArrow(
        route_to_shards, "shard bigint, fingerprint bigint, visitor boolean"
    )
    # Shards are small but CPU-intensive, so AQE must not coalesce the partitions.
    shards = routed.repartition(2 << trees[0].depth, "shard").groupBy("shard")
    return shards.applyInArrow(search_shard, "a bigint, b bigint")


def _fit_shard_trees(distinct: DataFrame, shard_size: int) -> list[VantageTree]:
    n_fingerprints = distinct.count()
    depth = compute_tree_depth(n_fingerprints, shard_size)
    sample = np.empty(0, np.uint64)
    if depth:
        fraction = (
            min(_SAMPLE_PER_SHARD << depth, _MAX_SAMPLE, n_fingerprints)
            / n_fingerprints
        )
        sample = np.sort(
            _to_uint64(distinct.sample(fraction, seed=0).toArrow()["fingerprint"])
        )
    return [VantageTree.fit(sample, depth, half) for half in HALVES]


def _find_spanning_edges(
    points: np.ndarray, residents: int, radius: int, half: np.uint64
) -> Pairs:
    """Yield at most one edge per point, preserving the components of the ``neighbours`` graph."""
    parents = np.arange(len(points))
    for a, b in neighbours(points, residents, radius, half):
        while len(a):
            a = _find_roots(parents, a)
            b = _find_roots(parents, b)
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(parents, b, a)
    non_roots = np.flatnonzero(parents != np.arange(len(points)))
    yield _find_roots(parents, non_roots), non_roots


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the root of each node in a union-find forest, using path halving."""
    while np.any(parents[nodes] != nodes):
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
