"""Mix sources to target weights without splitting documents, using subset-sum budget fitting.

Each source is first repeated for as many full epochs as fit its target. The remaining budget is
fitted to a histogram of exact document sizes, which gives the number to sample for each size.
Only the histogram, never the documents, is gathered in a single task. Sampling produces one cutoff
per stratum (source and size), which each document is compared against in its own partition.
"""

from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.expressions import unique_column_name
from tableferry.operators.joins import lookup
from tableferry.operators.ordering import add_running_aggregates
from tableferry.sources.workspace import materialize, staged

# Portion of the budget reserved for the knapsack solver, whose DP table has about this many cells.
_KNAPSACK_BUDGET = 1 << 15
# Each cutoff row takes about 150 bytes. Above this limit, fall back to a shuffle join.
_MAX_BROADCAST_ROWS = 1_000_000
_QUOTA_SCHEMA = """
    source string, size bigint, source_size bigint, target double,
    repeats int, quota bigint, lots bigint
"""


def allocate_budget(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    budget: float,
    max_repeats: int,
) -> dict[str | None, Fraction]:
    """Allocate a budget by weight, redistributing any excess over ``max_repeats`` epochs."""
    targets = dict.fromkeys(sizes, Fraction(0))
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        limit = Fraction(max_repeats * sizes[source])
        targets[source] = min(
            remaining_budget * shares[source] / remaining_weight, limit
        )
        remaining_budget -= targets[source]
        remaining_weight -= shares[source]
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each size to select so their total is closest to the budget.

    Most of a large budget is filled proportionally from all sizes, which preserves the source's
    length distribution. The remainder is solved as a bounded knapsack problem.
    """
    selected = np.zeros_like(counts)
    fraction = max(budget - _KNAPSACK_BUDGET, 0) / max(int(sizes @ counts), 1)
    deficit, remaining = 0.0, budget
    for i in np.argsort(-sizes):
        if size := int(sizes[i]):
            deficit += fraction * size * counts[i]
            selected[i] = min(
                max(round(deficit / size), 0), counts[i], remaining // size
            )
            deficit -= size * selected[i]
            remaining -= size * int(selected[i])
    return selected + _solve_subset_sum(sizes, counts - selected, remaining)


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float | None = None,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include, from ``doc_id``, ``source`` and ``size``.

    Also adds or replaces ``source_size`` and the source's ``target``. The budget uses the same
    unit as the sizes and defaults to their sum. Null is a valid source, and sources with no weight
    get zero copies. A null size is treated as 0; such rows are included only in full epochs of
    their source. Duplicate rows and null ids count as separate documents. For a given seed, the
    copies per id do not depend on partitioning. Empty input produces empty output.
    """
    if min(weights.values(), default=0) < 0:
        raise ValueError("weights must not be negative")
    size = F.coalesce(F.col("size").cast("bigint"), F.lit(0))
    stratum = F.struct(
        F.col("source").cast("string").alias("source"), size.alias("size")
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    with staged(docs.select(stratum.alias("kind"), doc_hash.alias("draw"))) as hashed:
        counts = hashed.groupBy("kind.source", "kind.size").count()
        cutoffs = materialize(
            _compute_cutoffs(
                hashed, _compute_quotas(counts, weights, budget, max_repeats)
            )
        )

    n_cutoffs, n_ties = cutoffs.agg(
        F.count("*"), F.count_if(F.col("quota") > 0)
    ).first()
    join_key, cutoff_col, rank_col = (
        unique_column_name(docs, name) for name in ("kind", "cutoff", "place")
    )
    cutoffs = cutoffs.select("kind", F.struct(*cutoffs.drop("kind").columns)).toDF(
        join_key, cutoff_col
    )
    if n_cutoffs <= _MAX_BROADCAST_ROWS:
        cutoffs = F.broadcast(cutoffs)
    joined = lookup(docs.withColumn(join_key, stratum), cutoffs, [join_key])
    cutoff = F.col(cutoff_col)

    def with_copies(df: DataFrame, is_sampled: Column) -> DataFrame:
        source_cols = {"source_size": cutoff.source_size, "target": cutoff.target}
        copies = cutoff.repeats + is_sampled.cast("int")
        return df.withColumns(source_cols | {"copies": copies}).drop(
            join_key, cutoff_col, rank_col
        )

    is_below_cutoff = F.array(F.pmod(doc_hash, cutoff.lots), doc_hash) < F.array(
        cutoff.lot, cutoff.draw
    )
    if not n_ties:
        return with_copies(joined, is_below_cutoff)
    # Ties at the cutoff only occur for duplicate ids, so only those rows need a row number.
    is_tied = (cutoff.quota > 0) & (doc_hash == cutoff.draw)
    tied = with_copies(
        _add_row_numbers(joined.filter(is_tied), join_key, rank_col),
        F.col(rank_col) < cutoff.quota,
    )
    return with_copies(joined.filter(~is_tied), is_below_cutoff).union(tied)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float | None = None,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row the number of times given by ``plan_mix``, leaving its columns unchanged."""
    wrapped = docs.select("doc_id", "source", "size", F.struct("*").alias("row"))
    plan = plan_mix(wrapped, weights, budget, max_repeats, seed)
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _compute_quotas(
    counts: DataFrame,
    weights: Mapping[str | None, float],
    budget: float | None,
    max_repeats: int,
) -> DataFrame:
    """Compute each stratum's full ``repeats`` and its ``quota`` of extra documents to sample."""
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("count")))
    source_sizes = dict(totals.collect())
    budget = sum(source_sizes.values()) if budget is None else budget
    targets = allocate_budget(source_sizes, weights, budget, max_repeats)

    def fit_source(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        source = histogram["source"][0].as_py()
        total = source_sizes[source]
        target = targets[source]
        epochs, remainder = divmod(round(target), max(total, 1))
        available = histogram["count"].to_numpy()
        selected = fit_budget(histogram["size"].to_numpy(), available, remainder)
        columns = {
            "source": histogram["source"],
            "size": histogram["size"],
            "source_size": np.full(len(selected), total),
            "target": np.full(len(selected), float(target)),
            "repeats": (epochs + selected // available).astype(np.int32),
            "quota": selected % available,
            "lots": np.ceil(np.sqrt(available)).astype(np.int64),
        }
        return pa.table(columns)

    quotas = counts.groupBy("source").applyInArrow(fit_source, _QUOTA_SCHEMA)
    return quotas.withColumn("kind", F.struct("source", "size")).drop("source", "size")


def _compute_cutoffs(hashed: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the bucket (``lot``) and hash (``draw``) at which each stratum's quota is reached.

    ``n`` documents are hashed into about ``sqrt(n)`` buckets, which keeps both the bucket size and
    the bucket count small under skew, even if a third of the corpus falls in one stratum.
    """
    bucket = F.pmod("draw", "lots")
    bucketed = lookup(hashed, quotas, ["kind"]).withColumn("lot", bucket).drop("draw")
    boundary_rows = lookup(
        hashed, _find_quota_boundary(bucketed, "lot"), ["kind"]
    ).filter(bucket == F.col("lot"))
    return _find_quota_boundary(boundary_rows, "draw")


def _find_quota_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Find the first value per stratum that overflows the quota, with its remaining ``quota``."""
    n_preceding = F.sum("count").over(
        Window.partitionBy("kind").orderBy(order_col)
    ) - F.col("count")
    remaining = (
        df.groupBy(*df.columns)
        .count()
        .withColumn("quota", F.col("quota") - n_preceding)
    )
    return remaining.filter("quota >= 0 AND quota < count").drop("count")


def _add_row_numbers(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Number each group's rows from 0 in arbitrary order, splitting large groups across tasks."""
    row_id = F.monotonically_increasing_id()
    materialized = materialize(
        df.select(group_col, row_id, F.struct("*")).toDF("group", "serial", "row")
    )
    numbered = add_running_aggregates(
        materialized, ["serial"], {"earlier": F.lit(1)}, group="group"
    )
    return numbered.select("row.*", F.col("earlier").alias(output_col))


def _solve_subset_sum(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Solve bounded subset-sum for the counts closest to the budget; ties take the lower total."""
    # Binary splitting: items of 1, 2, 4, ... documents, each used at most once, can form any count.
    items = []
    for i in np.random.default_rng(0).permutation(np.flatnonzero(sizes)):
        remaining = int(min(counts[i], 2 * budget // sizes[i]))
        n_docs = 1
        while remaining:
            items.append((i, min(n_docs, remaining)))
            remaining -= items[-1][1]
            n_docs *= 2

    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for item_index, (i, n_docs) in enumerate(items):
        if reachable[budget]:
            break
        weight = sizes[i] * n_docs
        new_sums = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while total:
        i, n_docs = items[backpointers[total]]
        selected[i] += n_docs
        total -= sizes[i] * n_docs
    return selected
