"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.joins import lookup
from tableferry.sources.workspace import materialize, scratch_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, a representative node's id.

    ``input_edges`` has two columns of integer ids. Each iteration merges every node into a nearby
    one with a lower hash, which shrinks any graph by a constant factor. Total work is therefore
    linear in the edges, even a long chain needs only logarithmically many iterations, and finished
    components drop out early. Every iteration is checkpointed to shared storage, so losing an
    executor reruns only its own tasks.
    """
    edges = input_edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    components = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    with scratch_folder(input_edges.sparkSession) as scratch_dir:
        contractions: list[DataFrame] = []
        while not (
            edges := materialize(edges, f"{scratch_dir}/edges-{len(contractions)}")
        ).isEmpty():
            iteration = len(contractions)
            contractions.append(
                materialize(
                    _choose_representatives(edges, iteration),
                    f"{scratch_dir}/hosts-{iteration}",
                )
            )
            edges = _contract_edges(edges, contractions[-1])
        for representatives in reversed(contractions):
            representative_components = components.withColumnRenamed("node", "host")
            components = lookup(
                representatives, representative_components, ["host"], "left"
            ).select("node", F.coalesce("component", "host").alias("component"))
        return materialize(components)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a representative by two hops to the lowest-hash neighbour (or itself)."""
    a_has_lower_hash = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b")).alias("host"),
    )
    min_hash_node = F.min_by("host", F.xxhash64(F.lit(seed), "host"))
    next_hops = candidates.groupBy("node").agg(min_hash_node.alias("via"))
    return lookup(next_hops, next_hops.toDF("via", "host"), ["via"]).select(
        "node", "host"
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    mapped_edges = edges.join(representatives.toDF("a", "host_a"), "a").join(
        representatives.toDF("b", "host_b"), "b"
    )
    return (
        mapped_edges.filter(F.col("host_a") != F.col("host_b"))
        .select(
            F.least("host_a", "host_b").alias("a"),
            F.greatest("host_a", "host_b").alias("b"),
        )
        .distinct()
    )
