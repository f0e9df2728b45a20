"""Test connected components and the similarity join against brute-force implementations."""

import itertools
import random

import pytest

from tableferry.operators.graph import connected_components
from tableferry.operators.similarity import find_pairs_within_one_edit
from tableferry.plans.identity import customer_identity_clusters
from tests.support import frame, raw_customer, collect_rows, write_tables


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {frozenset(members) for members in components.values() if len(members) > 1}


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain_edges = [(n, n + 1) for n in range(2000)]
    star_edges = [(-(2**63), -n) for n in range(1, 1000)]
    random_edges = [
        (rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(600)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges[:50], (9000, 9000)]
    actual = {}
    for node, component in collect_rows(
        connected_components(frame(spark, edges, "a long, b long"))
    ):
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )


@pytest.mark.parametrize("tile_size", [3, 500])
def test_similarity_join_matches_brute_force(spark, tile_size):
    rng = random.Random(3)
    records = [
        (
            n,
            rng.choice(["x", "y", None]),
            "".join(rng.choices("aé🌿", k=rng.randint(0, 5))),
        )
        for n in range(300)
    ]
    expected = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in itertools.combinations(records, 2)
        if a[1] and a[1] == b[1] and edit_distance(a[2], b[2]) <= 1
    ]
    names_df = frame(
        spark, [*records, (-1, "x", None)], "id long, place string, name string"
    )
    pairs_df = find_pairs_within_one_edit(names_df, "id", "name", ["place"], tile_size)
    assert sorted(collect_rows(pairs_df)) == expected


def test_contact_shared_by_over_fifty_ids_is_treated_as_placeholder(spark, tmp_path):
    # Both phone numbers are synthetic.
    shared_phone_rows = [raw_customer(n, phone="2125550101") for n in range(50)] * 2
    placeholder_rows = [raw_customer(n, phone="0000000000") for n in range(100, 151)]
    data_dir = write_tables(
        tmp_path, legacy_customers=shared_phone_rows + placeholder_rows
    )
    expected = [(n, 0, 50) for n in range(50)] + [(n, n, 1) for n in range(100, 151)]
    assert sorted(collect_rows(customer_identity_clusters(spark, data_dir))) == expected
