"""Evaluate the models on held-out data and edge-case inputs."""

import math
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableferry.operators.clustering import segment_rows
from tableferry.plans import learning
from tests.awkward import generate_edge_case_tables
from tests.support import (
    PREVIOUS_LOAD_TIME,
    frame,
    make_loaded_customer,
    make_loaded_order,
    read_records,
    collect_rows,
    utc,
    write_tables,
)


def test_matcher_accuracy_on_held_out_labels(spark, large_dir):
    reviews = read_records(large_dir, "duplicate_reviews")
    labels = {review["review_id"]: review["same_person"] for review in reviews}
    predictions = learning.learn_duplicate_matcher(spark, large_dir).collect()
    labeled_rows = [row for row in predictions if labels[row.review_id] is not None]
    assert len(labeled_rows) >= 1000
    assert (
        np.mean([row.predicted_same == labels[row.review_id] for row in labeled_rows])
        >= 0.9
    )


def test_matcher_ignores_held_out_labels_and_pair_order(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    cutoff = utc(2025, 6, 1)
    customer_ids = {customer[0] for customer in tables["legacy_customers"]}
    reviews = tables["duplicate_reviews"]
    expected_review_ids = {
        n for n, a, b, _, ts in reviews if ts >= cutoff and {a, b} <= customer_ids
    }
    tables["duplicate_reviews"] = [
        (n, b, a, label if ts < cutoff else not label, ts)
        for n, a, b, label, ts in reviews
    ]

    def get_scores(data_dir):
        return {
            row[0]: row[3]
            for row in collect_rows(learning.learn_duplicate_matcher(spark, data_dir))
        }

    baseline_scores = get_scores(awkward_dir)
    assert set(baseline_scores) == expected_review_ids
    assert all(0 <= score <= 1 for score in baseline_scores.values())
    assert get_scores(write_tables(tmp_path, **tables)) == pytest.approx(
        baseline_scores, abs=1e-9
    )


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_state_imputation_accuracy_on_held_out_rows(spark, request, tables):
    predictions = collect_rows(
        learning.learn_missing_state(spark, request.getfixturevalue(tables))
    )
    assert all(predicted is not None for _, _, predicted in predictions)
    assert (
        np.mean([label == predicted for _, label, predicted in predictions if label])
        >= 0.78
    )


def test_state_imputation_falls_back_from_city_to_area_code_to_mode(spark, tmp_path):
    # The customers and their phone numbers are synthetic.
    def make_train_row(customer_id, phone, city, state):
        return (
            customer_id,
            "A",
            "B",
            None,
            phone,
            city,
            state,
            date(2020, 1, 1),
            PREVIOUS_LOAD_TIME,
        )

    train_rows = [make_train_row(n, "(775) 555-0100", "Reno", "NV") for n in (1, 2)]
    train_rows += [make_train_row(n, "(208) 555-0100", "Boise", "ID") for n in (3, 4)]
    train_rows += [make_train_row(n, None, None, "t ") for n in (5, 6, 7)]
    test_rows = [
        make_loaded_customer(10, phone="(208) 555-0199", city="Reno", state="XX"),
        make_loaded_customer(11, phone="(208) 555-0199", city="Nowhere"),
        make_loaded_customer(12),
    ]
    train_test_dir = write_tables(
        tmp_path / "taught", reporting_customers=train_rows + test_rows
    )
    expected = [(10, "XX", "NV"), (11, None, "ID"), (12, None, "t ")]
    assert (
        sorted(collect_rows(learning.learn_missing_state(spark, train_test_dir)))
        == expected
    )
    test_only_dir = write_tables(tmp_path / "untaught", reporting_customers=test_rows)
    assert [
        row[2]
        for row in collect_rows(learning.learn_missing_state(spark, test_only_dir))
    ] == [None] * 3


@pytest.mark.parametrize(
    "tables", ["small_dir", "medium_dir", "large_dir", "awkward_dir"]
)
def test_segments_are_compact_and_ordered_by_spend(spark, request, tables):
    result = collect_rows(
        learning.learn_customer_segments(spark, request.getfixturevalue(tables))
    )
    features = np.log1p(
        np.array([(row[1], max(row[2], 0)) for row in result], dtype=float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[3] for row in result]) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == n].mean(axis=0) for n in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 1]) >= 0).all()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.3 * (features**2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, distinct):
    levels = [0] * 500 + [4**n for n in range(1, distinct)]
    input_df = frame(spark, [(level,) for level in levels], "level int")
    segments_df = segment_rows(input_df, [F.lit(0.1), F.col("level")], segments=5)
    assert set(collect_rows(segments_df)) == {
        (level, n) for n, level in enumerate(sorted(set(levels)), 1)
    }


def test_detects_and_corrects_injected_decimal_shift_errors(spark, tmp_path):
    rng = random.Random(4)
    orders = []
    true_amounts = {}
    log_means = [rng.gauss(4, 1.5) for _ in range(1000)]
    for order_id in range(20_000):
        customer_id = 0 if order_id % 3 == 0 else rng.randrange(1000)
        amount = (
            Decimal(
                max(round(100 * math.exp(rng.gauss(log_means[customer_id], 0.5))), 1)
            )
            / 100
        )
        if rng.random() < 0.003:
            true_amounts[order_id], amount = amount, amount * 100
        orders.append(make_loaded_order(order_id, customer_id, amount))
    orders += [make_loaded_order(-1, 1, None), make_loaded_order(-2, 1, Decimal(0))]
    orders += [
        make_loaded_order(-3, 0, -orders[0][3]),
        make_loaded_order(-4, 5000, Decimal(50)),
    ]

    flagged_df = learning.learn_suspect_amounts(
        spark, write_tables(tmp_path, reporting_orders=orders)
    )
    suggested_amounts = dict(
        collect_rows(flagged_df.select("order_id", "suggested_amount"))
    )
    correct_suggestions = suggested_amounts.items() & true_amounts.items()
    assert len(correct_suggestions) >= 0.95 * len(true_amounts)
    assert len(correct_suggestions) >= 0.95 * len(suggested_amounts)
    assert min(suggested_amounts) >= 0


def test_near_constant_amounts_are_not_flagged(spark, tmp_path):
    orders = [make_loaded_order(n, n % 2, Decimal(10)) for n in range(50)]
    data_dir = write_tables(
        tmp_path, reporting_orders=[*orders, make_loaded_order(99, 1, Decimal("10.01"))]
    )
    assert learning.learn_suspect_amounts(spark, data_dir).isEmpty()
