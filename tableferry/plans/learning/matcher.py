"""Train a classifier on manual reviews to predict whether two source customers are duplicates."""

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import blank_to_null, clean_state
from tableferry.operators.joins import lookup, rows_with_parent
from tableferry.operators.merging import get_latest_versions
from tableferry.plans.retail import DUPLICATE_REVIEWS, LEGACY_CUSTOMERS
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import materialize

_COMPARISON_COLUMNS = ("first_name", "last_name", "email", "phone", "city", "state")
_MAX_EDIT_DISTANCE = 2


def learn_duplicate_matcher(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 6, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Fit a logistic regression on reviews opened before ``train_before`` and score later pairs.

    The features only compare the two customers' attributes, so scores do not depend on their ids
    or their order within the pair.
    """
    reviews = scan_table(spark, data_dir, DUPLICATE_REVIEWS)
    pairs = materialize(
        build_pair_features(reviews, scan_table(spark, data_dir, LEGACY_CUSTOMERS))
    )
    is_before_cutoff = F.col("opened_at") < train_before
    score = fit_match_score(pairs.filter(is_before_cutoff & F.isnotnull("same_person")))
    return (
        pairs.filter(~is_before_cutoff)
        .select(
            "review_id", "customer_id_a", "customer_id_b", score.alias("match_score")
        )
        .withColumn("predicted_same", F.col("match_score") >= 0.5)
    )


def build_pair_features(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep pairs where both customers exist and add their comparison features as ``evidence``."""
    customer_ids = pairs.select(
        F.explode(F.array("customer_id_a", "customer_id_b")).alias("customer_id")
    )
    paired_customers = rows_with_parent(
        customers, customer_ids.distinct(), "customer_id"
    )
    attributes = get_latest_versions(
        _normalize(paired_customers), ["customer_id"], _COMPARISON_COLUMNS
    )
    joined_df = pairs
    for side in "ab":
        side_df = attributes.select(
            F.col("customer_id").alias(f"customer_id_{side}"),
            F.struct(*_COMPARISON_COLUMNS).alias(side),
        )
        joined_df = lookup(joined_df, side_df, [f"customer_id_{side}"])
    return joined_df.select(
        *pairs.columns, _comparison_features(F.col("a"), F.col("b")).alias("evidence")
    )


def fit_match_score(labeled_pairs: DataFrame) -> Column:
    """Fit ``same_person`` on ``evidence`` and return the match probability as a column expression.

    If either class has no examples, a classifier cannot be trained and all pairs get the
    Laplace-smoothed match rate.
    """
    example_count, match_count = labeled_pairs.agg(
        F.count("*"), F.count_if("same_person")
    ).first()
    if match_count in (0, example_count):
        return F.lit((match_count + 1) / (example_count + 2))
    training_df = labeled_pairs.select(
        array_to_vector("evidence").alias("features"),
        F.col("same_person").cast("int").alias("label"),
    )
    # Regularization weakens as the training set grows, like a fixed prior on the weights.
    model = LogisticRegression(regParam=1 / example_count, tol=1e-4).fit(training_df)
    # Round to remove floating-point noise caused by summation order.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    terms = (F.col("evidence")[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))


def _normalize(customers: DataFrame) -> DataFrame:
    normalized = {
        name: F.lower(F.regexp_replace(name, r"[\s\h]", ""))
        for name in _COMPARISON_COLUMNS
    }
    normalized["phone"] = F.right(F.regexp_replace("phone", "[^0-9]", ""), F.lit(10))
    normalized["state"] = clean_state(F.col("state"))
    return customers.withColumns(
        {name: blank_to_null(expr) for name, expr in normalized.items()}
    )


def _comparison_features(a: Column, b: Column) -> Column:
    """Build exact-match, fuzzy-match and null indicators per attribute, plus interaction features.

    Household members share contacts but not first names, while namesakes share names but not
    contacts, so the interactions are more informative than the individual indicators.
    """
    fuzzy_match = {
        name: F.levenshtein(a[name], b[name], _MAX_EDIT_DISTANCE) >= 0
        for name in _COMPARISON_COLUMNS
    }
    indicators = []
    for name in _COMPARISON_COLUMNS:
        indicators += [
            a[name] == b[name],
            fuzzy_match[name],
            a[name].isNull() | b[name].isNull(),
        ]
    same_contact = fuzzy_match["email"] | (a["phone"] == b["phone"])
    indicators += [same_contact, fuzzy_match["first_name"] & same_contact]
    indicators += [
        fuzzy_match["first_name"] & fuzzy_match["last_name"] & fuzzy_match["city"]
    ]
    return F.array(*(F.when(indicator, 1.0).otherwise(0.0) for indicator in indicators))
