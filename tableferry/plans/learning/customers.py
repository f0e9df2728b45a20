"""State imputation and segmentation models for loaded customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import blank_to_null
from tableferry.operators.clustering import segment_rows
from tableferry.operators.imputation import predict_category
from tableferry.plans.reporting.summaries import customer_summary
from tableferry.plans.retail import REPORTING_CUSTOMERS
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import materialize

# Area codes often span state borders, so a well-represented city carries more weight.
_STATE_FEATURE_WEIGHTS = {"place": 1.0, "area_code": 0.6}


def learn_missing_state(
    spark: SparkSession, data_dir: str, train_before: date = date(2023, 7, 1)
) -> DataFrame:
    """Train on earlier customers' city and area code, and predict the state for the rest.

    Later customers keep their ``known_state`` next to the prediction, which indicates how accurate
    it is for customers with no state.
    """
    customers = scan_table(spark, data_dir, REPORTING_CUSTOMERS).withColumns(
        {
            "place": F.lower(blank_to_null(F.col("city"))),
            "area_code": F.regexp_substr("phone", F.lit("[0-9]{3}")),
        }
    )
    is_training = F.isnotnull("state") & (
        F.col("created_date") < train_before
    ).eqNullSafe(True)
    training_df = customers.filter(is_training)
    inference_df = customers.filter(~is_training)
    predictions = predict_category(
        training_df, inference_df, "state", _STATE_FEATURE_WEIGHTS, "predicted_state"
    )
    return predictions.select(
        "customer_id", F.col("state").alias("known_state"), "predicted_state"
    )


def learn_customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with orders by order count and spend; segment 1 has the lowest spend.

    Both features are log-scaled so that a few very large accounts don't dominate.
    """
    feature_columns = ["total_orders", "total_order_amount"]
    summary = customer_summary(spark, data_dir).select("customer_id", *feature_columns)
    buyers = materialize(summary.filter(F.col("total_orders") > 0))
    features = [F.log1p(F.greatest(name, F.lit(0))) for name in feature_columns]
    return segment_rows(buyers, features, segments, seed)
