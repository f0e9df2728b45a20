"""Detect order amounts that parsed successfully but are probably wrong."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.joins import lookup
from tableferry.plans.retail import AMOUNT_REVIEWS, REPORTING_ORDERS
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import materialize

# Without a variance floor, a one-cent change would be flagged for a customer with constant amounts.
_MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class SpendModel:
    """Hierarchical model of log amounts, with per-customer means varying around a global mean."""

    overall_level: float
    within_variance: float
    between_variance: float
    whole_dollar_share: float


def learn_suspect_amounts(
    spark: SparkSession,
    data_dir: str,
    max_deviations: float = 4.5,
    decimal_error_rate: float = 0.001,
) -> DataFrame:
    """Model each customer's typical spend and return the loaded amounts that are outliers.

    The ``reason`` is ``lost_decimal_point`` for a whole amount that is more likely cents entered
    as dollars, given the prior ``decimal_error_rate``; these rows have a ``suggested_amount``.
    Other amounts with a z-score beyond ``max_deviations`` are ``unusually_high`` or
    ``unusually_low``.
    """
    return detect_amount_outliers(
        scan_table(spark, data_dir, REPORTING_ORDERS),
        max_deviations,
        decimal_error_rate,
    )


def score_suspect_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the flagged amounts against manual reviews, which are not used for training.

    Returns one row per ``reason``, plus ``not_flagged``, with the reviewed count, the wrong count,
    the share that were wrong, and the group's share of all wrong amounts. Each order counts once,
    using its latest review that found a receipt, and only if it was loaded with an amount.
    """
    reviews = scan_table(spark, data_dir, AMOUNT_REVIEWS).dropna(subset="amount_wrong")
    latest_label = F.max_by("amount_wrong", F.struct("opened_at", "review_id")).alias(
        "wrong"
    )
    orders_with_amount = scan_table(spark, data_dir, REPORTING_ORDERS).dropna(
        subset="order_amount"
    )
    flagged_orders = learn_suspect_amounts(spark, data_dir).select("order_id", "reason")
    counts = (
        orders_with_amount.join(
            reviews.groupBy("order_id").agg(latest_label), "order_id"
        )
        .join(flagged_orders, "order_id", "left")
        .groupBy(F.coalesce("reason", F.lit("not_flagged")).alias("reason"))
        .agg(
            F.count("*").alias("reviewed_count"),
            F.count_if("wrong").alias("wrong_count"),
        )
    )
    return counts.selectExpr(
        "*",
        "wrong_count / reviewed_count AS wrong_share",
        "try_divide(wrong_count, sum(wrong_count) OVER ()) AS share_of_all_wrong",
    )


def detect_amount_outliers(
    orders: DataFrame, max_deviations: float, decimal_error_rate: float
) -> DataFrame:
    """Flag non-zero amounts whose log magnitude is an outlier among the customer's orders.

    The baseline is a leave-one-out mean, so an error cannot mask itself. The fewer other orders a
    customer has, the more the baseline shrinks toward the global mean.
    """
    amount = F.col("order_amount")
    log_amount = F.col("size")
    nonzero_orders = orders.filter(amount != 0).withColumns(
        {"size": F.log(F.abs(amount)), "whole": amount == F.floor(amount)}
    )
    customer_stats = materialize(
        nonzero_orders.groupBy("customer_id").agg(
            F.count("*").alias("orders"),
            F.avg(log_amount).alias("level"),
            F.var_pop(log_amount).alias("variance"),
            F.count_if("whole").alias("whole_orders"),
        )
    )
    model = fit_spend_model(customer_stats)

    prior_weight = model.within_variance / model.between_variance
    total_weight = F.col("orders") - 1 + prior_weight
    posterior_mean = (
        F.col("level") * F.col("orders")
        - log_amount
        + prior_weight * model.overall_level
    ) / total_weight
    stddev = F.sqrt(model.within_variance * (1 + 1 / total_weight))
    scored = lookup(nonzero_orders, customer_stats, ["customer_id"]).withColumns(
        {
            "usual": posterior_mean,
            "deviations": (log_amount - posterior_mean) / stddev,
            "slip": math.log(100) / stddev,
        }
    )

    z_score = F.col("deviations")
    log_likelihood_ratio = (z_score**2 - (z_score - F.col("slip")) ** 2) / 2
    is_decimal_error = F.col("whole") & (
        log_likelihood_ratio > math.log(model.whole_dollar_share / decimal_error_rate)
    )
    reason = (
        F.when(is_decimal_error, "lost_decimal_point")
        .when(z_score > max_deviations, "unusually_high")
        .when(z_score < -max_deviations, "unusually_low")
    )
    return scored.filter(reason.isNotNull()).select(
        "order_id",
        "customer_id",
        "order_date",
        "order_amount",
        F.exp("usual").cast("decimal(12,2)").alias("usual_amount"),
        F.round(z_score, 2).alias("deviations"),
        reason.alias("reason"),
        F.when(is_decimal_error, amount / 100)
        .cast("decimal(10,2)")
        .alias("suggested_amount"),
    )


def fit_spend_model(customer_stats: DataFrame) -> SpendModel:
    """Fit by the method of moments, weighting customer means equally regardless of order count."""
    order_count = F.col("orders")
    moments = customer_stats.agg(
        F.avg("level").alias("level"),
        F.var_pop("level").alias("level_variance"),
        F.avg(1 / order_count).alias("noise_share"),
        F.try_divide(
            F.sum(F.col("variance") * order_count), F.sum(order_count - 1)
        ).alias("within"),
        ((F.sum("whole_orders") + 1) / (F.sum(order_count) + 2)).alias("whole_share"),
    ).first()
    if moments.level is None:
        return SpendModel(0.0, 1.0, 1.0, 0.5)
    # If no customer has multiple orders, treat all variance as within-customer variance.
    within_variance = (
        moments.level_variance if moments.within is None else moments.within
    )
    between_variance = moments.level_variance - within_variance * moments.noise_share
    return SpendModel(
        overall_level=moments.level,
        within_variance=max(within_variance, _MIN_VARIANCE),
        between_variance=max(between_variance, _MIN_VARIANCE),
        whole_dollar_share=moments.whole_share,
    )
