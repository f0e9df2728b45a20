"""Find probable duplicate customers by fuzzy name matching and shared contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import UNKNOWN_NAME, clean_email, format_phone, full_name
from tableferry.operators.graph import connected_components
from tableferry.operators.joins import lookup
from tableferry.operators.similarity import find_pairs_within_one_edit
from tableferry.plans.retail import LEGACY_CUSTOMERS, REPORTING_CUSTOMERS
from tableferry.sources.table import scan_table

# A contact shared by more ids than this is treated as a placeholder entered at the point of sale.
PLACEHOLDER_THRESHOLD = 50


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of loaded customers in the same city with names within edit distance 1."""
    first_name = F.col("first_name")
    last_name = F.col("last_name")
    customers = (
        scan_table(spark, data_dir, REPORTING_CUSTOMERS)
        .filter((first_name != UNKNOWN_NAME) & (last_name != UNKNOWN_NAME))
        .withColumn("name", F.lower(full_name(first_name, last_name)))
    )
    return find_pairs_within_one_edit(
        customers, "customer_id", "name", same=["city", "state"]
    )


def customer_identity_clusters(
    spark: SparkSession,
    data_dir: str,
    placeholder_threshold: int = PLACEHOLDER_THRESHOLD,
) -> DataFrame:
    """Cluster source customer ids that are transitively linked by shared emails or phones.

    Placeholder contacts are ignored because they do not identify a person. Each cluster's id is
    its lowest customer id.
    """
    customers = scan_table(spark, data_dir, LEGACY_CUSTOMERS)
    components = connected_components(
        build_contact_edges(customers, placeholder_threshold)
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = lookup(components, clusters, ["component"])
    return (
        customers.select("customer_id")
        .distinct()
        .join(
            assignments.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def placeholder_contacts(
    spark: SparkSession,
    data_dir: str,
    placeholder_threshold: int = PLACEHOLDER_THRESHOLD,
) -> DataFrame:
    """List emails and phones that pass cleansing but are shared by too many ids to be real.

    They are loaded like any other contact, so mailings and matching need them as a blocklist.
    """
    contact_counts = _aggregate_by_contact(
        _extract_contacts(scan_table(spark, data_dir, LEGACY_CUSTOMERS))
    )
    return contact_counts.filter(F.col("customer_count") > placeholder_threshold)


def build_contact_edges(customers: DataFrame, placeholder_threshold: int) -> DataFrame:
    """Link each id to the lowest id with the same contact, avoiding an all-pairs join."""
    contacts = _extract_contacts(customers)
    shared_contacts = _aggregate_by_contact(contacts).filter(
        F.col("customer_count").between(2, placeholder_threshold)
    )
    return lookup(contacts, shared_contacts, ["contact"]).select(
        "customer_id", "first_customer_id"
    )


def _extract_contacts(customers: DataFrame) -> DataFrame:
    contacts = F.array(clean_email(F.col("email")), format_phone(F.col("phone")))
    exploded_df = customers.select("customer_id", F.explode(contacts).alias("contact"))
    return exploded_df.filter(
        F.isnotnull("customer_id") & F.isnotnull("contact")
    ).distinct()


def _aggregate_by_contact(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("contact").agg(
        F.count("*").alias("customer_count"),
        F.min("customer_id").alias("first_customer_id"),
    )
