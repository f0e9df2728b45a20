"""Identity resolution jobs that detect the duplicate customers and orders that loads retain."""

from tableferry.plans.identity.matching import (
    customer_identity_clusters,
    placeholder_contacts,
    similar_customer_pairs,
)
from tableferry.plans.identity.people import duplicate_orders, merge_duplicate_customers

__all__ = [
    "customer_identity_clusters",
    "duplicate_orders",
    "merge_duplicate_customers",
    "placeholder_contacts",
    "similar_customer_pairs",
]
