"""File exchange jobs: delimited extracts, export ingestion and lookup-optimized order storage."""

from tableferry.plans.exchange.lookup import store_orders_for_lookup
from tableferry.plans.exchange.text_files import (
    ingest_order_export,
    stage_legacy_extract,
)

__all__ = ["ingest_order_export", "stage_legacy_extract", "store_orders_for_lookup"]
