"""Structured Streaming jobs that process each refresh as it arrives.

Rows can arrive arbitrarily late and must still be processed, so no watermark could safely evict
per-order, per-customer or per-hour state. That state is stored in tables instead of on executors,
under batch names that are stable across retries. This gives exactly-once semantics and keeps
adaptive query execution, including its skew handling, enabled.

Each job has two entry points. One returns a ``DataStreamWriter``, to be started with any trigger.
The other, exported here, replays a table of past refreshes through it and returns the result.
"""

from tableferry.streaming.arrivals import stream_orders_await_customer
from tableferry.streaming.delays import stream_delivery_delays
from tableferry.streaming.loads import stream_migrate_customers, stream_migrate_orders
from tableferry.streaming.quality import stream_quality_monitor
from tableferry.streaming.redeliveries import stream_drop_redeliveries
from tableferry.streaming.totals import stream_customer_totals

__all__ = [
    "stream_customer_totals",
    "stream_delivery_delays",
    "stream_drop_redeliveries",
    "stream_migrate_customers",
    "stream_migrate_orders",
    "stream_orders_await_customer",
    "stream_quality_monitor",
]
