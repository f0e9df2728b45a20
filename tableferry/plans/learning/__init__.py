"""Models that suggest corrections and groupings where fixed rules fail. No tables are modified."""

from tableferry.plans.learning.amounts import (
    learn_suspect_amounts,
    score_suspect_amounts,
)
from tableferry.plans.learning.customers import (
    learn_customer_segments,
    learn_missing_state,
)
from tableferry.plans.learning.matcher import learn_duplicate_matcher

__all__ = [
    "learn_customer_segments",
    "learn_duplicate_matcher",
    "learn_missing_state",
    "learn_suspect_amounts",
    "score_suspect_amounts",
]
