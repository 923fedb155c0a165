"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from tokenledger.functions.columns import (
    ZERO_ADDRESS,
    epoch_of_day,
    hour_bucket,
    is_raw_amount,
    leg_price,
    scaled_amount,
    utc_day,
    with_packed,
    with_unpacked,
)
from tokenledger.functions.ordering import EVENT_ORDER, keep_last

__all__ = [
    "ZERO_ADDRESS",
    "EVENT_ORDER",
    "epoch_of_day",
    "hour_bucket",
    "is_raw_amount",
    "keep_last",
    "leg_price",
    "scaled_amount",
    "utc_day",
    "with_packed",
    "with_unpacked",
]
