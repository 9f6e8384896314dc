"""Column expressions: text splitting and trimming, casts, time parts and the
small scalar and aggregate functions exposed to SQL."""

from adpulse.functions.scalar import (
    add_ints,
    arrival_batch,
    epoch_day,
    field_at,
    format_event_time,
    greet,
    join_fields,
    parity_key,
    row_to_map,
    split_fields,
    time_parts,
    to_number,
    trim_control,
)
from adpulse.functions.aggregates import temporary_function, typed_sum

__all__ = [
    "add_ints",
    "arrival_batch",
    "epoch_day",
    "field_at",
    "format_event_time",
    "greet",
    "join_fields",
    "parity_key",
    "row_to_map",
    "split_fields",
    "temporary_function",
    "time_parts",
    "to_number",
    "trim_control",
    "typed_sum",
]
