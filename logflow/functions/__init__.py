"""Column expressions shared by every reader and job."""

from logflow.functions.text import (
    split_fields,
    java_trim,
    strict_int,
    decimal_double,
    space_tokens,
    utf16_length,
    join_fields,
    decode_utf8,
)
from logflow.functions.dates import (
    chinese_day,
    event_time,
    epoch_millis,
    utc_wall_clock,
    hour_floor_utc,
)

__all__ = [
    "split_fields",
    "java_trim",
    "strict_int",
    "decimal_double",
    "space_tokens",
    "utf16_length",
    "join_fields",
    "decode_utf8",
    "chinese_day",
    "event_time",
    "epoch_millis",
    "utc_wall_clock",
    "hour_floor_utc",
]
