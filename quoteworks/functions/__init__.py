"""Column-level helpers shared by batch and streaming jobs."""

from quoteworks.functions.numeric import finite_or_null, pct_change, to_number
from quoteworks.functions.text import (
    currency_label,
    hour_start_utc,
    ntz_epoch_seconds,
    parse_time_text,
    time_text,
    utc_date,
)

__all__ = [
    "finite_or_null",
    "hour_start_utc",
    "ntz_epoch_seconds",
    "parse_time_text",
    "pct_change",
    "time_text",
    "to_number",
    "utc_date",
]
