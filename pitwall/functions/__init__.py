"""Column expressions built from native Spark functions (no Python UDFs)."""

from pitwall.functions.casts import json_struct, lenient, strict
from pitwall.functions.durations import (
    clock_seconds,
    duration_to_micros,
    duration_to_millis,
    duration_to_seconds,
    is_clock_text,
    micros_to_duration,
    millis_to_duration,
    parse_clock_duration,
    parse_decimal_seconds,
)
from pitwall.functions.status import STATUS_CATEGORIES, status_category
from pitwall.functions.text import full_name, race_id, strip_outer_space

__all__ = [
    "STATUS_CATEGORIES",
    "clock_seconds",
    "duration_to_micros",
    "duration_to_millis",
    "duration_to_seconds",
    "full_name",
    "is_clock_text",
    "json_struct",
    "lenient",
    "micros_to_duration",
    "millis_to_duration",
    "parse_clock_duration",
    "parse_decimal_seconds",
    "race_id",
    "status_category",
    "strict",
    "strip_outer_space",
]
