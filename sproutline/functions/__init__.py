"""Column expressions used across the jobs; all run inside Spark's JVM codegen."""

from sproutline.functions.numbers import is_finite, leading_number, null_if_not_finite, round_half_even
from sproutline.functions.times import iso_utc_millis, parse_event_time, seconds_between

__all__ = [
    "is_finite",
    "iso_utc_millis",
    "leading_number",
    "null_if_not_finite",
    "parse_event_time",
    "round_half_even",
    "seconds_between",
]
