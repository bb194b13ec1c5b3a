"""Column-level helpers shared by the builders and the queries."""

from filmgrid.functions.columns import (
    MARKER,
    explode_list,
    flag_is_one,
    lenient_int,
    not_zero_flag,
    round_half_up,
    rounded_mean,
    sentinel_to_null,
    strip_list_text,
    surrogate_key,
    year_of,
)

__all__ = [
    "MARKER",
    "explode_list",
    "flag_is_one",
    "lenient_int",
    "not_zero_flag",
    "round_half_up",
    "rounded_mean",
    "sentinel_to_null",
    "strip_list_text",
    "surrogate_key",
    "year_of",
]
