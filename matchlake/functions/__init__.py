"""Column-level helpers: strict casts, blank handling, ordering and collation."""

from matchlake.functions.columns import (
    blank_to_null,
    blank_to_null_deep,
    kickoff_time,
    sort_key,
    strict_date,
    strict_integer,
)

__all__ = [
    "blank_to_null",
    "blank_to_null_deep",
    "kickoff_time",
    "sort_key",
    "strict_date",
    "strict_integer",
]
