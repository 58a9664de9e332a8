"""Column expressions shared by the analyses."""

from tarmac.functions.columns import (
    departure_hour,
    era,
    is_known_tail,
    label_order,
    parse_int,
    sentinel_to_null,
)

__all__ = [
    "departure_hour",
    "era",
    "is_known_tail",
    "label_order",
    "parse_int",
    "sentinel_to_null",
]
