"""Column expressions shared by the operators."""

from pulsewire.functions.categories import categorize, category_map
from pulsewire.functions.change import percent_change
from pulsewire.functions.ranking import top_k, top_k_per_group, with_sequence
from pulsewire.functions.scan import max_before
from pulsewire.functions.times import (
    cutoff_of,
    effective_lookback,
    floor_time,
    parse_event_time,
    seconds_between,
    utc_date,
    utc_hour,
    utc_literal,
)

__all__ = [
    "categorize",
    "category_map",
    "cutoff_of",
    "effective_lookback",
    "floor_time",
    "max_before",
    "parse_event_time",
    "percent_change",
    "seconds_between",
    "top_k",
    "top_k_per_group",
    "utc_date",
    "utc_hour",
    "utc_literal",
    "with_sequence",
]
