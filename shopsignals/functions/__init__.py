"""Column expressions shared by the operators."""

from shopsignals.functions.arith import ieee_ratio, is_finite
from shopsignals.functions.timeparse import parse_event_time_text, week_start

__all__ = [
    "ieee_ratio", "is_finite", "parse_event_time_text", "week_start",
    
    
]
