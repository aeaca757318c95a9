"""Event-log preparation: time parsing and event-type filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from shopsignals.functions.timeparse import parse_event_time_text

# Event types that carry meaning for the features.
VIEW = "view"
CART = "cart"
REMOVE = "remove_from_cart"
PURCHASE = "purchase"
KNOWN_TYPES = (VIEW, CART, REMOVE, PURCHASE)
# Default type filter of filter_events.
DEFAULT_FILTER_TYPES = (VIEW, CART, PURCHASE)


def parse_event_time(events: DataFrame, column: str = "event_time") -> DataFrame:
    """Replace the event-time text with a ``timestamp_ntz``; unreadable text becomes null.

    A column that is already a timestamp passes through unchanged (as
    ``timestamp_ntz``). Rows are never dropped.
    """
    dtype = dict(events.dtypes)[column]
    if dtype == "string":
        parsed = parse_event_time_text(F.col(column))
    else:
        parsed = F.col(column).cast("timestamp_ntz")
    return events.withColumn(column, parsed)


def filter_events(events: DataFrame, types: Sequence[str] = DEFAULT_FILTER_TYPES,
                  column: str = "event_type") -> DataFrame:
    """Keep rows whose type equals one of ``types`` exactly (case and blanks count)."""
    return events.where(F.col(column).isin(list(types)))
