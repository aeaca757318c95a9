"""Strict parsing of the exported event-time text.

The export writes ``yyyy-MM-dd HH:mm:ss UTC``. The first `` UTC`` is removed
and the rest must be exactly that pattern, zero-padded, with a real calendar
date and time; anything else becomes null and the row is kept. The result is
a ``timestamp_ntz`` holding the wall-clock value, so no session time zone or
daylight-saving rule can shift it.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_SUFFIX = " UTC"
# Zero-padded ``yyyy-MM-dd HH:mm:ss`` with a year other than 0000.
_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_first_utc(text: Column) -> Column:
    pos = F.instr(text, _SUFFIX)
    head = text.substr(F.lit(1), pos - 1)
    tail = text.substr(pos + len(_SUFFIX), F.length(text))
    return F.when(pos > 0, F.concat(head, tail)).otherwise(text)


def parse_event_time_text(text: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` of the text, or null when it is not a strict, real time.

    The pattern fixes the layout and padding; the cast to ``timestamp_ntz``
    rejects impossible dates and times (Feb 30, hour 24, second 60). The
    expression stays small, so it keeps whole-stage code generation even when
    a filter on the parsed value is pushed below the projection.
    """
    s = strip_first_utc(text)
    return F.when(s.rlike(_PATTERN), s.try_cast("timestamp_ntz"))


def week_start(ts_or_date: Column) -> Column:
    """The Monday on or before the date of a timestamp or date."""
    return F.date_trunc("week", F.to_date(ts_or_date)).cast("date")
