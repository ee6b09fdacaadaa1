"""Event-time parsing.

Event times arrive as text in a handful of layouts. A text is read by the
first layout that fits the whole text exactly; anything else is NULL. All
layouts are fixed width, so a text is checked against one layout's pattern
and its fields are taken by position; the timestamp is built with
``try_make_timestamp_ntz``, so impossible values (month 13, day 0,
30 February, hour 24, second 60) give NULL and the result never depends on
the session time zone.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time layouts in the order they are tried: the layout, the
# pattern the whole text must match, and the 1-based positions of year, month,
# day, hour, minute and second (None: zero).
EVENT_TIME_LAYOUTS = [
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", (1, 6, 9, 12, 15, 18)),
    ("yyyy/MM/dd HH:mm:ss", r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}\z", (1, 6, 9, 12, 15, 18)),
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}\z", (1, 6, 9, None, None, None)),
    ("MM/dd/yyyy HH:mm", r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z", (7, 1, 4, 12, 15, None)),
]

# A file name that starts with its delivery date.
FILE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}"


def _num(text: Column, pos: int | None, width: int) -> Column:
    if pos is None:
        return F.lit(0)
    return F.substring(text, pos, width).cast("int")


def _layout_value(text: Column, positions) -> Column:
    y, mo, d, h, mi, s = positions
    sec = _num(text, s, 2)
    # make_timestamp rolls second 60 over to the next minute; a layout does not.
    return F.when(sec < 60, F.try_make_timestamp_ntz(
        _num(text, y, 4), _num(text, mo, 2), _num(text, d, 2), _num(text, h, 2),
        _num(text, mi, 2), sec))


def parse_event_time(text: Column) -> Column:
    """Read ``text`` with the first fitting layout; NULL when none fits."""
    expr = None
    for _, pattern, positions in EVENT_TIME_LAYOUTS:
        fits = text.rlike(pattern)
        expr = (F.when(fits, _layout_value(text, positions)) if expr is None
                else expr.when(fits, _layout_value(text, positions)))
    return expr


def file_date(filename: Column) -> Column:
    """Date that a file name starts with as ``yyyy-MM-dd``, else NULL."""
    return F.to_date(F.when(filename.rlike(FILE_DATE_PATTERN),
                            _layout_value(filename, (1, 6, 9, None, None, None))))


def event_time_with_fallback(text: Column, filename: Column) -> Column:
    """Parsed event time, else midnight of the date the file name starts with."""
    midnight = F.to_timestamp_ntz(file_date(filename))
    return F.coalesce(parse_event_time(text), midnight)


@cache
def event_time_of_lines() -> Column:
    """``event_time_with_fallback`` over the ``date`` and ``filename`` columns.

    Built once per process: the expression is large and refers to columns by
    name only, so every feed's plan can share it.
    """
    return event_time_with_fallback(F.col("date"), F.col("filename"))
