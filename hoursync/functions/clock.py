"""Clock-text expressions: cutting to ``HH:MM`` and reading minutes of the day.

Both platforms write opening and closing clocks as free text.  Clocks are
compared as text first; they are read as minutes only when a pair differs.
Reading never raises: an unreadable clock gives NULL, and the strict report
turns that NULL into an error where the job must stop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# One or two ASCII digits, a colon, one or two ASCII digits, nothing else.
_CLOCK = r"^[0-9]{1,2}:[0-9]{1,2}\z"


def cut_clock(text: Column, width: int = 5) -> Column:
    """First ``width`` characters of a clock text; seconds are cut, never rounded."""
    return F.substring(text, 1, width)


def minute_of_day(clock: Column, allow_midnight_end: bool = False) -> Column:
    """Minutes since midnight for an ``H:M`` clock, or NULL when unreadable.

    The hour must be at most 23 and the minute at most 59, so ``24:00`` is
    unreadable unless ``allow_midnight_end`` accepts it as 1440.
    """
    shaped = clock.rlike(_CLOCK)
    hour = F.substring_index(clock, ":", 1).cast("int")
    minute = F.substring_index(clock, ":", -1).cast("int")
    max_hour = 24 if allow_midnight_end else 23
    ok = shaped & (hour <= max_hour) & (minute <= 59)
    if allow_midnight_end:
        ok = ok & ((hour < 24) | (minute == 0))
    return F.when(ok, hour * 60 + minute)


def is_unreadable(clock: Column) -> Column:
    """True for a non-NULL clock text that cannot be read as a time of day."""
    return clock.isNotNull() & minute_of_day(clock).isNull()


def minute_diff(rule_clock: Column, menu_clock: Column) -> Column:
    """Signed minutes, rule clock minus menu clock, with no wrap at midnight."""
    return minute_of_day(rule_clock) - minute_of_day(menu_clock)


def circular_minute_diff(rule_clock: Column, menu_clock: Column) -> Column:
    """Absolute minutes between two clocks on a 24-hour dial.

    ``23:59`` against ``00:00`` is one minute apart, and ``24:00`` reads as
    midnight.
    """
    a = minute_of_day(rule_clock, allow_midnight_end=True) % MINUTES_PER_DAY
    b = minute_of_day(menu_clock, allow_midnight_end=True) % MINUTES_PER_DAY
    d = F.abs(a - b)
    return F.least(d, F.lit(MINUTES_PER_DAY) - d)
