"""The agreement label of a window pair, from its four clock texts.

Rules, first match wins:

* ``In Range`` when both opens and both closes are non-NULL and equal text;
* when some open or close pair is non-NULL and differs:
  ``Out of Range with N mins difference`` when all four clocks are readable
  and both absolute differences are at most N minutes, else ``Out of Range``;
* ``Unknown`` otherwise, which covers every window that has no partner.

Equality is on text, so ``9:00`` against ``09:00`` differs and is then
judged by minutes.  There is no wrap at midnight unless asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoursync.functions.clock import circular_minute_diff, is_unreadable, minute_diff

IN_RANGE = "In Range"
OUT_OF_RANGE = "Out of Range"
UNKNOWN = "Unknown"
DEFAULT_TOLERANCE = 5


def near_label(tolerance: int = DEFAULT_TOLERANCE) -> str:
    """Label text for a pair that differs by at most ``tolerance`` minutes at each end."""
    return f"Out of Range with {tolerance} mins difference"


def both_equal(ro: Column, rc: Column, mo: Column, mc: Column) -> Column:
    """Both opens equal and both closes equal, in SQL three-valued logic."""
    return (ro == mo) & (rc == mc)


def any_differs(ro: Column, rc: Column, mo: Column, mc: Column) -> Column:
    """Either the opens or the closes differ, in SQL three-valued logic."""
    return (ro != mo) | (rc != mc)


def abs_diffs(ro: Column, rc: Column, mo: Column, mc: Column, wrap: bool = False) -> tuple[Column, Column]:
    """Absolute open and close differences in minutes; NULL when a clock is unreadable."""
    if wrap:
        return circular_minute_diff(ro, mo), circular_minute_diff(rc, mc)
    return F.abs(minute_diff(ro, mo)), F.abs(minute_diff(rc, mc))


def within(ro: Column, rc: Column, mo: Column, mc: Column, tolerance: int = DEFAULT_TOLERANCE, wrap: bool = False) -> Column:
    """Both ends within ``tolerance`` minutes, in three-valued logic."""
    d_open, d_close = abs_diffs(ro, rc, mo, mc, wrap)
    return (d_open <= tolerance) & (d_close <= tolerance)


def agreement_label(
    ro: Column,
    rc: Column,
    mo: Column,
    mc: Column,
    tolerance: int = DEFAULT_TOLERANCE,
    strict: bool = False,
    wrap: bool = False,
) -> Column:
    """The four-valued agreement label.

    With ``strict`` the job stops, as the original report does, when a
    differing pair holds an unreadable open clock, or an unreadable close
    clock while its open clock is readable and within the tolerance.  The
    clocks are only read inside the differing branch, so bad clocks in equal
    or unmatched rows stay harmless.
    """
    near = within(ro, rc, mo, mc, tolerance, wrap)
    judged = F.when(near, F.lit(near_label(tolerance))).otherwise(F.lit(OUT_OF_RANGE))
    if strict:
        d_open, _ = abs_diffs(ro, rc, mo, mc, wrap)
        bad_open = is_unreadable(ro) | is_unreadable(mo)
        bad_close = is_unreadable(rc) | is_unreadable(mc)
        message = F.concat(
            F.lit("unparsable clock in a differing pair: rule "),
            F.coalesce(ro, F.lit("NULL")), F.lit("-"), F.coalesce(rc, F.lit("NULL")),
            F.lit(", menu "),
            F.coalesce(mo, F.lit("NULL")), F.lit("-"), F.coalesce(mc, F.lit("NULL")),
        )
        stop = bad_open | (bad_close & (d_open <= tolerance))
        judged = F.when(stop, F.raise_error(message).cast("string")).otherwise(judged)
    return (
        F.when(both_equal(ro, rc, mo, mc), F.lit(IN_RANGE))
        .when(any_differs(ro, rc, mo, mc), judged)
        .otherwise(F.lit(UNKNOWN))
    )
