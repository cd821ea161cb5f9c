"""Opening windows of the menu platform.

Hours sit inside the menus of each capture's payload::

    data.menus.<any key>.sections[*].regularHours[*]
        {startTime: "HH:MM", endTime: "HH:MM", daysBitArray: [7 flags, Monday first]}

The walk visits every menu whatever its key (``menus`` may also be an array),
every section of a menu with a non-empty ``sections`` array, and every hour
block of a section whose ``regularHours`` is an array.  A block counts when
``startTime``, ``endTime`` and ``daysBitArray`` are all truthy in the
JavaScript sense and the flags are an array.  Each truthy flag at position
``i`` is one window on weekday ``i`` (0 is Monday; 7 and above have no day).
Repeats across menus, sections and blocks are kept.  Anything malformed
contributes nothing and never fails the job.

Row-producing stages use chained ``explode`` generators, which Spark runs
inside whole-stage code generation.  :func:`regular_hours` builds the same
walk as one array column with higher-order functions, for callers that want
one row per capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.functions.clock import cut_clock
from hoursync.functions.json import empty_array, json_array, json_object, member, scalar_text, truthy
from hoursync.sources.feeds import PAYLOAD, parsed, where_parsed

# Weekday names for flag positions 0 to 6, Monday first, as the menu platform orders them.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

WINDOW_STRUCT = "struct<start_time:string,end_time:string,day:string>"


def weekday_name(position: Column, lower: bool = False) -> Column:
    """Weekday of a 0-based flag position; NULL for 7 and above, never failing."""
    names = [d.lower() if lower else d for d in WEEKDAYS]
    return F.get(F.array(*[F.lit(n) for n in names]), position)


def menus_of(v: Column) -> Column:
    """Every menu of a payload: member values of ``data.menus``, or its elements."""
    return F.coalesce(F.map_values(json_object(v, "data", "menus")), json_array(v, "data", "menus"))


def sections_of(menu: Column) -> Column:
    """Sections of a menu, or NULL unless the menu is an object with a sections array."""
    return json_array(menu, "sections")


def blocks_of(section: Column) -> Column:
    """Hour blocks of a section, or NULL unless it is an object with a regularHours array."""
    return json_array(section, "regularHours")


def flags_of(block: Column) -> Column:
    """The day flags of an hour block, or NULL unless they are an array."""
    return json_array(block, "daysBitArray")


def is_complete(block: Column) -> Column:
    """Start, end and flags all truthy, and the flags an array."""
    return (
        truthy(member(block, "startTime"))
        & truthy(member(block, "endTime"))
        & truthy(member(block, "daysBitArray"))
        & flags_of(block).isNotNull()
    )


def explode_menus(df: DataFrame, keep=("b_name", "vb_name")) -> DataFrame:
    """One row per menu of each capture, as column ``menu``."""
    p = parsed(df, *keep)
    return p.select(*keep, F.explode(menus_of(F.col(PAYLOAD))).alias("menu"))


def menu_section_counts(df: DataFrame) -> DataFrame:
    """Each menu with the length of its sections array (NULL when it has none)."""
    menus = explode_menus(df)
    n = F.size(sections_of(F.col("menu")))
    return menus.select("b_name", "vb_name", F.when(n >= 0, n).cast("int").alias("n_sections"))


def hour_blocks(df: DataFrame, keep=("b_name", "vb_name")) -> DataFrame:
    """One row per element of every reachable ``regularHours`` array, of any type."""
    menus = explode_menus(df, keep)
    sections = menus.select(*keep, F.explode(sections_of(F.col("menu"))).alias("section"))
    return sections.select(*keep, F.explode(blocks_of(F.col("section"))).alias("block"))


def block_summary(df: DataFrame) -> DataFrame:
    """Every hour block with its uncut clock texts and flag count."""
    b = F.col("block")
    n = F.size(flags_of(b))
    return hour_blocks(df).select(
        "b_name", "vb_name",
        scalar_text(b, "startTime").alias("start_time"),
        scalar_text(b, "endTime").alias("end_time"),
        F.when(n >= 0, n).cast("int").alias("n_flags"),
    )


def complete_blocks(df: DataFrame, keep=("b_name", "vb_name")) -> DataFrame:
    """Hour blocks whose start, end and flags are all present and truthy."""
    b = F.col("block")
    return hour_blocks(df, keep).where(is_complete(b)).select(
        *keep,
        scalar_text(b, "startTime").alias("start_time"),
        scalar_text(b, "endTime").alias("end_time"),
        b.alias("block"),
    )


def complete_block_summary(df: DataFrame) -> DataFrame:
    """Complete blocks with their uncut clocks and flag count (any length, 0 included)."""
    return complete_blocks(df).select("b_name", "vb_name", "start_time", "end_time", F.size(flags_of(F.col("block"))).cast("int").alias("n_flags"))


def day_flags(df: DataFrame, keep=("b_name", "vb_name")) -> DataFrame:
    """Every flag of every complete block with its 0-based position and truthiness."""
    blocks = complete_blocks(df, keep)
    flags = blocks.select(*keep, "start_time", "end_time", F.posexplode(flags_of(F.col("block"))).alias("position", "flag"))
    return flags.select(*keep, "start_time", "end_time", F.col("position").cast("int").alias("position"), truthy(F.col("flag")).alias("active"))


def active_days(df: DataFrame, keep=("b_name", "vb_name")) -> DataFrame:
    """Positions of the truthy flags of each complete block; 7 and above are kept."""
    return day_flags(df, keep).where("active").select(*keep, "start_time", "end_time", "position")


def weekday_positions(df: DataFrame) -> DataFrame:
    """Each active flag's position with its weekday name."""
    return active_days(df).select("b_name", "vb_name", "position", weekday_name(F.col("position")).alias("day"))


def menu_clock_texts(df: DataFrame, extra=()) -> DataFrame:
    """One row per window with the uncut clock texts, the lower-case day and ``extra`` columns."""
    return active_days(df, keep=("b_name", "vb_name", *extra)).select(
        "b_name", "vb_name",
        weekday_name(F.col("position"), lower=True).alias("day"),
        F.col("start_time").alias("raw_open"),
        F.col("end_time").alias("raw_close"),
        *extra,
    )


def menu_windows(df: DataFrame, extra=()) -> DataFrame:
    """One opening window per complete hour block and active weekday flag.

    Columns: ``menu_slug, virtual_restaurant_name, day, menu_open_time,
    menu_close_time``; clocks are cut to their first five characters.
    ``extra`` input columns are carried after the five.
    """
    return menu_clock_texts(df, extra).select(
        F.col("b_name").alias("menu_slug"),
        F.col("vb_name").alias("virtual_restaurant_name"),
        "day",
        cut_clock(F.col("raw_open")).alias("menu_open_time"),
        cut_clock(F.col("raw_close")).alias("menu_close_time"),
        *extra,
    )


def _or_empty(arr: Column) -> Column:
    return F.coalesce(arr, empty_array("variant"))


def windows_array(v: Column) -> Column:
    """All windows of one payload as ``array<struct<start_time, end_time, day>>``.

    Days are capitalised and clocks uncut.  Every level is coalesced to an
    empty array, because ``flatten`` would turn the whole result NULL when a
    single section has no hours.  The result is never NULL.
    """
    blocks = F.flatten(
        F.transform(
            _or_empty(menus_of(v)),
            lambda m: F.flatten(F.transform(_or_empty(sections_of(m)), lambda s: _or_empty(blocks_of(s)))),
        )
    )
    complete = F.filter(blocks, is_complete)

    def block_windows(b: Column) -> Column:
        start = scalar_text(b, "startTime")
        end = scalar_text(b, "endTime")
        marked = F.transform(
            flags_of(b),
            lambda f, i: F.struct(
                start.alias("start_time"), end.alias("end_time"),
                weekday_name(i).alias("day"), truthy(f).alias("active"),
            ),
        )
        kept = F.filter(marked, lambda w: w["active"])
        return F.transform(kept, lambda w: F.struct(w["start_time"].alias("start_time"), w["end_time"].alias("end_time"), w["day"].alias("day")))

    windows = F.flatten(F.transform(complete, block_windows))
    return F.coalesce(windows, empty_array(WINDOW_STRUCT))


def regular_hours(df: DataFrame) -> DataFrame:
    """Each capture with the array of its opening windows; one row per capture."""
    p = parsed(df, "b_name", "vb_name", "fetched_at")
    return p.select("b_name", "vb_name", "fetched_at", windows_array(F.col(PAYLOAD)).alias("windows"))


def window_counts(df: DataFrame) -> DataFrame:
    """Each capture with the number of windows its payload yields (0 when none)."""
    p = parsed(df, "b_name", "vb_name", "fetched_at")
    return p.select("b_name", "vb_name", "fetched_at", F.size(windows_array(F.col(PAYLOAD))).cast("int").alias("n_windows"))


def unnest_windows(df: DataFrame) -> DataFrame:
    """One row per element of each capture's windows array."""
    p = parsed(df, "b_name", "vb_name")
    return p.select("b_name", "vb_name", F.inline(windows_array(F.col(PAYLOAD))))


def reaches_hours(v: Column) -> Column:
    """True when the payload reaches at least one hour-block element."""
    return F.coalesce(
        F.exists(_or_empty(menus_of(v)), lambda m: F.exists(_or_empty(sections_of(m)), lambda s: F.size(blocks_of(s)) > 0)),
        F.lit(False),
    )


def skip_missing_branches(df: DataFrame) -> DataFrame:
    """Captures whose payload reaches at least one hour block; others dropped quietly."""
    p = parsed(df, "b_name", "vb_name", "fetched_at", "loaded_at")
    kept = where_parsed(p, reaches_hours(F.col(PAYLOAD)))
    return kept.select("b_name", "vb_name", "fetched_at", "loaded_at")
