"""Each row's predecessor within its key, and the hours changes between captures.

:func:`previous_rows` attaches to every row the chosen columns of the row just
before it within its key.  A window partitioned by the key would put all rows
of one key into one task, so a listing captured very often would be processed
alone.  Instead the rows are range-partitioned on the key and the order
together, which splits a busy key across tasks, and each task takes the
predecessors of its rows from its own sorted run with Arrow slices.  Only the
first row of a task needs the row before it from another task; it is the last
row of the nearest earlier non-empty task.  Those first and last rows are at
most two per task, so they are matched in one small step whose size depends on
the number of tasks, not on the data.  The range-partitioned rows are
checkpointed first, so both steps see the same split even when a task is rerun.

:func:`hours_changes` uses it to compare every capture of a listing with the
capture before it: the windows that appear and disappear between them.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from hoursync.functions.clock import cut_clock
from hoursync.functions.json import empty_array, scalar_text
from hoursync.operators.listings import listing_captures
from hoursync.operators.menus import windows_array
from hoursync.operators.rules import rule_list
from hoursync.plans.tables import work_root
from hoursync.sources.feeds import MENU, PAYLOAD, RULE, parsed, where_parsed

FOUND = "has_previous"
CHANGES_SCHEMA = (
    "feed string, b_name string, vb_name string, fetched_at timestamp, loaded_at timestamp, "
    "previous_vb_name string, previous_fetched_at timestamp, previous_loaded_at timestamp, "
    "day string, open_time string, close_time string, change string, windows bigint"
)
HEAD = "_first_in_task"
TAIL = "_last_in_task"


def _same(a: pa.Array, b: pa.Array) -> pa.Array:
    """Element-wise equality where two NULLs are equal."""
    both_null = pc.and_(pc.is_null(a), pc.is_null(b))
    return pc.fill_null(pc.or_kleene(pc.equal(a, b), both_null), False)


def _shift_task(batches, key: Sequence[str], carry: Sequence[str], names: Sequence[str]):
    """Predecessors within one sorted task.

    Every row gets the carried columns of the row before it in the task when
    both share the key.  The task's first row is marked, as its predecessor
    may sit in an earlier task, and so is its last row, which may be the
    predecessor of a later task's first row.  One batch is held back so the
    last row is known when it is written.
    """
    tracked = list(dict.fromkeys([*key, *carry]))
    last = None
    pending = None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        cols = {name: batch.column(name) for name in batch.schema.names}
        prev = {}
        for name in tracked:
            head = pa.nulls(1, cols[name].type) if last is None else last[name]
            prev[name] = pa.concat_arrays([head, cols[name].slice(0, n - 1)])
        same = pa.array([True] * n)
        for name in key:
            same = pc.and_(same, _same(prev[name], cols[name]))
        first_row = [last is None] + [False] * (n - 1)
        if last is None:
            same = pa.concat_arrays([pa.array([False]), same.slice(1)])
        arrays = [cols[name] for name in batch.schema.names]
        arrays += [pc.if_else(same, prev[name], pa.nulls(n, cols[name].type)) for name in carry]
        arrays += [same, pa.array(first_row)]
        last = {name: cols[name].slice(n - 1, 1) for name in tracked}
        if pending is not None:
            yield _finish(pending, names, last_in_task=False)
        pending = arrays
    if pending is not None:
        yield _finish(pending, names, last_in_task=True)


def _finish(arrays, names, last_in_task: bool) -> pa.RecordBatch:
    n = len(arrays[0])
    tail = pa.array([False] * (n - 1) + [last_in_task])
    return pa.RecordBatch.from_arrays([*arrays, tail], names=list(names))


def previous_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """``df`` with ``previous_<c>`` for every ``c`` in ``carry`` and ``has_previous``.

    The previous row is the one just before within the same ``key`` when rows
    are sorted by ``order`` ascending, NULLs first; the ``previous_`` columns
    are NULL and ``has_previous`` is false for the first row of a key.  Rows
    should be distinct on ``key`` and ``order`` together, otherwise ties are
    taken in an arbitrary order.  ``tasks`` is the number of range partitions,
    by default the session's shuffle partitions.  Columns pass through Arrow
    unchanged, so every Spark type that Arrow carries is kept exactly.  The
    range-partitioned rows are checkpointed when this is called, into the
    session's checkpoint folder, which must be set.
    """
    spark = df.sparkSession
    work_root(spark)
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*key, *order]
    ranged = df.repartitionByRange(tasks, *sort_cols).sortWithinPartitions(*sort_cols)
    fields = list(df.schema.fields)
    by_name = {f.name: f for f in fields}
    extra = [StructField(f"previous_{c}", by_name[c].dataType, True) for c in carry]
    extra += [StructField(FOUND, BooleanType(), False), StructField(HEAD, BooleanType(), False), StructField(TAIL, BooleanType(), False)]
    schema = StructType(fields + extra)
    names = [f.name for f in schema.fields]
    key, carry = list(key), list(carry)
    shifted = ranged.mapInArrow(lambda it: _shift_task(it, key, carry, names), schema).checkpoint()

    # The first and last rows of the tasks, at most two per task, each in its
    # role: 0 for a first row, 1 for a last row.  A one-row task gives both,
    # the first-row role sorting before the last-row role, so a first row
    # only ever sees last rows of earlier tasks before it.
    role = F.explode(F.array_compact(F.array(F.when(F.col(HEAD), F.lit(0)), F.when(F.col(TAIL), F.lit(1)))))
    ends = shifted.where(F.col(HEAD) | F.col(TAIL)).select(*df.columns, role.alias("_role"))
    tracked = list(dict.fromkeys([*key, *carry]))
    last_row = F.struct(*[F.col(c).alias(c) for c in tracked])
    across = Window.orderBy(*sort_cols, "_role").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(F.col("_role") == 1, last_row), ignorenulls=True).over(across)
    firsts = ends.withColumn("_before", before).where(F.col("_role") == 0)
    same = F.col("_before").isNotNull()
    for k in key:
        same = same & F.col("_before")[k].eqNullSafe(F.col(k))
    fixed = firsts.select(
        *df.columns,
        *[F.when(same, F.col("_before")[c]).alias(f"previous_{c}") for c in carry],
        same.alias(FOUND),
    )
    out = [*df.columns, *[f"previous_{c}" for c in carry], FOUND]
    return shifted.where(~F.col(HEAD)).select(*out).unionByName(fixed)


# A capture's identity, and the order of a listing's captures.
LISTING = ("feed", "b_name", "name_key")
CAPTURE = (*LISTING, "fetched_us", "loaded_us", "vb_name", "h")
ORDER = ("fetched_us", "loaded_us", "vb_name", "h")


def _menu_hours(payload: Column) -> Column:
    return F.transform(
        windows_array(payload),
        lambda w: F.struct(
            F.lower(w["day"]).alias("day"), cut_clock(w["start_time"]).alias("open_time"),
            cut_clock(w["end_time"]).alias("close_time"),
        ),
    )


def _rule_hours(payload: Column) -> Column:
    rules = F.coalesce(rule_list(payload), empty_array("variant"))
    return F.transform(
        rules,
        lambda r: F.struct(
            F.lower(scalar_text(r, "days_of_week", 0)).alias("day"),
            cut_clock(scalar_text(r, "from")).alias("open_time"),
            cut_clock(scalar_text(r, "to")).alias("close_time"),
        ),
    )


def capture_hours(df: DataFrame, feed: str) -> DataFrame:
    """One row per readable capture of a listing: its identity and its sorted windows.

    The windows are those of the feed's window extraction, as one array per
    capture.  A capture whose payload cannot be read has no row: its hours are
    unknown rather than empty.
    """
    caps = listing_captures(df, feed).withColumn("h", F.xxhash64("response"))
    caps = caps.withColumn("fetched_us", F.unix_micros("fetched_at")).withColumn("loaded_us", F.unix_micros("loaded_at"))
    p = where_parsed(parsed(caps, *CAPTURE), F.col(PAYLOAD).isNotNull())
    hours = _menu_hours(F.col(PAYLOAD)) if feed == MENU else _rule_hours(F.col(PAYLOAD))
    return p.select(*CAPTURE, F.array_sort(hours).alias("windows"))


def _changes(now: Column, before: Column) -> Column:
    """Windows whose count differs between two window arrays, with the difference."""
    def count_in(arr: Column, w: Column) -> Column:
        return F.size(F.filter(arr, lambda x: x.eqNullSafe(w)))

    seen = F.array_distinct(F.concat(now, before))
    diffs = F.transform(seen, lambda w: F.struct(w.alias("w"), (count_in(now, w) - count_in(before, w)).alias("d")))
    return F.filter(diffs, lambda c: c["d"] != 0)


def keyed_changes(hours: DataFrame, tasks: int | None = None) -> DataFrame:
    """Windows added or removed at each capture of a listing, against the capture just before.

    ``hours`` holds :func:`capture_hours` rows of one or more feeds.  Columns:
    ``feed, b_name, name_key, vb_name, fetched_at, loaded_at, previous_vb_name,
    previous_fetched_at, previous_loaded_at, day, open_time, close_time,
    change, windows``.  ``change`` is ``added`` or ``removed`` and
    ``windows`` is how many copies of that window appeared or disappeared.  A
    listing's captures are ordered by fetch time, then load time, spelling and
    payload hash; a capture stored several times compares equal to its copy
    and adds nothing.  A capture with the same windows as the one before gives
    no rows, and the first capture of a listing is not compared.

    Only light rows move: the identity and the window array of each capture,
    in one range shuffle; the comparison runs inside each row.  Those rows are
    checkpointed before the shuffle, because the range split samples its
    input in a pass of its own, which would otherwise parse every payload a
    second time.
    """
    pairs = previous_rows(hours.checkpoint(), LISTING, ORDER, (*ORDER, "windows"), tasks)
    changed = pairs.where(F.col(FOUND) & ~F.col("windows").eqNullSafe(F.col("previous_windows")))
    rows = changed.select(
        "feed", "b_name", "name_key", "vb_name",
        F.timestamp_micros("fetched_us").alias("fetched_at"), F.timestamp_micros("loaded_us").alias("loaded_at"),
        "previous_vb_name",
        F.timestamp_micros("previous_fetched_us").alias("previous_fetched_at"),
        F.timestamp_micros("previous_loaded_us").alias("previous_loaded_at"),
        F.explode(_changes(F.col("windows"), F.col("previous_windows"))).alias("c"),
    )
    return rows.select(
        *rows.columns[:9],
        F.col("c.w.day").alias("day"), F.col("c.w.open_time").alias("open_time"), F.col("c.w.close_time").alias("close_time"),
        F.when(F.col("c.d") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("c.d")).cast("long").alias("windows"),
    )


def changes_between_captures(hours: DataFrame, tasks: int | None = None) -> DataFrame:
    """:func:`keyed_changes` without the listing's lower-cased name."""
    return keyed_changes(hours, tasks).drop("name_key")


def feed_hours_changes(df: DataFrame, feed: str, tasks: int | None = None) -> DataFrame:
    """Window changes between consecutive captures of every listing of one feed."""
    return changes_between_captures(capture_hours(df, feed), tasks)


def hours_changes(menu: DataFrame, rule: DataFrame, tasks: int | None = None) -> DataFrame:
    """Window changes between consecutive captures of every listing of both feeds.

    Both feeds go through one range split, with the feed as part of the
    listing, so the job runs each step once rather than once per feed.
    """
    hours = capture_hours(menu, MENU).unionByName(capture_hours(rule, RULE))
    return changes_between_captures(hours, tasks)
