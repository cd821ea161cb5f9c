"""Landed listings for SQL users: stored tables that SQL can name, and a function that reads a payload's hours.

``regular_hours(payload)`` is a SQL function over VARIANT.  It returns the same
windows as :func:`hoursync.operators.menus.windows_array`, whatever table holds
the payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoursync.functions.json import FALSY_JSON
from hoursync.operators.menus import WEEKDAYS, WINDOW_STRUCT

LANDED_SCHEMA = "file_name STRING, line_no BIGINT, b_name STRING, vb_name STRING, response VARIANT"
FUNCTION = "regular_hours"


def _list(value: str, path: str) -> str:
    return f"coalesce(try_variant_get({value}, '{path}', 'array<variant>'), CAST(array() AS ARRAY<VARIANT>))"


def _truthy(value: str) -> str:
    """Whether JavaScript takes a value as true; a missing one is false."""
    return f"coalesce(NOT to_json({value}) RLIKE r'{FALSY_JSON}', false)"


def _scalar(value: str, member: str) -> str:
    """The text of a member unless it is an object or an array."""
    found = f"try_variant_get({value}, '$.{member}', 'variant')"
    return f"CASE WHEN substring(to_json({found}), 1, 1) NOT IN ('{{', '[') THEN try_variant_get({found}, '$', 'string') END"


def regular_hours_sql(name: str = FUNCTION) -> str:
    """The statement that creates the function under ``name``."""
    menus = (
        "coalesce(map_values(try_variant_get(payload, '$.data.menus', 'map<string,variant>')), "
        + _list("payload", "$.data.menus") + ")"
    )
    blocks = f"flatten(flatten(transform({menus}, m -> transform({_list('m', '$.sections')}, s -> {_list('s', '$.regularHours')}))))"
    members = [f"try_variant_get(b, '$.{m}', 'variant')" for m in ("startTime", "endTime", "daysBitArray")]
    complete = f"filter({blocks}, b -> {' AND '.join(map(_truthy, members))})"
    days = ", ".join(f"'{d}'" for d in WEEKDAYS)
    flags = f"transform({_list('b', '$.daysBitArray')}, (f, i) -> named_struct('active', {_truthy('f')}, 'day', get(array({days}), i)))"
    window = f"named_struct('start_time', {_scalar('b', 'startTime')}, 'end_time', {_scalar('b', 'endTime')}, 'day', w.day)"
    return (
        f"CREATE OR REPLACE FUNCTION {name}(payload VARIANT) RETURNS ARRAY<{WINDOW_STRUCT}> "
        "COMMENT 'The opening windows of a menu payload; none gives an empty array' "
        f"RETURN flatten(transform({complete}, b -> transform(filter({flags}, w -> w.active), w -> {window})))"
    )


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Let the table ``name`` hold the landed listings stored at ``path``.

    An existing table is pointed there in one step; files are never removed.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({LANDED_SCHEMA}) USING parquet LOCATION '{path}'")


def landed_hours(spark: SparkSession, table: str) -> DataFrame:
    """Every opening window of a table of landed menu listings, by a SQL statement."""
    return spark.sql(
        f"""
        SELECT file_name, line_no, b_name, vb_name, inline(windows)
        FROM (SELECT *, {FUNCTION}(response) AS windows FROM {table})
        """
    )
