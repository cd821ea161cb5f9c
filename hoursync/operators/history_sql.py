"""Reference SQL for DuckDB: window changes between consecutive captures of each listing.

Restates :func:`hoursync.operators.history.hours_changes` over the views
``menu_feed`` and ``rule_feed``, on the same readable-payload and window
rules as the report's reference SQL.  Captures stored several times count
once.  The last tie-break of a listing's order is the payload text here and a
hash of it in the library, so the two agree whenever no two captures of a
listing share fetch time, load time and spelling with different payloads.
"""

from __future__ import annotations

from hoursync.plans.report_sql import WINDOW_CTES, _DAYS_LOWER, scalar, spark_lower


def _feed_steps(feed: str, counts: str) -> str:
    return f""",
{feed}_ids AS (
  SELECT min(rid) AS rid, b_name, {spark_lower('vb_name')} AS name_key, vb_name, fetched_at, loaded_at, response
  FROM {feed}_src
  WHERE b_name IS NOT NULL AND vb_name IS NOT NULL AND rid IN (SELECT rid FROM {feed}_ok)
  GROUP BY ALL
),
{feed}_seq AS (
  SELECT rid, lag(rid) OVER (
    PARTITION BY b_name, name_key
    ORDER BY fetched_at ASC NULLS FIRST, loaded_at ASC NULLS FIRST, vb_name, response
  ) AS prev_rid
  FROM {feed}_ids
),
{feed}_counts AS ({counts}),
{feed}_delta AS (
  SELECT q.rid AS cur, q.prev_rid, c.day, c.open_time, c.close_time, c.n AS d
  FROM {feed}_seq q JOIN {feed}_counts c ON c.rid = q.rid WHERE q.prev_rid IS NOT NULL
  UNION ALL
  SELECT q.rid, q.prev_rid, c.day, c.open_time, c.close_time, -c.n
  FROM {feed}_seq q JOIN {feed}_counts c ON c.rid = q.prev_rid
),
{feed}_changes AS (
  SELECT cur, prev_rid, day, open_time, close_time, sum(d) AS d
  FROM {feed}_delta GROUP BY ALL HAVING sum(d) <> 0
),
{feed}_out AS (
  SELECT '{feed}' AS feed, c.b_name, c.vb_name, c.fetched_at, c.loaded_at,
         p.vb_name AS previous_vb_name, p.fetched_at AS previous_fetched_at, p.loaded_at AS previous_loaded_at,
         x.day, x.open_time, x.close_time,
         CASE WHEN x.d > 0 THEN 'added' ELSE 'removed' END AS change, abs(x.d)::BIGINT AS windows
  FROM {feed}_changes x JOIN {feed}_ids c ON c.rid = x.cur JOIN {feed}_ids p ON p.rid = x.prev_rid
)"""


_MENU_COUNTS = f"""
  SELECT rid, {_DAYS_LOWER} AS day, substr(start_time, 1, 5) AS open_time, substr(end_time, 1, 5) AS close_time,
         count(*) AS n
  FROM menu_active GROUP BY ALL
"""

_RULE_COUNTS = f"""
  SELECT rid, {spark_lower(scalar('rule', '$.days_of_week[0]'))} AS day,
         substr({scalar('rule', '$.from')}, 1, 5) AS open_time, substr({scalar('rule', '$.to')}, 1, 5) AS close_time,
         count(*) AS n
  FROM rule_rules GROUP BY ALL
"""

HOURS_CHANGES_SQL = (
    WINDOW_CTES + _feed_steps("menu", _MENU_COUNTS) + _feed_steps("rule", _RULE_COUNTS)
    + "\nSELECT * FROM menu_out UNION ALL SELECT * FROM rule_out"
)
