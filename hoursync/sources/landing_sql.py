"""Reference SQL for DuckDB: the landed lines of the menu platform that cannot be loaded.

It restates the loader's rules over a view ``landing_lines``: one leading
byte-order mark and surrounding white space are dropped, blank lines are
ignored, and a line loads when it is one JSON object without repeated member
names whose ``b_name`` and ``vb_name`` are strings, null or absent, and whose
``response``, when a string, itself holds such valid JSON.
"""

from __future__ import annotations


def _no_repeats(rows: str, text: str) -> str:
    """Row ids of ``rows`` whose JSON ``text`` repeats a member name in some object."""
    return f"""
  SELECT DISTINCT rid FROM (
    SELECT r.rid, t.parent, t.key
    FROM {rows} r, json_tree(CASE WHEN {text} IS NOT NULL AND json_valid({text}) THEN {text} ELSE '{{}}' END) t
    WHERE t.parent IS NOT NULL
    GROUP BY r.rid, t.parent, t.key HAVING count(*) > 1
  )"""


def _quarantine(feed: str) -> str:
    return f"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, line FROM landing_lines WHERE split_part(file_name, '/', 1) = '{feed}'
),
trimmed AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS text
  FROM lines
),
cleaned AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, *, CASE WHEN json_valid(text) THEN text END AS doc FROM trimmed
),
inner_text AS MATERIALIZED (
  SELECT rid, CASE WHEN json_type(doc, '$.response') = 'VARCHAR' THEN json_extract_string(doc, '$.response') END AS inner_json
  FROM cleaned
),
inner_docs AS (
  SELECT rid, inner_json, CASE WHEN json_valid(inner_json) THEN inner_json END AS inner_doc FROM inner_text
),
outer_repeats AS ({_no_repeats('cleaned', 'r.doc')}),
inner_repeats AS ({_no_repeats('inner_docs', 'r.inner_doc')}),
judged AS (
  SELECT c.*, (
    left(c.text, 1) = '{{' AND c.doc IS NOT NULL AND json_type(c.doc) = 'OBJECT'
    AND c.rid NOT IN (SELECT rid FROM outer_repeats)
    AND coalesce(json_type(c.doc, '$.b_name'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(c.doc, '$.vb_name'), 'NULL') IN ('NULL', 'VARCHAR')
    AND (i.inner_json IS NULL OR (i.inner_doc IS NOT NULL AND c.rid NOT IN (SELECT rid FROM inner_repeats)))
  ) AS valid
  FROM cleaned c JOIN inner_docs i ON c.rid = i.rid
  WHERE c.text <> ''
)
SELECT file_name, line_no, line FROM judged WHERE NOT coalesce(valid, false)
"""


# Landed menu-platform lines that go to the quarantine.
LANDING_QUARANTINE_SQL = _quarantine("menu")
