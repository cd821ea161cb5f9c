"""A plain-Python model of the reconciliation, used as the tests' oracle.

It follows the stated rules one row at a time with the standard ``json``
module, so the Spark plans can be checked against an independent, obviously
correct implementation on small inputs.
"""

from __future__ import annotations

import json
import re
from collections import Counter

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MISSING = object()


class _Dup(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("repeated member")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def parse(text):
    """The JSON value of a text, or MISSING when unreadable (invalid or repeated members)."""
    if text is None:
        return MISSING
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return MISSING


def get(v, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(v, list) or p >= len(v):
                return MISSING
            v = v[p]
        else:
            if not isinstance(v, dict) or p not in v:
                return MISSING
            v = v[p]
    return v


def _number_text(x):
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, int):
        return str(x)
    if isinstance(x, float):
        return repr(x) if x != int(x) or abs(x) >= 1e16 else f"{x:.1f}"
    return str(x)


def scalar(v, *path):
    x = get(v, *path)
    if x is MISSING or x is None or isinstance(x, (dict, list)):
        return None
    if isinstance(x, str):
        return x
    return _number_text(x)


def truthy(x):
    if x is MISSING or x is None or x is False:
        return False
    if isinstance(x, (int, float)) and not isinstance(x, bool) and x == 0:
        return False
    if x == "":
        return False
    return True


def cut(s):
    return None if s is None else s[:5]


def lower(s):
    return None if s is None else s.lower()


def rule_windows(rows, catalog="STANDARD_DELIVERY"):
    """rows: (b_name, vb_name, response text) -> (slug, name, day, open, close)."""
    out = []
    for b, vb, resp in rows:
        v = parse(resp)
        rules = get(v, "availability_by_catalog", catalog, "schedule_rules")
        if not isinstance(rules, list):
            continue
        for r in rules:
            out.append((b, vb, lower(scalar(r, "days_of_week", 0)), cut(scalar(r, "from")), cut(scalar(r, "to"))))
    return out


def menu_blocks(v):
    menus = get(v, "data", "menus")
    if isinstance(menus, dict):
        menus = list(menus.values())
    elif not isinstance(menus, list):
        return []
    blocks = []
    for m in menus:
        sections = get(m, "sections")
        if not isinstance(sections, list) or not sections:
            continue
        for s in sections:
            hours = get(s, "regularHours")
            if isinstance(hours, list):
                blocks.extend(hours)
    return blocks


def complete(b):
    return (
        truthy(get(b, "startTime")) and truthy(get(b, "endTime"))
        and truthy(get(b, "daysBitArray")) and isinstance(get(b, "daysBitArray"), list)
    )


def regular_hours(resp):
    """Windows of one menu payload: (start, end, Day or None), uncut."""
    v = parse(resp)
    out = []
    for b in menu_blocks(v):
        if not complete(b):
            continue
        for i, f in enumerate(get(b, "daysBitArray")):
            if truthy(f):
                out.append((scalar(b, "startTime"), scalar(b, "endTime"), WEEKDAYS[i] if i < 7 else None))
    return out


def menu_windows(rows):
    out = []
    for b, vb, resp in rows:
        for s, e, d in regular_hours(resp):
            out.append((b, vb, lower(d), cut(s), cut(e)))
    return out


CLOCK = re.compile(r"[0-9]{1,2}:[0-9]{1,2}")


def minute(c):
    if c is None or not CLOCK.fullmatch(c):
        return None
    h, m = c.split(":")
    h, m = int(h), int(m)
    if h > 23 or m > 59:
        return None
    return 60 * h + m


def label(ro, rc, mo, mc, tol=5):
    def eq(a, b):
        return None if a is None or b is None else a == b

    def and3(a, b):
        if a is False or b is False:
            return False
        if a is None or b is None:
            return None
        return True

    def or3(a, b):
        if a is True or b is True:
            return True
        if a is None or b is None:
            return None
        return False

    both = and3(eq(ro, mo), eq(rc, mc))
    if both is True:
        return "In Range"
    def ne(a, b):
        return None if a is None or b is None else a != b

    if or3(ne(ro, mo), ne(rc, mc)) is True:
        ms = [minute(x) for x in (ro, rc, mo, mc)]
        if None not in ms and abs(ms[0] - ms[2]) <= tol and abs(ms[1] - ms[3]) <= tol:
            return f"Out of Range with {tol} mins difference"
        return "Out of Range"
    return "Unknown"


def reconcile(menu_rows, rule_rows):
    """The report rows as a Counter of nine-tuples."""
    mw = menu_windows(menu_rows)
    rw = rule_windows(rule_rows)

    def key(slug, name, day):
        if slug is None or name is None or day is None:
            return None
        return (name.lower(), slug, day)

    by_key = {}
    for w in rw:
        k = key(w[0], w[1], w[2])
        if k is not None:
            by_key.setdefault(k, []).append(w)
    menu_keys = set()
    out = Counter()
    for m in mw:
        k = key(m[0], m[1], m[2])
        partners = by_key.get(k, []) if k is not None else []
        if k is not None:
            menu_keys.add(k)
        if not partners:
            out[(m[0], m[1], m[0], m[2], None, None, m[3], m[4], label(None, None, m[3], m[4]))] += 1
        for r in partners:
            out[(r[0], r[1], m[0], r[2], r[3], r[4], m[3], m[4], label(r[3], r[4], m[3], m[4]))] += 1
    for r in rw:
        k = key(r[0], r[1], r[2])
        if k is None or k not in menu_keys:
            out[(r[0], r[1], r[0], r[2], r[3], r[4], None, None, label(r[3], r[4], None, None))] += 1
    return out
