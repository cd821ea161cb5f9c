"""Weekly hours against a minute-by-minute model in plain Python."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict
from datetime import timedelta

import model
import pytest
from helpers import T0, bag, block, feed, menu_payload, rule, rule_payload

from hoursync import jobs
from hoursync.operators import mismatches
from hoursync.sources import landing

DAYS = [d.lower() for d in model.WEEKDAYS]
WEEK = 7 * 1440


def counting(windows):
    """(day, open, close) of the windows with a weekday and two readable clocks."""
    out = set()
    for day, open_, close in windows:
        number = next((i for i, d in enumerate(DAYS) if day in (d, d[:3])), None)
        a, b = (model.minute(c[:-1] if c and c.endswith(":") else c) for c in (open_, close))
        b = 0 if close == "24:00" else b
        if None not in (number, a, b):
            out.add((number, a, b))
    return out


def hours(side, text):
    if side == "menu":
        return counting((model.lower(d), model.cut(s), model.cut(e)) for s, e, d in model.regular_hours(text))
    rules = model.get(model.parse(text), "availability_by_catalog", "STANDARD_DELIVERY", "schedule_rules")
    windows = []
    for r in rules if isinstance(rules, list) else []:
        days = model.get(r, "days_of_week")
        for n in range(len(days) if isinstance(days, list) else 0):
            windows.append((model.lower(model.scalar(days, n)), model.cut(model.scalar(r, "from")), model.cut(model.scalar(r, "to"))))
    return counting(windows)


def minutes(windows):
    return {(1440 * d + a + m) % WEEK for d, a, b in windows for m in range((b - a - 1) % 1440 + 1)}


def latest(rows, side):
    """Counting windows of each listing's latest capture."""
    newest = {}
    for b, vb, text, fetched, loaded in rows:
        if b is not None and vb is not None:
            key = (b, vb.lower())
            newest[key] = max(newest.get(key, (fetched, loaded, "")), (fetched, loaded, text or ""))
    return {k: hours(side, v[2]) for k, v in newest.items()}


def gaps(menu, rule_, tolerance=5):
    """(start minute, side, length) of every stretch that is open on one side only."""
    m, r = minutes(menu), minutes(rule_)
    if not m or not r:
        return []
    state = [("menu" if t in m else "rule") if (t in m) != (t in r) else "" for t in range(WEEK)]
    out = []
    for t in range(WEEK):
        if state[t] and state[t] != state[t - 1]:
            n = next(n for n in range(1, WEEK) if state[(t + n) % WEEK] != state[t])
            if n > tolerance:
                out.append((t, state[t], n))
    return out


def _rows(spark, tables, name):
    return [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select("b_name", "vb_name", "response", "fetched_at", "loaded_at").collect()]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    return tables, _rows(spark, tables, "menu_feed"), _rows(spark, tables, "rule_feed")


def test_gaps_match_the_model(spark, case):
    tables, menu, rule_ = case
    menu, rule_ = latest(menu, "menu"), latest(rule_, "rule")
    expected = {
        (*k, DAYS[t // 1440], f"{t % 1440 // 60:02d}:{t % 60:02d}", side, n) for k in menu.keys() & rule_.keys() for t, side, n in gaps(menu[k], rule_[k])
    }
    assert expected
    assert bag(jobs.open_time_gaps(spark, tables)) == dict.fromkeys(expected, 1)


def test_outliers_match_the_model(spark, case):
    tables, *feeds = case
    expected = set()
    for side, rows in zip(("menu", "rule"), feeds):
        brands = defaultdict(dict)
        for (slug, name), windows in latest(rows, side).items():
            if windows:
                brands[name][slug] = minutes(windows)
        for name, listings in brands.items():
            n = len(listings)
            usual = {t for t in range(WEEK) if 2 * sum(t in w for w in listings.values()) > n} if n >= 3 else None
            for slug, week in listings.items():
                if usual is not None and len(usual ^ week) > 2520:
                    expected.add((side, slug, name, n, len(usual - week), len(week - usual)))
    assert bag(jobs.brand_schedule_outliers(spark, tables)) == dict.fromkeys(expected, 1)


def test_durations_match_the_model(spark, case):
    tables, *feeds = case
    captures = [defaultdict(dict), defaultdict(dict)]
    for side, (found, rows) in enumerate(zip(captures, feeds)):
        for b, vb, text, fetched, loaded in rows:
            if b is not None and vb is not None and model.parse(text) is not model.MISSING:
                at = found[b, vb.lower()]
                at[fetched] = max(at.get(fetched, (loaded, text)), (loaded, text))
    expected = set()
    for key in captures[0].keys() & captures[1].keys():
        menu, rule_ = captures[0][key], captures[1][key]
        times = sorted(t for t in menu.keys() | rule_.keys() if t >= max(min(menu), min(rule_)))
        since = {}
        for t in [*times, None]:
            days = set()
            if t is not None:
                sides = [c[max(x for x in c if x <= t)][1] for c in (menu, rule_)]
                days = {DAYS[g[0] // 1440] for g in gaps(hours("menu", sides[0]), hours("rule", sides[1]))}
            for day in set(since) - days:
                start = since.pop(day)
                expected.add((*key, day, start, t, (t - start).total_seconds() / 3600 if t else None))
            for day in days:
                since.setdefault(day, t)
    found = {(*r[:5], r[5] if r[5] is None else round(r[5], 6)) for r in jobs.mismatch_durations(spark, tables).collect()}
    assert found == {(*e[:5], e[5] if e[5] is None else round(e[5], 6)) for e in expected}


def test_corrected_payloads_end_every_gap(spark, case, scratch):
    tables, menu, rule_ = case
    found = jobs.rule_hours_corrections(spark, tables, os.path.join(scratch, "out"))
    m, r = latest(menu, "menu"), latest(rule_, "rule")
    differing = {k for k in m.keys() & r.keys() if gaps(m[k], r[k])}
    expected = {(*k, DAYS[d].upper(), *(f"{t // 60:02d}:{t % 60:02d}:00.000" for t in (a, b))) for k in differing for d, a, b in m[k]}
    assert bag(found) == dict.fromkeys(expected, 1)
    lines = landing.read_landing_files(spark, os.path.join(scratch, "out", "landing"))
    result = landing.load_lines(lines.where("file_name LIKE '%part-%' AND file_name NOT LIKE '%.crc'"), "rule")
    assert result.quarantine.count() == 0
    loaded = result.loaded.selectExpr("b_name", "vb_name", "to_json(response) response").collect()
    assert {(x.b_name, x.vb_name.lower()) for x in loaded} == differing and len(loaded) == len(differing)
    newest = {}
    for b, vb, text, fetched, loaded_at in rule_:
        if b is not None and vb is not None:
            newest[b, vb.lower()] = max(newest.get((b, vb.lower()), (fetched, loaded_at, "")), (fetched, loaded_at, text or ""))
    for x in loaded:
        key = (x.b_name, x.vb_name.lower())
        assert gaps(m[key], hours("rule", x.response)) == []
        old, new = json.loads(newest[key][2]), json.loads(x.response)
        del old["availability_by_catalog"]["STANDARD_DELIVERY"]["schedule_rules"], new["availability_by_catalog"]["STANDARD_DELIVERY"]["schedule_rules"]
        assert old == new


def test_unreadable_captures_do_not_end_a_period(spark):
    menu = [("a", "b", menu_payload([block()]), T0), ("a", "b", "{", T0 + timedelta(hours=2)), ("a", "b", {}, T0 + timedelta(hours=5))]
    rules = [("a", "b", rule_payload([rule(end="20:00:00.000")]), T0 + timedelta(hours=1))]
    found = [tuple(r)[2:] for r in mismatches.mismatch_durations(feed(spark, menu), feed(spark, rules)).collect()]
    assert found == [("monday", T0 + timedelta(hours=1), T0 + timedelta(hours=5), 4.0)]
