"""Reports with dated exceptions, time zones and spelling differences against plain-Python models."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import model
import pytest
from helpers import bag, block, feed, menu_payload, rule, rule_payload

from hoursync import jobs

DAYS = [d.lower() for d in model.WEEKDAYS]
WEEK = date(2026, 11, 23)


def latest(rows):
    newest = {}
    for b, vb, text, fetched, loaded in rows:
        if b is not None and vb is not None:
            key = (b, model.lower(vb))
            newest[key] = max(newest.get(key, (fetched, loaded, "", "")), (fetched, loaded, vb, text or ""))
    return [(k[0], v[2], v[3]) for k, v in newest.items()]


def pair(menu_windows, rule_windows):
    """Report rows from windows, by a model that takes captures: each window becomes one."""
    menu = [(s, n, json.dumps(menu_payload([{"startTime": o, "endTime": c, "daysBitArray": [d == x for x in DAYS] + [d is None]}]))) for s, n, d, o, c in menu_windows]
    rules = [(s, n, json.dumps(rule_payload([{"days_of_week": [d], "from": o, "to": c}]))) for s, n, d, o, c in rule_windows]
    return model.reconcile(menu, rules)


def overrides(rows):
    """{(slug, name key, day): set of windows} of the week; an empty set is a closed day."""
    out = defaultdict(set)
    for b, vb, text in rows:
        listed = model.get(model.parse(text), "availability_by_catalog", "STANDARD_DELIVERY", "schedule_overrides")
        for o in listed if isinstance(listed, list) else []:
            day, hours = model.get(o, "date"), model.get(o, "hours")
            if isinstance(day, str) and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", day) and isinstance(hours, list):
                n = (date.fromisoformat(day) - WEEK).days
                if 0 <= n < 7:
                    out[b, model.lower(vb), DAYS[n]] |= {(vb, model.cut(model.scalar(h, "from")), model.cut(model.scalar(h, "to"))) for h in hours}
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def sweeps(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    columns = ("b_name", "vb_name", "response", "fetched_at", "loaded_at")
    return tables, *(latest([tuple(r) for r in spark.read.parquet(f"{tables}/{n}_sweep.parquet").select(*columns).collect()]) for n in ("menu", "rule"))


def test_overrides_match_the_model(spark, sweeps):
    tables, menu, rules = sweeps
    planned = overrides(rules)
    assert any(planned.values()) and not all(planned.values())

    def key(w):
        return (w[0], model.lower(w[1]), w[2])

    menu_windows = [w for w in model.menu_windows(menu) if planned.get(key(w)) != set()]
    rule_windows = [w for w in model.rule_windows(rules) if key(w) not in planned]
    rule_windows += [(k[0], vb, k[2], o, c) for k, windows in planned.items() for vb, o, c in windows]
    found = jobs.schedule_overrides_report(spark, tables)
    assert bag(found) == pair(menu_windows, rule_windows)


def test_time_zones_match_the_model(spark, sweeps):
    tables, menu, rules = sweeps

    def zones(rows, *path):
        found = {(b, model.lower(vb)): model.get(model.parse(text), *path) for b, vb, text in rows}
        return {k: z if isinstance(z, str) else None for k, z in found.items()}

    def offset(zone):
        try:
            return datetime(2026, 11, 23, 12, tzinfo=timezone.utc).astimezone(ZoneInfo(zone)).utcoffset() // timedelta(minutes=1) if zone else None
        except (KeyError, ValueError):
            return None

    menu_zones, rule_zones = zones(menu, "data", "timezone"), zones(rules, "time_zone")
    moved, n_moved = [], 0
    for s, n, d, *clocks in model.menu_windows(menu):
        a, b = offset(menu_zones[s, model.lower(n)]), offset(rule_zones.get((s, model.lower(n))))
        if None not in (a, b) and a != b:
            n_moved += 1
            times = [None if model.minute(c) is None else model.minute(c) + b - a for c in clocks]
            if d is not None and times[0] is not None:
                d = DAYS[(DAYS.index(d) + times[0] // 1440) % 7]
            clocks = [c if t is None else f"{t % 1440 // 60:02d}:{t % 60:02d}" for c, t in zip(clocks, times)]
        moved.append((s, n, d, *clocks))
    expected = Counter()
    for row, n in pair(moved, model.rule_windows(rules)).items():
        key = (row[0], model.lower(row[1]))
        expected[(*row, menu_zones.get(key), rule_zones.get(key))] = n
    assert n_moved
    assert bag(jobs.timezone_normalised_report(spark, tables)) == expected


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_links_match_a_comparison_of_all_listings(spark, data_root, sf):
    tables = os.path.join(data_root, sf)

    def listings_of(name):
        rows = spark.read.parquet(f"{tables}/{name}_feed.parquet").selectExpr("b_name", "lower(vb_name) name_key").distinct().collect()
        return [tuple(r) for r in rows if None not in tuple(r)]

    def plain(listing):
        slug, name = (re.sub(r"\s+", " ", unicodedata.normalize("NFD", unicodedata.normalize("NFD", x).casefold())).strip() for x in listing)
        return slug.replace("_", "-"), name

    by_key = defaultdict(list)
    for listing in listings_of("rule"):
        by_key[plain(listing)].append(listing)
    expected = {(*m, *r) for m in listings_of("menu") for r in by_key[plain(m)] if m != r}
    assert expected and bag(jobs.listing_link_candidates(spark, tables)) == dict.fromkeys(expected, 1)


def test_links_ignore_spelling_only(spark):
    menu = feed(spark, [("a_b", "Straße  Café ", None), ("a-b", "x.y", None), (None, "x", None)])
    rules = feed(spark, [("A-B", "STRASSE Café", None), ("a-b", "xy", None), ("a-b", "strasse cafe", None), ("a-b", "X.Y", None)])
    assert bag(jobs.links.listing_link_candidates(menu, rules)) == {("a_b", "straße  café ", "A-B", "strasse café"): 1}
