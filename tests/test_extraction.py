"""Window extraction from hand-written payloads, case by case."""

from __future__ import annotations

import pytest
from helpers import block, feed, menu_payload, rule, rule_payload

from hoursync.operators import menus, rules


def menu_rows(spark, payload):
    df = feed(spark, [("k", "Brand", payload)])
    return sorted((r.day, r.menu_open_time, r.menu_close_time) for r in menus.menu_windows(df).collect())


def rule_rows(spark, payload):
    df = feed(spark, [("k", "Brand", payload)])
    return sorted(((r.day, r.rule_open_time, r.rule_close_time) for r in rules.rule_windows(df).collect()), key=repr)


MON = ("monday", "09:00", "21:00")


@pytest.mark.parametrize(
    "payload, expected",
    [
        (menu_payload([block()]), [MON]),
        (menu_payload([block(flags=[1, 0, 0, 0, 0, 0, 1])]), [MON, ("sunday", "09:00", "21:00")]),
        (menu_payload([block(flags=["false", "", None, 0, "0"])]), [("friday", "09:00", "21:00"), MON]),
        (menu_payload([block(flags=[False] * 7 + [True])]), [(None, "09:00", "21:00")]),
        (menu_payload([block(flags=[])]), []),
        (menu_payload([block(flags=[False] * 7)]), []),
        (menu_payload([block(flags=...)]), []),
        (menu_payload([block(start="")]), []),
        (menu_payload([block(end=...)]), []),
        (menu_payload([block()], extra_menus=[{"sections": [{"regularHours": [block()]}]}]), [MON, MON]),
        ({"data": {"menus": [{"sections": [{"regularHours": [block()]}]}]}}, [MON]),
        (menu_payload([block()], extra_menus=[{"sections": []}]), [MON]),
        ({"data": {"menus": {"m1": {"sections": [{}, {"regularHours": [block()]}]}}}}, [MON]),
        ({}, []),
        ({"data": {}}, []),
        (menu_payload([block(start="09:00:59")]), [MON]),
        (None, []),
        ('{"data": {"menus": {"m1": ', []),
        ({"data": {"menus": {"m1": None}}}, []),
        ({"data": {"menus": None}}, []),
        (menu_payload([None, 7, [1], block()]), [MON]),
        (menu_payload([block(start="9:00")]), [("monday", "9:00", "21:00")]),
        (menu_payload([block(start=0)]), []),
        (menu_payload([block(start="0")]), [("monday", "0", "21:00")]),
        (menu_payload([block(start={"h": 9})]), [("monday", None, "21:00")]),
    ],
)
def test_menu_windows(spark, payload, expected):
    assert menu_rows(spark, payload) == sorted(expected)


def test_menu_repeated_member_is_unreadable(spark):
    # A made-up payload whose top level repeats a member name.
    text = '{"data":{"menus":{"m1":{"sections":[{"regularHours":[{"startTime":"09:00","endTime":"21:00","daysBitArray":[true]}]}]}}},"status":"a","status":"b"}'
    assert menu_rows(spark, text) == []


def test_menu_trailing_content_is_unreadable(spark):
    text = '{"data":{"menus":{"m1":{"sections":[{"regularHours":[{"startTime":"09:00","endTime":"21:00","daysBitArray":[true]}]}]}}}} {"x":1}'
    assert menu_rows(spark, text) == []


@pytest.mark.parametrize(
    "payload, expected",
    [
        (rule_payload([rule()]), [MON]),
        (rule_payload([rule(days=("MONDAY", "TUESDAY"))]), [MON]),
        (rule_payload([rule(days=())]), [(None, "09:00", "21:00")]),
        (rule_payload([rule(end=...)]), [("monday", "09:00", None)]),
        (rule_payload([rule(start={"h": 9})]), [("monday", None, "21:00")]),
        (rule_payload([rule()], catalog="STANDARD_PICKUP"), []),
        (rule_payload([]), []),
        ({"availability_by_catalog": {"STANDARD_DELIVERY": {}}}, []),
        (rule_payload([rule(), 7]), [MON, (None, None, None)]),
        (rule_payload([rule(), "closed", None]), [MON, (None, None, None), (None, None, None)]),
        (rule_payload([rule(days=("Mon",), start="9:00:00.000")]), [("mon", "9:00:", "21:00")]),
        (rule_payload({"not": "a list"}), []),
    ],
)
def test_rule_windows(spark, payload, expected):
    assert rule_rows(spark, payload) == sorted(expected, key=repr)


def test_rule_windows_all_days(spark):
    df = feed(spark, [("k", "Brand", rule_payload([rule(days=("MONDAY", "TUESDAY", "MONDAY")), rule(days=()), 7]))])
    got = sorted((r.day or "", r.rule_open_time or "") for r in rules.rule_windows_all_days(df).collect())
    assert got == sorted([("monday", "09:00"), ("tuesday", "09:00"), ("monday", "09:00"), ("", "09:00"), ("", "")])


def test_regular_hours_keeps_every_capture(spark):
    df = feed(spark, [
        ("a", "A", menu_payload([block(start="09:00:30", flags=[1, 0, 0, 0, 0, 0, 0, 1])])),
        ("b", "B", None),
        ("c", "C", {"data": {}}),
    ])
    got = {r.b_name: sorted(((w.start_time, w.end_time, w.day) for w in r.windows), key=repr) for r in menus.regular_hours(df).collect()}
    assert got == {"a": sorted([("09:00:30", "21:00", "Monday"), ("09:00:30", "21:00", None)], key=repr), "b": [], "c": []}
    counts = {r.b_name: r.n_windows for r in menus.window_counts(df).collect()}
    assert counts == {"a": 2, "b": 0, "c": 0}


def test_day_flag_stages(spark):
    df = feed(spark, [("a", "A", menu_payload([block(flags=[True, 0, "0", {}, None, "", [], 1, False])]))])
    flags = sorted((r.position, r.active) for r in menus.day_flags(df).collect())
    assert flags == [(0, True), (1, False), (2, True), (3, True), (4, False), (5, False), (6, True), (7, True), (8, False)]
    days = sorted((r.position, r.day) for r in menus.weekday_positions(df).collect())
    assert days == [(0, "Monday"), (2, "Wednesday"), (3, "Thursday"), (6, "Sunday"), (7, None)]


def test_block_and_menu_counts(spark):
    payload = {"data": {"menus": {"m1": {"sections": [{"regularHours": [block(), 5, block(start="")]}]}, "m2": {"sections": "x"}, "m3": None}}}
    df = feed(spark, [("a", "A", payload)])
    assert sorted((r.n_sections if r.n_sections is not None else -1) for r in menus.menu_section_counts(df).collect()) == [-1, -1, 1]
    blocks = sorted(((r.start_time or ""), (r.n_flags if r.n_flags is not None else -1)) for r in menus.block_summary(df).collect())
    assert blocks == [("", -1), ("", 7), ("09:00", 7)]
    assert [r.n_flags for r in menus.complete_block_summary(df).collect()] == [7]


def test_skip_missing_branches(spark):
    df = feed(spark, [
        ("a", "A", menu_payload([5])),
        ("b", "B", menu_payload([])),
        ("c", "C", {"data": {"menus": {"m": {"sections": []}}}}),
        ("d", "D", "not json"),
    ])
    assert [r.b_name for r in menus.skip_missing_branches(df).collect()] == ["a"]


def test_rule_json_stages(spark):
    payload = rule_payload([rule(days=("MONDAY", "FRIDAY"), start=9), {"days_of_week": [None]}, 7, None])
    df = feed(spark, [("a", "A", payload), ("b", "B", "[]"), ("c", "C", None)])
    counts = {r.b_name: r.n_rules for r in rules.rule_counts(df).collect()}
    assert counts == {"a": 4, "b": None, "c": None}
    firsts = sorted(((r.first_day or ""), (r.n_days if r.n_days is not None else -1)) for r in rules.rule_first_days(df).collect())
    assert firsts == [("", -1), ("", -1), ("", 1), ("MONDAY", 2)]
    scalars = sorted(((r.from_text or ""), (r.to_text or "")) for r in rules.rule_clock_scalars(df).collect())
    assert scalars == [("", ""), ("", ""), ("", ""), ("9", "21:00:00.000")]
    unnested = rules.unnest_rules(df).collect()
    assert len(unnested) == 4 and all(r.rule is not None for r in unnested)
