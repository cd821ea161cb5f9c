"""Opt-in report variants."""

from __future__ import annotations

from collections import Counter

from helpers import block, feed, menu_payload, rule, rule_payload

from hoursync.plans import report, variants

NEAR = "Out of Range with 5 mins difference"


def test_overnight_report_reads_clocks_on_a_dial(spark):
    menu = feed(spark, [("k", "B", menu_payload([block("18:00", "23:59"), block("09:00", "24:00", [False, True] + [False] * 5)]))])
    rule_feed = feed(spark, [("k", "B", rule_payload([
        rule(("MONDAY",), "18:00:00.000", "00:00:00.000"),
        rule(("TUESDAY",), "09:00:00.000", "00:02:00.000"),
    ]))])
    plain = {r.day: r.is_out_of_range for r in report.hours_report(menu, rule_feed).collect()}
    dial = {r.day: r.is_out_of_range for r in variants.overnight_hours_report(menu, rule_feed).collect()}
    assert plain == {"monday": "Out of Range", "tuesday": "Out of Range"}
    assert dial == {"monday": NEAR, "tuesday": NEAR}


def test_shift_paired_report_pairs_by_rank(spark):
    menu = feed(spark, [("k", "B", menu_payload([block("09:00", "14:00"), block("17:00", "22:00")]))] * 2)
    rule_feed = feed(spark, [("k", "B", rule_payload([
        rule(("MONDAY",), "17:03:00.000", "22:00:00.000"),
        rule(("MONDAY",), "09:00:00.000", "14:00:00.000"),
        rule(("MONDAY",), "23:00:00.000", "23:30:00.000"),
    ]))])
    rows = variants.shift_paired_report(menu, rule_feed).collect()
    got = Counter((r.rule_open_time, r.menu_open_time, r.is_out_of_range) for r in rows)
    assert got == Counter({("09:00", "09:00", "In Range"): 1, ("17:03", "17:00", NEAR): 1, ("23:00", None, "Unknown"): 1})
    assert len(report.hours_report(menu, rule_feed).collect()) == 4 * 3


def test_pickup_report_reads_the_pickup_catalog(spark):
    menu = feed(spark, [("k", "B", menu_payload([block("10:00", "22:00")]))])
    both = {"availability_by_catalog": {
        "STANDARD_DELIVERY": {"schedule_rules": [rule(("MONDAY",), "10:00:00.000", "22:00:00.000")]},
        "STANDARD_PICKUP": {"schedule_rules": [rule(("MONDAY",), "11:00:00.000", "21:00:00.000")]},
    }}
    only_delivery = rule_payload([rule(("MONDAY",), "10:00:00.000", "22:00:00.000")])
    rule_feed = feed(spark, [("k", "B", both), ("j", "C", only_delivery)])
    delivery = {(r.rule_slug, r.rule_open_time, r.is_out_of_range) for r in report.hours_report(menu, rule_feed).collect()}
    pickup = {(r.rule_slug, r.rule_open_time, r.is_out_of_range) for r in report.hours_report(menu, rule_feed, catalog="STANDARD_PICKUP").collect()}
    assert delivery == {("k", "10:00", "In Range"), ("j", "10:00", "Unknown")}
    assert pickup == {("k", "11:00", "Out of Range")}


def test_shifts_pair_by_time_of_day_whatever_the_spelling(spark):
    menu = feed(spark, [
        ("k", "Taco", menu_payload([block("9:00", "14:00"), block("17:00", "22:00")])),
        ("k", "TACO", menu_payload([block("09:00", "14:00"), block("17:00", "22:00")])),
    ])
    rule_feed = feed(spark, [("k", "taco", rule_payload([
        rule(("MONDAY",), "09:01:00.000", "14:00:00.000"),
        rule(("MONDAY",), "17:00:00.000", "22:00:00.000"),
    ]))])
    rows = variants.shift_paired_report(menu, rule_feed).collect()
    assert Counter((r.rule_open_time, r.menu_close_time) for r in rows) == Counter({("09:01", "14:00"): 1, ("17:00", "22:00"): 1})
