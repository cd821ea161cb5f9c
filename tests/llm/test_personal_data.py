"""Identifiers that a word before them announces.  All numbers and keys are made up for the test."""

from __future__ import annotations

import pytest

from hoursync.llm.personal_data import find_spans


@pytest.mark.parametrize(
    ("before", "value"),
    [
        ("Social Security Number: ", "123-45-6789"),
        ("Social Security Number: ", "123 45 6789"),
        ("Account Number: ", "12345678"),
        ("my account number is ", "12345678"),
        ("Customer ID: ", "C-204817"),
        ("Tax ID ", "12-3456789"),
        ("API key: ", "ab12cd34ef"),
        ("IBAN: ", "DE89 3704 0044 0532 0130 00"),
        ("iban ", "GB29 NWBK 6016 1331 9268 19"),
        ("IBAN: ", "CH93 0076 2011 6238 5295 7"),
        # Its lower case has one letter more.
        ("İİ Account No. ", "12345678"),
    ],
)
def test_announced_identifiers_are_found(before, value):
    text = f"{before}{value} and more text"
    assert [text[a:b] for kind, a, b in find_spans(text) if kind == "account"] == [value]


@pytest.mark.parametrize("text", ["Account 1234 with us", "ACCOUNT 1234 WITH US", "Token 12 34", "Password: none of these"])
def test_other_words_are_not_identifiers(text):
    assert find_spans(text) == []


def test_long_identifiers_and_schemes_in_capitals_are_found():
    key = "a1" * 5_000
    text = f"api_key={key} and Tel:+15550100 or HTTPS://{'p' * 300}@example.org/"
    assert [(kind, text[a:b]) for kind, a, b in find_spans(text) if kind in ("account", "address")] == [
        ("address", "+15550100"), ("address", f"{'p' * 300}@example.org"), ("account", key),
    ]


def test_runs_full_of_cues_are_read_once():
    assert find_spans("secret=x" + "_token" * 200_000) == []
