"""Finds personal data in texts and masks it.

One Aho-Corasick pass over a text finds every anchor: at-signs, address
schemes and words that announce an identifier.  From each anchor a small
parser grows the span to the left or right as far as its kind allows and then
validates it, so the work is in proportion to the text, however long its runs
of letters are.  Numbers without an anchor (network addresses, cards,
telephones) are matched by patterns that never go back over a run of digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

#: Kinds in the order in which spans are listed; the last two need an anchor that names them.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")
SPANS = "array<struct<kind: string, start: int, end: int>>"

SCHEMES = ("://", "mailto:", "tel:", "sip:", "skype:")
CUES = (
    "account", "acct", "iban", "passport", "ssn", "social security", "tax id", "customer id", "user id",
    "username", "login", "password", "passwd", "token", "api key", "api_key", "apikey", "secret",
)
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NETWORK = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_AND_HOST = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=:-]++@[A-Za-z0-9.-]{1,253}")
CONTACT = re.compile(r"\+?[A-Za-z0-9][A-Za-z0-9._%+@-]{2,}[A-Za-z0-9]")
#: Two to four letters and digits, one digit at least; between such groups, four capitals may stand.
GROUP = r"(?=[A-Za-z]*[0-9])[A-Za-z0-9]{2,4}(?![A-Za-z0-9_-])"
GROUPS = rf"{GROUP}(?: (?:[A-Z]{{4}} )?{GROUP}){{1,15}}(?: [0-9](?![A-Za-z0-9_-]))?"
IDENTIFIER = re.compile(
    r"(?: ?(?i:no|number|id|is)\b\.?){0,2} ?[:=#]? ?[\"']?"
    rf"({GROUPS}|[A-Za-z0-9][A-Za-z0-9_-]{{5,}}+)"
)


@cache
def _anchors() -> ahocorasick.Automaton:
    """Every anchor in lower case, its kind and length as the value."""
    found = ahocorasick.Automaton()
    found.add_word("@", ("@", 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _email(text: str, at: int, after: int) -> tuple[int, int] | None:
    """The address around the at-sign, not reaching back before ``after``."""
    start = at
    while start > after and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, in code points, by kind and then start.

    Spans of one kind never overlap; spans of different kinds may.
    """
    if not text:
        return []
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}

    def add(kind: str, found: tuple[int, int] | None) -> None:
        if found and (not spans[kind] or spans[kind][-1][1] <= found[0]):
            spans[kind].append(found)

    read = 0
    # The dotted capital I is the only letter whose lower case is longer, which would move what follows.
    for last, (anchor, size) in _anchors().iter(text.replace("\u0130", "I").lower()):
        after = last + 1
        if anchor == "@":
            add("email", _email(text, last, spans["email"][-1][1] if spans["email"] else 0))
        elif anchor == "scheme":
            rest = (USER_AND_HOST if text[last] == "/" else CONTACT).match(text, after)
            add("address", rest and (after, rest.end()))
        elif after >= read and (after == size or not text[after - size - 1].isalnum()):
            value = IDENTIFIER.match(text, after)
            # Words inside what was just read announce nothing new, and a long run is read only once.
            read = value.end() if value else read
            if value and len(value[1].replace(" ", "")) >= 6 and any(c in "0123456789" for c in value[1]):
                add("account", value.span(1))
    for m in NETWORK.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            add("ip", m.span())
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            add("card", m.span())
    for m in PHONE.finditer(text):
        if 8 <= sum(c in "0123456789" for c in m[0]) <= 15:
            add("phone", m.span())
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def personal_data(docs: DataFrame, masked: bool = False) -> DataFrame:
    """The spans of personal data in every text, and with ``masked`` the text without them.

    One row for each row of ``docs``: doc_id, spans (an empty array for NULL
    or clean texts) and masked_text.  Other columns are not read.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(text) for text in batch["text"]]
            out = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64")})
            out["spans"] = [[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in found]
            if masked:
                out["masked_text"] = [mask(t, x) for t, x in zip(batch["text"], found, strict=True)]
            yield out

    schema = f"doc_id long, spans {SPANS}" + ", masked_text string" * masked
    return docs.select("doc_id", "text").mapInPandas(search, schema)
