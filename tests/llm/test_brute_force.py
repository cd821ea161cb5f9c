"""Operators against plain Python that shares no code with them, on random made-up texts."""

from __future__ import annotations

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from hoursync.llm import personal_data, quality_rules, url_filter
from hoursync.llm.tokens import read_definition, word_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(rng, alphabet, number, longest):
    return ["".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(number)]


def _luhn(digits):
    total = 0
    for n, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + n % 2)
        total += value if value < 10 else value - 9
    return total % 10 == 0


def _plain_spans(text):
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


@pytest.mark.parametrize("alphabet", ["a@.-1 ", "0125.", "0123456789 -", "+1 ()-.5", "a:/@.1=\u0130k tel:"])
def test_common_personal_data(alphabet):
    rng = random.Random(alphabet)
    for text in _texts(rng, alphabet, 4_000, 40):
        found = [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS]
        assert found == _plain_spans(text), text


def test_token_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    table, whole = word_tokens(read_definition(path)), Tokenizer.from_file(path)
    rng = random.Random(6)
    for text in _texts(rng, "abcTHEing 019.,;:!?*#$%&|<>'\"-_\n\t\u00e9\u0301\u00a0\u4e2d\u0130", 4_000, 30):
        ids = memoryview(table.encode(text)).cast("I").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def _plain_counts(text):
    words = WORD.findall(text or "")
    lines, seen, repeated = (text or "").split("\n"), set(), 0
    for line in lines:
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    windows = {}
    for at in range(len(words) - 7):
        windows.setdefault(tuple(words[at : at + 8]), []).append(at)
    covered = {at + k for places in windows.values() if len(places) > 1 for at in places for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered), failed


def test_quality_counts(spark):
    rng = random.Random(7)
    pieces = ["a", "b", "#x", "\u00e9\U0001f600", "\n", "\n", "\t", " ", "<c>", "\u00a0", "a b a b a b a b a\n"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(150)]
    texts += ["".join(rng.choices(pieces, k=60)) for _ in range(50)] + [None, "", "\n\n"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality_rules.judged_documents(docs, labels).collect():
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert counts == _plain_counts(texts[r.doc_id]), texts[r.doc_id]


def _plain_judgement(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url[url.index("://") + 3 :]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for _, rule in url_filter.RULES:
        domain, start = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_addresses(spark):
    rng = random.Random(8)
    parts = ["http", "://", "://", "example", ".", "net", "NET", "com", "org", "/", "/en/", "/de/", "/fr/", "?", "#", "\n", "\u0130"]
    urls = [None, *("".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(700))]
    urls += [f"http://{rng.choice(['a.', ''])}{h}{p}" for h in ("example.net", "example.com", "x.org", "net") for p in ("", "/", "/en/1", "/de/", "/fr/?q")]
    pages = spark.createDataFrame([(n, url, None) for n, url in enumerate(urls)], "page_id long, url string, html string")
    verdicts = {rule: verdict for verdict, rule in url_filter.RULES}
    for r in url_filter.judged_pages(pages).collect():
        assert (r.host, r.path, r.rule) == _plain_judgement(urls[r.page_id]), urls[r.page_id]
        assert r.rule is None or r.verdict == verdicts[r.rule]
