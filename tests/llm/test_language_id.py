"""Languages of pages, learned from made-up texts in two invented languages."""

from __future__ import annotations

import random
import time

import pytest

from hoursync.llm import language_id

SOUNDS = {"aa": ["ba", "do", "ki", "lu", "me"], "bb": ["str", "och", "ung", "pfe", "zwi"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [(_text(rng, lang, 40), lang) for lang in SOUNDS for _ in range(30)]
    return language_id.train(spark.createDataFrame([*docs, (None, "aa"), ("x", None), ("", "bb")], "text string, lang string"))


def _judged(spark, pages, model):
    df = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    return {r.page_id: r for r in language_id.page_languages(df, *model).collect()}


def test_held_out_pages_are_named(spark, model):
    rng = random.Random(2)
    langs = [rng.choice([*SOUNDS]) for _ in range(200)]
    pages = [(n, f"http://h{n % 9}.org/{n}", f"<p>{_text(rng, lang, 12)}</p>", "x") for n, lang in enumerate(langs)]
    found = _judged(spark, pages, model)
    assert sum(found[n].language == lang for n, lang in enumerate(langs)) >= 196


def test_surroundings_decide_for_pages_without_text(spark, model):
    rng = random.Random(3)
    pages = []
    for n in range(60):
        lang = ("aa", "bb")[n % 2]
        pages.append((n, f"http://www.{lang}-site.{lang}/{n}", f'<html lang="{lang}">{_text(rng, lang, 20)}', None))
    pages += [(100, "http://www.aa-site.aa/x", "", None), (101, "http://www.bb-site.bb/x", None, None)]
    pages += [(102, "http://new.test/", '<html lang="bb">', None), (103, None, None, None), (103, None, None, None)]
    found = _judged(spark, pages, model)
    assert [found[n].language for n in (100, 101, 102)] == ["aa", "bb", "bb"]
    assert found[103].language in SOUNDS and found[103].host == ""


def test_no_pages_and_no_languages(spark, model):
    assert _judged(spark, [], model) == {}
    nothing = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert _judged(spark, [(1, "http://a.b/", "text", None)], nothing)[1].language is None


def test_pages_of_unclosed_tags_are_read_once(spark, model):
    unclosed = [opening * 300_000 for opening in ("<", "<script ", "<!--", "<html ", "< ")]
    started = time.monotonic()
    assert len(_judged(spark, [(n, "http://a.b/", html, None) for n, html in enumerate(unclosed)], model)) == 5
    assert time.monotonic() - started < 60
