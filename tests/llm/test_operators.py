"""The corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hoursync.llm import (
    common,
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    quality_rules,
    sharding,
    token_counts,
    url_filter,
)
from hoursync.llm.tokens import WordTokens, read_definition

DOCS = "doc_id long, text string, lang string, source string, node string"
#: Made-up rows: NULLs, blanks, repeated rows and a column whose name operators use inside.
ODD = [(1, None, None, None, None), (2, "", "en", "s", "x"), (3, " \n\t", "en", None, "x"), (4, "one", None, "s", "x"), (None, "one two", "en", "s", "x")]
WORDS = [f"w{n}" for n in range(400)]


@pytest.fixture(scope="module")
def tokenizer():
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _docs(spark, rows):
    return spark.createDataFrame([(*r, *ODD[1][len(r):]) for r in rows], DOCS)


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in common.components(links).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(60)]
        texts += [" ".join(rng.choice(WORDS) if rng.random() < 0.02 else w for w in base) for _ in range(5)]
    docs = _docs(spark, [*enumerate(texts, 10), *ODD, (5, "ONE"), (5, "ONE")])
    sets = {i: frozenset(near_dedup.shingle_set(t, 2).tolist()) for i, t in enumerate(texts, 10)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_dedup.near_duplicates(docs, words=2).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r.component_id for r in rows}
    assert {i: found[i] for i in sets} == group
    assert (found[1], found[2], found[3], found[4], found[5], found[None]) == (1, 2, 3, 4, 4, None)


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(_docs(spark, [])).collect() == []


def test_repeated_lines_stay_once(spark):
    line, close, short = "a line that is long enough to count", "a line that is lung enough to count!", "too short"
    first, own = f"{line}\n{short}\nonly here, and long enough", "another line of its own here"
    docs = _docs(spark, [(10, first), (11, f"{close}\n{short}\n{own}"), (12, line), *ODD])
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    # 12 says nothing of its own; texts that repeat nothing stay as they are.
    assert kept == {10: first, 11: own, **{r[0]: r[1] for r in ODD}}
    report = {r.doc_id: (r.n_lines, r.repeated_lines) for r in line_dedup.line_report(docs).collect()}
    assert (report[1], report[10], report[11]) == ((0, []), (3, []), (3, [0, 1]))


def test_addresses_follow_rules_and_aliases(spark):
    canonical = '<link rel="canonical" href="http://a.net/x">'
    pages = spark.createDataFrame(
        [(1, "http://a.net/x", None), (2, "http://A.example.net/en/", canonical), (3, "http://b.com/1", canonical), (4, None, None), (5, "b.com", "")],
        "page_id long, url string, html string",
    )
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judged_pages(pages).collect()}
    assert found[1] == ("a.net", "net/", "block")
    assert found[2] == ("a.example.net", "example.net/en/", "allow")
    # An explicitly allowed alias outweighs a blocked one.
    assert found[3] == ("b.com", None, "allow")
    assert found[4] == found[5] == ("", None, "allow")


def test_quality_counts_and_learned_rule(spark):
    good = [(n, " ".join(WORDS[n : n + 40])) for n in range(100)]
    bad = [(n + 100, " ".join(w + "###" for w in WORDS[n : n + 40])) for n in range(100)]
    labels = spark.createDataFrame([(n, int(n < 100)) for n in range(200)], "doc_id long, quality int")
    docs = _docs(spark, [*good, *bad, (300, "a b c d e f g h " * 4), *ODD[:3]])
    rows = {r.doc_id: r for r in quality_rules.judged_documents(docs, labels).collect()}
    assert all(rows[n].kept == (n < 100) for n in range(200))
    assert (rows[300].n_words, rows[300].n_repeat_words, rows[300].base_failed) == (32, 32, True)
    assert (rows[1].n_words, rows[301 - 1].kept) == (40, False)


def test_token_totals_take_each_batch_once(spark, scratch, tokenizer):
    old, new = _docs(spark, [(7, "one two"), *ODD]), _docs(spark, [(7, "one two three")])
    counts = [token_counts.count_tokens(d, tokenizer) for d in (old, new)]
    totals = token_counts.TokenTotals(spark, scratch)
    totals.commit("first", token_counts.signed_sums(counts[0]))
    before = totals.totals().agg(F.sum("tokens"), F.sum("documents")).first()
    for _ in range(2):
        totals.commit("revised", token_counts.signed_sums(counts[1], counts[0].where("doc_id = 7")))
        assert totals.totals().agg(F.sum("tokens"), F.sum("documents")).first() == (before[0] + 1, before[1])


def test_packing_is_whole_and_gapless(spark, tokenizer):
    rng = random.Random(3)
    docs = _docs(spark, [*((n, " ".join(rng.choices(WORDS, k=rng.randint(0, 30)))) for n in range(10, 60)), *ODD])
    pieces = packing.pieces(docs, tokenizer, size=32, with_ids=True)
    packed = packing.pack(pieces, size=32).collect()
    assert len(packed) == pieces.count()
    by_sequence = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 32
    assert packing.pack(packing.pieces(_docs(spark, []), tokenizer)).collect() == []


def test_packing_reaches_the_optimum_of_small_cases():
    # The best possible: 3 sequences of 10, which best fit alone misses.
    assert packing.sequences(packing.complete(Counter([6, 4, 5, 3, 2, 5, 5]), 10)) == 3


def test_benchmark_items_are_found_in_documents(spark):
    item = " ".join(WORDS[:30])
    near = item.upper().replace("W29", "other") + "."
    docs = _docs(spark, [(10, f"before it {item} and after"), (11, f"start {near}"), (12, " ".join(WORDS[100:200])), *ODD])
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, bench).collect()} == {(10, 1), (11, 1)}
    assert decontamination.benchmark_matches(docs, bench.limit(0)).collect() == []


def test_shards_are_even_and_slots_gapless(spark):
    docs = _docs(spark, [*((n, "t", "en", f"s{n % 7}") for n in range(95)), *ODD])
    rows = sharding.shard_rows(docs.select("doc_id", "lang", "source"), ["lang", "source", "doc_id"], 8).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 100 and set(sizes.values()) == {12, 13}
    assert sorted((r.shard, r.slot) for r in rows) == [(s, n) for s in range(8) for n in range(sizes[s])]


def test_personal_data_is_found_and_masked():
    # Made-up addresses, numbers and keys.
    text = "Mail jo.doe+x@mail.example.org, 10.0.0.255 or 300.1.1.1; +1 (555) 123-4567; 4111 1111 1111 1111; api_key = 'ab12cd34ef'"
    spans = personal_data.find_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "jo.doe+x@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 123-4567"), ("account", "ab12cd34ef"),
    ]
    assert "[email]" in personal_data.mask(text, spans) and "4111" not in personal_data.mask(text, spans)
    assert personal_data.find_spans(None) == [] and personal_data.mask(None, []) is None
    assert personal_data.find_spans("1" * 200_000 + "a" * 200_000) == []


def test_near_copies_of_near_copies_are_one_group(spark):
    # A chain of small edits: only neighbours are alike, and one document comes close to none.
    rng = random.Random(9)
    chain = [[rng.choice(WORDS) for _ in range(150)]]
    for _ in range(150):
        chain.append([rng.choice(WORDS) if rng.random() < 0.01 else w for w in chain[-1]])
    texts = [" ".join(words) for words in chain]
    docs = _docs(spark, [*enumerate(texts), (1000, " ".join(WORDS))])
    sets = [frozenset(near_dedup.shingle_set(t, 2).tolist()) for t in texts]
    group = list(range(len(sets)))
    links = [(a, b) for a in group for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, words=2).collect()}
    assert found == {**dict(enumerate(group)), 1000: 1000}


def test_groups_are_united_by_any_of_their_pairs(spark):
    # Variants near the least similarity: the pair that looks most alike often isn't, while another one is.
    rng = random.Random(3)
    sets, texts, group = [], [], []
    for family in range(60):
        base = [rng.choice(WORDS) for _ in range(120)]
        own = range(12 * family, 12 * family + 12)
        texts += [" ".join(rng.choice(WORDS) if rng.random() < 0.035 else w for w in base) for _ in own]
        sets += [frozenset(near_dedup.shingle_set(texts[i], 2).tolist()) for i in own]
        group += own
        links = [(a, b) for a in own for b in own if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        for _ in own:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(_docs(spark, [*enumerate(texts)]), words=2).collect()}
    assert found == dict(enumerate(group))


def test_staging_hands_long_texts_to_python_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield batch[["id"]].head(1).assign(size=batch["text"].str.len().sum())

    texts = spark.range(0, 2_000, 1, 1).withColumn("text", F.repeat(F.lit("x"), 10_000))
    before = spark.conf.get(common.BATCH_SETTING)
    sizes = [r["size"] for r in common.staged(texts.mapInPandas(measure, "id long, size long")).collect()]
    assert sum(sizes) == 20_000_000
    assert max(sizes) < 5_000_000
    assert spark.conf.get(common.BATCH_SETTING) == before


def test_words_are_kept_when_they_are_met_again(tokenizer):
    table = WordTokens(tokenizer)
    text = " ".join(f"{a}{b}" for a in WORDS[:40] for b in WORDS[:40])
    once = table.encode(text)
    assert len(table) < 50
    assert table.encode(text) == once
    assert len(table) >= 1_600


def test_nodes_that_span_batches_stay_whole():
    rows = pd.DataFrame({"node": [1] * 5 + [2] * 2 + [3] * 4, "block": 0, "asks": True})
    for size in range(1, len(rows) + 1):
        batches = (rows.iloc[at : at + size] for at in range(0, len(rows), size))
        blocks = [block for some in near_dedup._asking_blocks(batches) for block in some]
        assert [(int(b["node"].iloc[0]), len(b)) for b in blocks] == [(1, 5), (2, 2), (3, 4)]
