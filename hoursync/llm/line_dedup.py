"""Finds lines that repeat across a corpus, exactly or with a few edits, and removes them.

Two lines within k edits share at least one of the k + 1 segments that one of
them is cut into, moved by no more than the edits around it allow.  So each
distinct line is stored under its own segments, looked up under the substrings
of the few lengths and places that can match, and only lines that meet are
compared, by a banded edit distance.

Segments that very many lines share would make them all meet.  There, lines are
first compared with one line only, the one that occurs most, and those that match
form a class.  What stays apart can still be a crowd: lines that each change another
word of the same passage.  They are told apart by what they add to it, in pairs of
neighbouring characters, and only those that add something in common meet.

Only hashes travel: a line's text is read again where it is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.llm.common import NOT_BLANK, components, small_side, staged

#: Insertions, deletions and replacements up to which two lines count as one.
EDITS = 2
#: Shorter lines are too easily alike: they only repeat a line that equals them.
LEAST_LENGTH = 24
#: Lines under one segment up to which all of them meet.
CROWD = 8
#: How often the lines of a crowd are compared with one of its largest class.
ROUNDS = 2

#: Kinds that pairs of neighbouring characters are told apart by, and the coarser ones that are counted.
KINDS = 4096
COUNTS = 64

_NUMBER_BITS = 31
_ID = ("line_id", "check")


def _lines(docs: DataFrame, least_length: int = 0) -> DataFrame:
    """doc_id, line_no, line and its 128-bit id for every line of that length that isn't blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    long_enough = lines.where((F.length("line") >= least_length) & F.col("line").rlike(NOT_BLANK))
    return long_enough.select("*", F.xxhash64("line").alias("line_id"), F.xxhash64(F.lit(1), "line").alias("check"))


def _segment(length: Column, parts: int, i: Column) -> tuple[Column, Column]:
    """(first character, size) of a line's i-th segment; the later ones take what is over."""
    size = F.floor(length / parts)
    whole = parts - length % parts
    return size * i + F.greatest(i - whole, F.lit(0)) + 1, size + F.when(i >= whole, 1).otherwise(0)


def _moves(d: int, i: int, j: int, edits: int) -> Iterator[tuple[int, int]]:
    """How far segments i < j can have moved in a line with ``d`` more characters, if they are the first two untouched.

    Every segment before i and between the two then holds an edit at least.  What
    is inserted between segments counts as an edit of the one before it, or of
    the first, so nothing moves where no other segment lies in between.
    """
    for first, second in product(range(-edits, edits + 1), repeat=2):
        shifts = (first, second - first, d - second)
        others = (i, j - i - 1, edits + 1 - j)
        possible = all(others[n] or not shifts[n] for n in range(3))
        if possible and max(i, abs(shifts[0])) + max(j - i - 1, abs(shifts[1])) + abs(shifts[2]) <= edits:
            yield first, second


def _keys(line: Column, edits: int) -> tuple[list[Column], list[Column]]:
    """Hashes that a line is stored under, and those that it is looked up under.

    The line looked up is the longer one.  With its length d above the other's,
    segment i can start up to i places away as edits before it allow, and no
    more than the edits left for what follows allow.
    """
    length = F.length(line)

    def key(of_length: Column, i: int, move: int = 0) -> Column:
        start, size = _segment(of_length, edits + 1, F.lit(i))
        return F.xxhash64(F.lit(i), of_length, F.substring(line, start + move, size))

    stored = [key(length, i) for i in range(edits + 1)]
    looked_up = []
    for d in range(edits + 1):
        for i in range(edits + 1):
            first, last = max(-i, d - (edits - i)), min(i, d + (edits - i))
            looked_up += [key(length - d, i, move) for move in range(first, last + 1)]
    return stored, looked_up


def _pair_keys(line: Column, edits: int) -> tuple[Column, Column]:
    """Arrays of keys as of :func:`_keys`, each of two of ``edits`` + 2 segments.

    No more than ``edits`` segments are touched, so two always agree, and it is
    enough to look for the first two.  The line looked up may be the longer or
    the shorter one.
    """
    pairs = list(combinations(range(edits + 2), 2))

    def keys(places: list[tuple[int, ...]]) -> Column:
        names = ("shorter", "i", "j", "move_i", "move_j")
        every = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, place, strict=True))) for place in places))

        def key(p: Column) -> Column:
            length = F.length(line) - p["shorter"]
            pieces = []
            for i, move in ((p["i"], p["move_i"]), (p["j"], p["move_j"])):
                start, size = _segment(length, edits + 2, i)
                pieces.append(F.substring(line, (start + move).cast("int"), size.cast("int")))
            return F.xxhash64(p["i"], p["j"], length, *pieces)

        return F.array_distinct(F.transform(every, key))

    moved = [(d, *pair, *moves) for d in range(-edits, edits + 1) for pair in pairs for moves in _moves(d, *pair, edits)]
    return keys([(0, *pair, 0, 0) for pair in pairs]), keys(moved)


def _bound(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out only once, however often ``result`` uses it."""
    return F.transform(F.array(value), lambda v: result(v))[0]


def _how_many(kinds: Column, kind: Column) -> Column:
    return F.size(kinds) - F.size(F.array_remove(kinds, kind))


def _kinds(line: Column) -> Column:
    """The kind, a hash, of every two neighbouring characters of a line."""

    def of_characters(characters: Column) -> Column:
        pairs = F.transform(characters, lambda c, i: F.pmod(F.xxhash64(c, F.get(characters, i + 1)), F.lit(KINDS)).cast("int"))
        return F.slice(pairs, 1, F.greatest(F.size(characters) - 1, F.lit(0)))

    return _bound(F.split(line, ""), of_characters)


def _numbered_pairs(line: Column) -> Column:
    """A line's pairs of characters by kind, numbered within it, so that one more of a kind counts as another."""

    def numbered(kinds: Column) -> Column:
        def of_kind(kind: Column) -> Column:
            return F.transform(F.sequence(F.lit(1), _how_many(kinds, kind)), lambda n: n.cast("long") * KINDS + kind)

        return F.flatten(F.transform(F.array_distinct(kinds), of_kind))

    return _bound(_kinds(line), numbered)


def _additions(pairs: Column, pivot: Column, edits: int) -> Column:
    """The first of a line's numbered pairs, in an order that the ones of ``pivot`` set.

    First come those that the pivot lacks, and of these the ones whose kind is
    rare in it.  An edit takes away two pairs at most.  So of the first
    2 * ``edits`` + 1 pairs of two lines within the edits, at least one is the
    same, whatever the pivot.
    """
    first = 2 * edits + 1
    # Very short lines are filled up with something that all lines have.
    fill = F.array(*(F.lit(-n).cast("long") for n in range(1, first + 1)))
    return F.slice(F.concat(F.sort_array(F.array_except(pairs, pivot)), F.sort_array(F.array_intersect(pairs, pivot)), fill), 1, first)


def _counts(line: Column) -> Column:
    """How many of a line's pairs of neighbouring characters are of each coarser kind."""
    coarse = F.transform(_kinds(line), lambda kind: kind % COUNTS)
    return _bound(coarse, lambda kinds: F.transform(F.sequence(F.lit(0), F.lit(COUNTS - 1)), lambda kind: _how_many(kinds, kind)))


def _few_lacking(a: str, b: str, edits: int) -> Column:
    """Whether, by their counts, line ``b`` lacks no more of ``a``'s pairs of characters than the edits can take away."""
    lacking = F.zip_with(a, b, lambda x, y: F.greatest(x - y, F.lit(0)))
    return F.aggregate(lacking, F.lit(0), lambda total, n: total + n) <= 2 * edits


def _close(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """The pairs (a, b) of lines that are at most ``edits`` edits apart."""
    first = texts.select(F.col("line_id").alias("a"), F.col("line").alias("line_a"))
    second = texts.select(F.col("line_id").alias("b"), F.col("line").alias("line_b"))
    close = F.levenshtein("line_a", "line_b", edits) >= 0
    return pairs.join(first, "a").join(second, "b").where(close).select("a", "b")


def _crowd_links(crowds: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Links that connect all similar lines in ``crowds`` (key, line_id, copies).

    Edited lines are closest to what they were made from, which is mostly the
    line that occurs most.  So lines are compared with that one first.
    """
    links = []
    classed = crowds.withColumn("class", F.col("line_id"))
    for turn in range(ROUNDS):
        several = staged(_with_largest(classed, turn))
        pairs = staged(several.where("class != main").select(F.col("line_id").alias("a"), "b", "main").distinct())
        links.append(staged(_close(pairs.select("a", "b").distinct(), texts, edits)))
        # A line that matches joins the class; which of several makes no difference.
        joined = pairs.join(links[-1], ["a", "b"]).groupBy(F.col("a").alias("line_id")).agg(F.min("main").alias("joined"))
        classed = staged(
            several.join(small_side(staged(joined)), "line_id", "left").select(
                "key", "line_id", "copies", F.coalesce("joined", "class").alias("class")
            )
        )
    # Of two lines in different classes, one is outside the largest class of their key.
    apart = _with_largest(classed, ROUNDS).groupBy("line_id", F.col("b").alias("pivot")).agg(
        F.min("class").alias("class"), F.max(F.col("class") != F.col("main")).alias("outside")
    )
    stored, looked_up = _pair_keys(F.col("line"), edits)
    paired = staged(texts.join(crowds.select("line_id").distinct(), "line_id", "left_semi").withColumn("pairs", _numbered_pairs(F.col("line"))))
    pivots = paired.select(F.col("line_id").alias("pivot"), F.col("pairs").alias("pivot_pairs"))
    keyed = staged(
        apart.join(paired, "line_id").join(pivots, "pivot").select(
            "line_id", "pivot", "class", "outside", stored.alias("stored"), F.when(F.col("outside"), looked_up).alias("looked_up"),
            _additions(F.col("pairs"), F.col("pivot_pairs"), edits).alias("additions"), _counts(F.col("line")).alias("counts"),
        )
    )

    def under(name: str, keys: str) -> DataFrame:
        names = (F.col(c).alias(f"{c}_{name}") for c in ("class", "outside", "counts", keys))
        return keyed.select(F.col("line_id").alias(name), "pivot", *names, F.explode("additions").alias("addition"))

    once = ~F.col("outside_a") | (F.col("a") < F.col("b"))
    few = _few_lacking("counts_a", "counts_b", edits) & _few_lacking("counts_b", "counts_a", edits)
    alike = (F.col("class_a") != F.col("class_b")) & once & F.arrays_overlap("stored_a", "looked_up_b") & few
    met = under("a", "stored").join(under("b", "looked_up").where("outside_b"), ["pivot", "addition"]).where(alike).select("a", "b").distinct()
    return reduce(DataFrame.union, links, _close(met, texts, edits))


def _with_largest(classed: DataFrame, turn: int) -> DataFrame:
    """The lines under keys with several classes, with the ``main`` one and a line ``b`` of it, another each turn."""
    weight = F.struct(F.col("copies") if turn == 0 else F.xxhash64(F.lit(turn), "line_id"), "line_id")
    by_class = classed.groupBy("key", "class").agg(F.count("*").alias("n"), F.max(weight).alias("pivot"))
    largest = by_class.groupBy("key").agg(F.count("*").alias("classes"), F.max(F.struct("n", "pivot", "class")).alias("largest")).where("classes > 1")
    mains = largest.select("key", F.col("largest.class").alias("main"), F.col("largest.pivot.line_id").alias("b"))
    return classed.join(small_side(staged(mains)), "key")


def similar_lines(docs: DataFrame, edits: int = EDITS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Links (a, b) between line ids that connect all different lines at most ``edits`` edits apart.

    Lines linked to the same ones need not be linked with each other.
    """
    lines = _lines(docs, least_length)
    stored, looked_up = _keys(F.col("line"), edits)
    names = [f"k{n}" for n in range(len(stored) + len(looked_up))]
    keyed = lines.select("line_id", *(k.alias(n) for k, n in zip([*stored, *looked_up], names, strict=True)))
    # A line's keys follow from the line, so the greatest of each is the same for all its copies.
    distinct = staged(keyed.groupBy("line_id").agg(F.count("*").alias("copies"), *(F.max(n).alias(n) for n in names)))

    def under(keys: list[str], name: str) -> DataFrame:
        return distinct.select(F.col("line_id").alias(name), F.explode(F.array_distinct(F.array(*keys))).alias("key"))

    shared, searched = under(names[: len(stored)], "a"), under(names[len(stored) :], "b")
    crowded = small_side(staged(shared.groupBy("key").count().where(F.col("count") > CROWD).select("key")))
    met = shared.join(crowded, "key", "left_anti").join(searched, "key").where("a != b")
    pairs = staged(met.select("a", "b").distinct())
    members = shared.union(searched).join(crowded, "key", "left_semi").select("key", F.col("a").alias("line_id")).distinct()
    crowds = staged(staged(members).join(distinct.select("line_id", "copies"), "line_id"))
    wanted = staged(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).union(crowds.select("line_id")).distinct())
    texts = staged(lines.join(small_side(wanted), "line_id").select("line_id", "line").dropDuplicates(["line_id"]))
    links = _close(pairs, texts, edits)
    return links if crowds.isEmpty() else links.union(_crowd_links(crowds, texts, edits))


def _repeats(docs: DataFrame, edits: int, least_length: int) -> DataFrame:
    """doc_id, line_no, line_id and class_id of every line that repeats an earlier one."""
    classes = staged(components(similar_lines(docs, edits, least_length)))
    lines = _lines(docs).where("doc_id IS NOT NULL").select("doc_id", "line_no", *_ID)
    known = small_side(classes.select(F.col("node").alias("line_id"), "component"))
    # Lines without a class of several are told apart by both hashes.
    placed = staged(
        lines.join(known, "line_id", "left").select(
            "doc_id", "line_no", "line_id", F.coalesce("component", "line_id").alias("class_id"),
            F.when(F.col("component").isNull(), F.col("check")).otherwise(0).alias("check"),
        )
    )
    place = F.struct("doc_id", "line_no")
    first = placed.groupBy("class_id", "check").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    return placed.join(first, ["class_id", "check"]).where(place != F.col("first")).select("doc_id", "line_no", "line_id", "class_id")


def repeated_lines(docs: DataFrame, edits: int = EDITS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every line that repeats an earlier one: doc_id, line_no and the class_id that they share.

    Equal lines are in one class.  So are lines of ``least_length`` or more
    within ``edits`` edits, and what they connect.  The first line of a class, by
    doc_id and then line number (from 0), is not listed.  Blank lines are in no
    class, nor are those of rows without a doc_id.
    """
    return _repeats(docs, edits, least_length).select("doc_id", "line_no", "class_id")


def line_report(docs: DataFrame, edits: int = EDITS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """For every row of ``docs``: doc_id, n_lines, the numbers of its repeated lines and their classes.

    A NULL text has no lines.  Rows that share a doc_id share their report.
    """
    found = repeated_lines(docs, edits, least_length).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("line_no", "class_id"))).alias("found")
    )
    counted = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    counted = counted.withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
    none = F.array().cast("array<struct<line_no: int, class_id: bigint>>")
    return counted.join(found, "doc_id", "left").withColumn("found", F.coalesce("found", none)).select(
        "doc_id", "n_lines", F.col("found.line_no").alias("repeated_lines"), F.col("found.class_id").alias("class_ids")
    )


def _mark(line_no: Column, line_id: Column) -> Column:
    """A line's number in the lower bits, and part of its id above them."""
    return F.shiftleft(line_id, _NUMBER_BITS).bitwiseOR(line_no.cast("long"))


def without_repeated_lines(docs: DataFrame, edits: int = EDITS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``docs`` with every repeated line cut from its text; all columns stay.

    Documents that have only blank lines left after a cut are removed: all that
    they said was said before.  Texts without repeated lines, NULL and blank
    ones included, pass unchanged.  Where rows share a doc_id, a line is only
    cut from those that hold it.
    """
    marks = _repeats(docs, edits, least_length).groupBy("doc_id").agg(F.collect_set(_mark(F.col("line_no"), F.col("line_id"))).alias("marks"))
    repeated = small_side(staged(marks), F.size("marks"))
    joined = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")).join(repeated, "doc_id", "left")
    split = joined.select("row", "text", "marks", F.when(F.col("marks").isNotNull(), F.split("text", "\n")).alias("lines"))
    own = split.select("row", "text", "lines", F.array_except(F.transform("lines", lambda line, i: _mark(i, F.xxhash64(line))), "marks").alias("left"))
    number = F.lit((1 << _NUMBER_BITS) - 1)
    kept = own.select(
        "row", "text", (F.size("left") < F.size("lines")).alias("cut"),
        F.transform("left", lambda m: F.get("lines", m.bitwiseAND(number).cast("int"))).alias("left"),
    )
    cut = F.coalesce("cut", F.lit(False))
    stays = ~cut | F.exists("left", lambda line: line.rlike(NOT_BLANK))
    text = F.when(cut, F.array_join("left", "\n")).otherwise(F.col("text"))
    return kept.where(stays).select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
