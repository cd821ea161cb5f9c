"""Groups documents whose sets of word shingles are alike, by chosen paths.

Every document gets a MinHash signature of its whole shingle set.  Independent
trees then split the documents: at each node, the node itself picks two places
of the signature, and documents go to a child for each value found there.  Two
documents of similarity s take a common child with a chance of 1 - (1 - s)^2 a
level, which keeps the recall of a tree level at 0.93 for 0.8 at any depth;
three trees find 0.9997 of such pairs.  Small nodes are compared exhaustively
and large ones branch on, so the depth follows the data.

Groups of very many near copies would never become small.  So each large node
first compares its members with one of them: those that are alike are in one
group from then on and are not compared with each other again.  What makes a
node small is thus the number of documents outside its main group, and a node
with a single group is done.

Members of small nodes are compared by one bit of each signature value, in
blocks.  Each document outside the main group is linked with the one most like
it, then with the one most like it outside what that has joined, and so on, so a
cluster needs few links for each document.  Every link is confirmed on both
whole shingle sets.

Groups that are still apart afterwards may yet have members that are alike.  So
documents that look alike across groups are gathered in clusters, where the whole
sets of every two documents of different groups are compared.  Nodes mostly find
the same clusters, each of which is compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.llm.common import components, small_side, staged
from hoursync.llm.shingles import mixed, shingle_hashes, word_hashes

WORDS = 5
SIMILARITY = 80
TREES = 3
BRANCHES = 2
#: Places of the signature that trees branch on, and those that pairs are compared by.
PLACES, BITS = 64, 512
#: Levels before nodes are first looked at.
FIRST_LEVEL = 3
#: Documents that need one more level, and how many times as many need another.
LEVEL_DOCUMENTS, LEVEL_GROWTH = 10_000, 8
#: Documents outside a node's main group up to which it is compared exhaustively.
SMALL_NODE = 100
#: Documents of a node that one task compares with the others.
BLOCK = 1000

_KEYS = np.random.default_rng(7).integers(1, 2**32, (2, BITS, 1), dtype=np.uint32) | np.uint32(1)
_SPREAD = np.uint32(0x9E3779B1)
_SKETCH = [f"bits{n}" for n in range(BITS // 64)]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct shingles of a text, as hashes."""
    return np.unique(shingle_hashes(word_hashes(text), words))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``BITS`` hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(BITS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(values), 512):
        out = np.minimum(out, (values[at : at + 512] * _KEYS[0] + _KEYS[1]).min(axis=1))
    return out


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Set size, a 128-bit hash of the whole set, and the signature of every document.

    ``signature`` holds the places that trees branch on; the ``_SKETCH`` columns
    hold one bit of every place.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, bits = [], np.zeros((len(batch), len(_SKETCH)), dtype=np.int64)
            for n, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"], strict=True)):
                found = shingle_set(text, words)
                whole = np.array([found.sum(dtype=np.uint64), mixed(found).sum(dtype=np.uint64)])
                least = signature(found)
                bits[n] = np.packbits((least * _SPREAD) >> np.uint32(31)).view(np.int64)
                rows.append((doc_id, len(found), whole.tobytes(), least[:PLACES].tobytes()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "shingles", "signature"])
            yield out.astype({"doc_id": "Int64"}).assign(**dict(zip(_SKETCH, bits.T, strict=True)))

    schema = "doc_id long, n_shingles long, shingles binary, signature binary"
    return docs.select("doc_id", "text").mapInPandas(sketch, ", ".join([schema, *(f"{c} long" for c in _SKETCH)]))


def _most_differing(similarity: int) -> float:
    """In how many bits the sketches of two sets this similar may differ.

    A bit agrees if the least values do, and half of the time otherwise.  More
    than five standard deviations above the mean is about one in three million.
    """
    agree = (1 + similarity / 100) / 2
    return BITS * (1 - agree) + 5 * (BITS * agree * (1 - agree)) ** 0.5


def _likely(similarity: int) -> Column:
    """Whether the sketches ``x`` and ``y`` may belong to sets this similar."""
    differing = (F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in _SKETCH)
    return reduce(Column.__add__, differing) <= _most_differing(similarity)


def _children(nodes: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """The ``BRANCHES`` child nodes of each (document, node), side by side."""
    out = []
    for branch in range(1, BRANCHES + 1):
        place = mixed(nodes + np.uint64(branch)) % np.uint64(PLACES)
        value = np.take_along_axis(signatures, place.astype(np.int64)[:, None], axis=1)[:, 0]
        out.append(mixed(nodes ^ mixed(value.astype(np.uint64) * np.uint64(PLACES) + place)))
    return np.stack(out, axis=1)


def _branch(members: DataFrame, levels: int) -> DataFrame:
    """(node, doc_id) ``levels`` below each node of ``members``; from the roots if it has none."""
    rooted = "node" in members.columns

    def branch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch["signature"]), dtype=np.uint32).reshape(-1, PLACES)
            docs = batch["doc_id"].to_numpy()
            if rooted:
                nodes = batch["node"].to_numpy().astype(np.int64).view(np.uint64)
            else:
                nodes = np.repeat(mixed(np.arange(1, TREES + 1, dtype=np.uint64)), len(batch))
                signatures, docs = np.tile(signatures, (TREES, 1)), np.tile(docs, TREES)
            for _ in range(levels):
                nodes = _children(nodes, signatures).reshape(-1)
                signatures, docs = np.repeat(signatures, BRANCHES, axis=0), np.repeat(docs, BRANCHES)
            yield pd.DataFrame({"node": nodes.view(np.int64), "doc_id": docs})

    return members.mapInPandas(branch, "node long, doc_id long")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """The sorted shingle hashes of every document, once for each doc_id."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(s) for s in sets], "set": [s.tobytes() for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(hashed, "doc_id long, n long, set binary").dropDuplicates(["doc_id"])


def _sets_of(wanted: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """:func:`_sets` of the documents whose doc_id is in ``wanted``."""
    return small_side(staged(_sets(docs.join(small_side(staged(wanted.distinct())), "doc_id"), words)), F.col("n"))


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are at least ``similarity`` percent alike.

    Every text is read and hashed once, however many pairs it is in.
    """
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs, words)

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for first, second in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = np.frombuffer(first, dtype=np.uint64), np.frombuffer(second, dtype=np.uint64)
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * shared >= similarity * (len(x) + len(y) - shared))
            yield batch.loc[keep, ["a", "b"]]

    # Pairs are small rows with much work each, so they are spread by number, not by size.
    tasks = 4 * pairs.sparkSession.sparkContext.defaultParallelism
    first = sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b"))
    both = pairs.repartition(tasks, "a", "b").join(first, "a").join(second, "b")
    return both.select("a", "b", "set_a", "set_b").mapInPandas(alike, "a long, b long")


def _grouped(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``members`` (node, doc_id) of nodes that still hold several groups.

    Adds each document's group, the node's main group and a member of it, the
    ``pivot``, and how many documents are in ``others``.
    """
    if groups is None:
        labelled = members.withColumn("group", F.col("doc_id"))
    else:
        labelled = members.join(groups, members["doc_id"] == groups["node"], "left").select(
            members["node"], "doc_id", F.coalesce("component", "doc_id").alias("group")
        )
    by_group = labelled.groupBy("node", "group").agg(
        F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id", "node")).alias("pivot")
    )
    nodes = by_group.groupBy("node").agg(
        F.sum("n").alias("size"), F.count("*").alias("groups"), F.max(F.struct("n", "group", "pivot")).alias("main")
    )
    several = nodes.where("groups > 1").select(
        "node", (F.col("size") - F.col("main.n")).alias("others"), F.col("main.group").alias("main"), "main.pivot"
    )
    return labelled.join(several, "node")


def _differing(bits: np.ndarray, asks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some places that ``asks`` is true for, and in how many bits each differs from every row; until all had their turn."""
    rows = np.flatnonzero(asks)
    step = max(1, 2_000_000 // len(bits))
    for at in range(0, len(rows), step):
        some = rows[at : at + step]
        differing = np.zeros((len(some), len(bits)), dtype=np.int16)
        for word in bits.T:
            differing += np.bitwise_count(word[some, None] ^ word)
        yield some, differing


def _meet(bits: np.ndarray, groups: np.ndarray, asks: np.ndarray, most: float) -> np.ndarray:
    """Places of likely pairs in different groups, for each document that ``asks``.

    These are its best partner, after which both groups count as one, and so on
    until none is left.
    """
    found = [np.zeros((2, 0), dtype=np.int64)]
    for some, differing in _differing(bits, asks):
        joined = groups.copy()
        while True:
            apart = np.where(joined[some, None] != joined, differing, BITS + 1)
            y = apart.argmin(axis=1)
            x = np.flatnonzero(apart[np.arange(len(some)), y] <= most)
            if not len(x):
                break
            found.append(np.stack([some[x], y[x]]))
            _join(joined, some[x], y[x])
    return np.concatenate(found, axis=1)


def _clusters(bits: np.ndarray, groups: np.ndarray, asks: np.ndarray, most: float) -> np.ndarray:
    """A number for each document, the same for all that likely pairs in different groups connect; -1 without such a pair."""
    cluster, paired = np.arange(len(bits)), np.zeros(len(bits), dtype=bool)
    for some, differing in _differing(bits, asks):
        x, y = np.nonzero((differing <= most) & (groups[some, None] != groups))
        x = some[x]
        paired[x] = paired[y] = True
        while (apart := cluster[x] != cluster[y]).any():
            x, y = x[apart], y[apart]
            into = np.arange(len(bits))
            np.minimum.at(into, np.maximum(cluster[x], cluster[y]), np.minimum(cluster[x], cluster[y]))
            cluster = into[cluster]
    return np.where(paired, cluster, -1)


def _join(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Make one group of those that each pair of places is in."""
    root: dict[int, int] = {}

    def find(group: int) -> int:
        while (up := root.get(group, group)) != group:
            group = up
        return group

    for x, y in zip(groups[a].tolist(), groups[b].tolist(), strict=True):
        x, y = find(x), find(y)
        root[max(x, y)] = min(x, y)
    old = np.array(list(root))
    new = np.array([find(g) for g in root])
    order = np.argsort(old)
    place = np.minimum(np.searchsorted(old[order], groups), len(old) - 1)
    hit = old[order][place] == groups
    groups[hit] = new[order][place[hit]]


def _blocks(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Each node's documents with their sketches, once for each block of about ``BLOCK`` outside its main group.

    Those of the block ``asks`` for partners in the whole node, so that a large
    node is compared by many tasks.  Blocks are whole and in order in a partition.
    """
    blocks = F.ceil(F.col("others") / BLOCK).cast("int")
    blocked = members.join(sketches, "doc_id").select(
        "node", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "doc_id", "group",
        (F.col("group") != F.col("main")).alias("outside"), blocks.alias("blocks"), *_SKETCH,
    )
    asks = (F.col("outside") & (F.pmod(F.xxhash64("doc_id"), "blocks") == F.col("block"))).alias("asks")
    return blocked.select("node", "block", "doc_id", "group", asks, *_SKETCH).repartition("node", "block").sortWithinPartitions("node", "block")


def _asking_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[list[pd.DataFrame]]:
    """The blocks in which any document asks, several at a time."""
    for whole in _whole_nodes(batches):
        ends = np.r_[np.flatnonzero(_changes(whole)), len(whole)]
        asking = np.add.reduceat(whole["asks"].to_numpy(), ends[:-1], dtype=np.int64) > 0
        yield [whole.iloc[start:end] for start, end in zip(ends[:-1][asking], ends[1:][asking], strict=True)]


def _pairs_within(members: DataFrame, sketches: DataFrame, similarity: int) -> DataFrame:
    """Likely pairs of different groups in a node, as of :func:`_meet`, for documents outside its main group."""
    most = _most_differing(similarity)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in _asking_blocks(batches):
            found = [np.zeros((2, 0), dtype=np.int64)]
            for block in blocks:
                docs, groups, asks = (block[c].to_numpy() for c in ("doc_id", "group", "asks"))
                found.append(docs[_meet(block[_SKETCH].to_numpy().view(np.uint64), groups, asks, most)])
            a, b = np.concatenate(found, axis=1)
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return _blocks(members, sketches).mapInPandas(compare, "a long, b long")


def _clusters_within(members: DataFrame, sketches: DataFrame, similarity: int) -> DataFrame:
    """The documents of each node that likely pairs in different groups connect.

    Columns: ``node``, a hash of the cluster's rows, and doc_id, group and ``asks``.
    """
    most = _most_differing(similarity)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in _asking_blocks(batches):
            for block in blocks:
                groups, asks = block["group"].to_numpy(), block["asks"].to_numpy()
                cluster = _clusters(block[_SKETCH].to_numpy().view(np.uint64), groups, asks, most)
                found = block.loc[cluster >= 0, ["doc_id", "group", "asks"]]
                if len(found):
                    rows = mixed(found["doc_id"].to_numpy().astype(np.uint64) * np.uint64(2) + found["asks"].to_numpy())
                    _, place = np.unique(cluster[cluster >= 0], return_inverse=True)
                    sums = np.zeros(place.max() + 1, dtype=np.uint64)
                    np.add.at(sums, place, rows)
                    yield found.assign(node=sums[place].view(np.int64))

    return _blocks(members, sketches).mapInPandas(gather, "doc_id long, group long, asks boolean, node long")


def _links_between(clusters: DataFrame, docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links (a, b) that connect all groups of each cluster that have members alike.

    The documents that ask are compared with all others of another group, on
    whole shingle sets, about ``BLOCK`` of those in a task at a time.
    """
    blocks = clusters.groupBy("node").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    every = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    dealt = clusters.join(blocks, "node").select("node", F.explode(every).alias("block"), "doc_id", "group", "asks")
    ordered = dealt.join(_sets_of(clusters.select("doc_id"), docs, words), "doc_id").repartition("node", "block").sortWithinPartitions("node", "block")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in _asking_blocks(batches):
            for block in blocks:
                ids, groups = block["doc_id"].to_numpy(), block["group"].to_numpy()
                found = _links(list(block["set"]), groups, block["asks"].to_numpy(), similarity)
                yield pd.DataFrame([(ids[x], ids[y]) for x, y in found], columns=["a", "b"], dtype=np.int64)

    return ordered.mapInPandas(compare, "a long, b long")


def _links(sets: list[bytes], groups: np.ndarray, asks: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Places of pairs that are alike, for documents that ask; groups that a pair connects count as one from then on."""
    sizes = np.array([len(s) // 8 for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    values, shingles = np.unique(np.frombuffer(b"".join(sets), dtype=np.uint64), return_inverse=True)
    found, joined = [], groups.copy()
    for x in np.flatnonzero(asks):
        own = np.zeros(len(values), dtype=bool)
        own[shingles[starts[x] : starts[x + 1]]] = True
        shared = np.add.reduceat(own[shingles], starts[:-1], dtype=np.int64)
        alike = (100 * shared >= similarity * (sizes[x] + sizes - shared)) & (joined != joined[x])
        for y in np.flatnonzero(alike):
            if joined[y] != joined[x]:
                found.append((x, y))
                joined[joined == joined[y]] = joined[x]
    return found


def _changes(rows: pd.DataFrame) -> np.ndarray:
    """Whether each row begins another node or block."""
    keys = rows[["node", "block"]].to_numpy()
    return np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]


def _whole_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows in frames that end where a node's block does."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = int(np.flatnonzero(_changes(batch))[-1])
        same = bool(held) and (held[-1][["node", "block"]].iloc[-1] == batch[["node", "block"]].iloc[0]).all()
        if last == 0 and same:
            held.append(batch)
            continue
        if held or last:
            yield pd.concat([*held, batch.iloc[:last]])
        held = [batch.iloc[last:]]
    if held:
        yield pd.concat(held)


def _pairs_with_pivot(members: DataFrame, sketches: DataFrame, similarity: int) -> DataFrame:
    """For each document outside its nodes' main groups, the likely pivot that it shares most nodes with."""
    met = members.where("group != main").groupBy("doc_id", "pivot").count()
    row = F.struct(*_SKETCH)
    alike = (
        met.join(sketches.select("doc_id", row.alias("x")), "doc_id")
        .join(sketches.select(F.col("doc_id").alias("pivot"), row.alias("y")), "pivot")
        .where(_likely(similarity))
    )
    best = alike.groupBy("doc_id").agg(F.max(F.struct("count", "pivot")).alias("best"))
    return best.select(F.col("doc_id").alias("a"), F.col("best.pivot").alias("b"))


def _united(links: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``groups`` with those united that ``links`` connect."""
    return staged(components(links if groups is None else links.union(groups)))


def single_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id, and one for each text among those without a doc_id.

    Of rows that share a doc_id but differ, one with the longest text stays.
    NULL texts without a doc_id all stay.
    """
    text_key = F.concat(F.lit("text "), F.sha2("text", 256))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("string"), text_key).alias("key"), F.struct(*docs.columns).alias("row"))
    repeated = staged(keyed.groupBy("key").count().where("count > 1 AND key IS NOT NULL").select("key"))
    if repeated.isEmpty():
        return docs
    repeated = small_side(repeated)
    whole = F.struct(F.length("row.text"), "row")
    single = keyed.join(repeated, "key", "left_semi").groupBy("key").agg(F.max(whole).alias("most")).select("most.row.*")
    return keyed.join(repeated, "key", "left_anti").select("row.*").union(single)


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The group of near copies that every document belongs to.

    Documents are linked if their sets of ``words``-word shingles share at
    least ``similarity`` percent of their union; groups are what links connect.
    Words are split at ASCII white space, with A-Z taken as a-z.  A text of
    fewer words is one shingle; a NULL or blank text is linked to nothing.

    One row for each row of ``docs``: doc_id, n_shingles, component_id (the
    least doc_id of the group) and ``kept``, true for the document that has it.
    Rows that repeat a doc_id count as one document; one without a doc_id is
    kept and belongs to no group.
    """
    sketches = staged(_sketches(docs, words))
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = staged(filled.groupBy("shingles").agg(F.min("doc_id").alias("member")))
    members = staged(
        filled.join(classes.select(F.col("member").alias("doc_id")).distinct(), "doc_id")
        .select("doc_id", "signature", *_SKETCH)
        .dropDuplicates(["doc_id"])
    )
    bits = members.select("doc_id", *_SKETCH)
    groups, small = None, []
    nodes = _branch(members.select("doc_id", "signature"), FIRST_LEVEL)
    last_level = FIRST_LEVEL + math.ceil(math.log(max(members.count() / LEVEL_DOCUMENTS, 1), LEVEL_GROWTH))
    for level in range(FIRST_LEVEL, last_level + 1):
        open_nodes = staged(_grouped(nodes, groups))
        is_small = F.lit(level == last_level) | (F.col("others") <= SMALL_NODE)
        # Small nodes wait until large ones have united what they can, which leaves less to compare.
        small.append(open_nodes.where(is_small).select("node", "doc_id"))
        large = open_nodes.where(~is_small)
        if large.isEmpty():
            break
        pairs = staged(_pairs_with_pivot(large, bits, similarity).distinct())
        groups = _united(confirmed(pairs, docs, words, similarity), groups)
        nodes = _branch(large.select("node", "doc_id").join(members.select("doc_id", "signature"), "doc_id"), 1)
    waiting = reduce(DataFrame.union, small)
    pairs = staged(_pairs_within(staged(_grouped(waiting, groups)), bits, similarity).distinct())
    if not pairs.isEmpty():
        groups = _united(confirmed(pairs, docs, words, similarity), groups)
        clusters = staged(_clusters_within(staged(_grouped(waiting, groups)), bits, similarity).distinct())
        if not clusters.isEmpty():
            groups = _united(_links_between(clusters, docs, words, similarity), groups)
    found = sketches.join(classes, "shingles", "left")
    if groups is not None:
        found = found.join(groups, found["member"] == groups["node"], "left")
    else:
        found = found.withColumn("component", F.lit(None).cast("long"))
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "member")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), group).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
