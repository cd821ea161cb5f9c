"""Builds the tree of all beginnings that conversations share, as a burst trie.

A conversation is a path of turns.  At first one container, under the root,
holds all paths.  A container with too many paths bursts: its head becomes a
node, and the paths go on in new containers, one for each next turn.  What
remains are containers of bounded size.  Each is sorted and swept once, which
gives all nodes below its head.  Then the heads are added up from the deepest to
the root.

Equal conversations are one path with a count, so copies never fill a container.
A turn is known by a 128-bit hash of its role and text, and the text's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.llm.common import small_side, staged

#: Different paths that a container holds at most.
CONTAINER = 1000
#: Bytes of a turn in a path: 16 of its hash and 4 of its text's size.
TURN = 20
#: Nodes that a sweep hands on at once.
ROWS = 10_000

_COUNTS = "n_convs long, n_children long, n_leaves long, saved_bytes long"
_SWEPT = f"conv_id long, depth int, parent_conv_id long, {_COUNTS}, sequence string, head binary"


class Trie(NamedTuple):
    """The nodes of a trie, and the ``sequence`` (a digest of all its turns) of every conversation.

    ``nodes`` has one row for each beginning that a conversation has: conv_id,
    its smallest member; depth, its number of turns; parent_conv_id; n_convs,
    n_children; n_leaves, the nodes without children at or below it;
    saved_bytes, what storing each shared text at or below it once saves; and
    ``sequence``, NULL unless a conversation ends there.
    """

    nodes: DataFrame
    conversations: DataFrame


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation, its turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.octet_length(text)
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    key = F.concat(digest, F.lpad(F.hex(size), 8, "0"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", role.alias("role"), key.alias("key")).alias("turn"))
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["key"].alias("keys"))
    if conversations is not None:
        every = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        found = every.join(found, "conv_id", "left")
    return found.select(F.col("conv_id").cast("long"), F.unhex(F.coalesce(F.array_join("keys", ""), F.lit(""))).alias("path"))


def _first_turns(depth: int | Column) -> Column:
    return F.substring("path", F.lit(1), F.lit(depth * TURN) if isinstance(depth, int) else depth * TURN)


def _nodes(rows: list[tuple], top: int) -> list[tuple]:
    """The nodes of one container from its sorted (path, conv_id, copies), parents first."""
    nodes, branch, previous = [], [], b""
    for path, conv_id, copies in rows:
        shared = top
        while branch and path[shared * TURN : (shared + 1) * TURN] == previous[shared * TURN : (shared + 1) * TURN] != b"":
            shared += 1
        del branch[shared - top + 1 :]
        for depth in range(top + len(branch), len(path) // TURN + 1):
            size = int.from_bytes(path[depth * TURN - 4 : depth * TURN], "big") if depth else 0
            nodes.append({"depth": depth, "size": size, "up": branch[-1] if branch else None, "conv_id": conv_id, "n": 0, "children": 0, "leaves": 0, "saved": 0, "end": None})
            branch.append(nodes[-1])
        branch[-1].update(n=copies, conv_id=min(conv_id, branch[-1]["conv_id"]), end=hashlib.md5(path).hexdigest())
        previous = path
    for node in reversed(nodes):
        node["leaves"] += node["children"] == 0
        node["saved"] += (node["n"] - 1) * node["size"]
        if up := node["up"]:
            up["conv_id"] = min(up["conv_id"], node["conv_id"])
            up["children"] += 1
            for name in ("n", "leaves", "saved"):
                up[name] += node[name]
    head = rows[0][0][: (top - 1) * TURN] if top else None
    return [
        (
            x["conv_id"], x["depth"], x["up"] and x["up"]["conv_id"], x["n"], x["children"], x["leaves"], x["saved"], x["end"],
            None if x["up"] else head,
        )
        for x in nodes
    ]


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All nodes of a task's containers, whose rows come one after the other."""
    names = [column.split()[0] for column in _SWEPT.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"parent_conv_id": "Int64"})

    rows = (row for batch in batches for row in zip(*(batch[c] for c in ("container", "depth", "path", "conv_id", "copies")), strict=True))
    found = []
    for (_, depth), container in groupby(rows, key=itemgetter(0, 1)):
        found += _nodes([row[2:] for row in container], depth)
        if len(found) >= ROWS:
            yield frame(found)
            found = []
    yield frame(found)


def _burst(distinct: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The paths in small containers, and for each depth the burst heads with the path that ends there."""
    still, small, heads = distinct.withColumn("depth", F.lit(0)).withColumn("container", _first_turns(0)), [], []
    while True:
        large = staged(still.groupBy("container").count().where(F.col("count") > CONTAINER).select("container"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*small, still]), heads
        large, depth = small_side(large), len(heads)
        small.append(still.join(large, "container", "left_anti"))
        burst = still.join(large, "container", "left_semi")
        ending = burst.where(F.octet_length("path") == depth * TURN).select("container", "conv_id", "copies")
        heads.append(staged(large.join(ending, "container", "left")))
        longer = burst.where(F.octet_length("path") > depth * TURN).drop("depth", "container")
        still = staged(longer.withColumn("depth", F.lit(depth + 1)).withColumn("container", _first_turns(depth + 1)))


def _head_nodes(heads: DataFrame, below: DataFrame, depth: int) -> DataFrame:
    """The nodes of burst heads from their children; ``path`` is the head's own."""
    sums = below.groupBy(F.col("head").alias("container")).agg(
        F.min("conv_id").alias("least"), F.sum("n_convs").alias("n"), F.count("*").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved"),
    )
    n = F.col("n") + F.coalesce("copies", F.lit(0))
    size = F.conv(F.hex(F.substring("container", -4, 4)), 16, 10).cast("long") if depth else F.lit(0)
    return heads.join(sums, "container").select(
        F.least("conv_id", "least").alias("conv_id"), F.lit(depth).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        n.alias("n_convs"), "n_children", "n_leaves", (F.col("saved") + (n - 1) * size).alias("saved_bytes"),
        F.when(F.col("copies").isNotNull(), F.md5("container")).alias("sequence"),
        (F.substring("container", F.lit(1), F.lit((depth - 1) * TURN)) if depth else F.lit(None).cast("binary")).alias("head"),
        F.col("container").alias("path"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken in the order of ``turn``, NULL first, and equal ones by role
    and then in a fixed order.  A NULL role or text is an empty one; repeated
    rows are repeated turns; rows without a conv_id are passed over.
    ``conversations`` may name more conv_ids, which have no turns.  Without any
    conversation there are no nodes.  A path, 20 bytes a turn, is held in one row.
    """
    every = staged(paths(turns, conversations))
    distinct = staged(every.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")))
    small, heads = _burst(distinct)
    ordered = small.repartition("container").sortWithinPartitions("container", "path")
    swept = staged(ordered.select("container", "depth", "path", "conv_id", "copies").mapInPandas(_sweep, _SWEPT))
    nodes, above = swept, []
    for depth in reversed(range(len(heads))):
        below = swept.where((F.col("depth") == depth + 1) & F.col("head").isNotNull())
        if above:
            below = below.unionByName(above[-1].drop("path"))
        above.append(staged(_head_nodes(heads[depth], below, depth)))
        nodes = nodes.unionByName(above[-1].drop("path"))
    if above:
        parents = reduce(DataFrame.unionByName, above).select(F.col("path").alias("head"), F.col("conv_id").alias("_parent"))
        parent = F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id")
        nodes = nodes.join(small_side(staged(parents)), "head", "left").withColumn("parent_conv_id", parent)
    names = [c for c in swept.columns if c != "head"]
    return Trie(nodes.select(*names), every.select("conv_id", F.md5("path").alias("sequence")))
