"""Orders rows along a Hilbert curve over several columns and cuts the order into shards.

Rows that are close on the curve are close in every dimension.  Each shard, and
each file in it, so covers a small range of all of them at once, and a reader
that filters on any of them can skip most files by their column statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.llm.common import free_name, numbered, small_side, staged

#: Bits for each dimension: 32 steps.
BITS = 5


def _zero() -> Column:
    return F.lit(0).cast("long")


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def hilbert_index(dimensions: Sequence[Column], bits: int = BITS) -> Column:
    """The place on the Hilbert curve of a point with whole coordinates below 2^``bits``.

    From the highest bit down, the lower bits of the point are turned or
    mirrored as the curve runs in the cell that the bit selects; the Gray code
    of the remaining bits, read across the dimensions, is the index.
    """
    n = len(dimensions)

    def turn(point: Column, step: Column) -> Column:
        mask, axis = step["bit"] - 1, step["axis"]
        far = F.get(point, axis).bitwiseAND(step["bit"]) != 0
        swap = F.when(far, mask).otherwise(F.get(point, F.lit(0)).bitwiseXOR(F.get(point, axis)).bitwiseAND(mask))
        return _named(
            swap,
            lambda s: F.transform(
                point, lambda v, i: F.when((i == 0) | ((i == axis) & ~far), v.bitwiseXOR(s)).otherwise(v)
            ),
        )

    steps = F.array(*[
        F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(axis).alias("axis"))
        for b in range(bits - 1, 0, -1)
        for axis in range(n)
    ])

    def gray(point: Column) -> Column:
        return F.transform(
            point,
            lambda _, i: F.aggregate(F.slice(point, F.lit(1), i + 1), _zero(), lambda a, v: a.bitwiseXOR(v)),
        )

    def flip(point: Column) -> Column:
        last, out = F.get(point, F.lit(n - 1)), _zero()
        for b in range(bits - 1, 0, -1):
            out = out.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(_zero()))
        return out

    def across(point: Column, flipped: Column) -> Column:
        index = _zero()
        for axis in range(n):
            value = F.get(point, F.lit(axis)).bitwiseXOR(flipped)
            for b in range(bits):
                index = index + F.shiftright(value, b).bitwiseAND(F.lit(1)) * F.lit(1 << (b * n + n - 1 - axis))
        return index

    point = F.aggregate(steps, F.array(*[d.cast("long") for d in dimensions]), turn)
    return _named(point, lambda p: _named(gray(p), lambda g: _named(flip(g), lambda f: across(g, f))))


def _with_steps(df: DataFrame, column: str, name: str, bits: int) -> DataFrame:
    """``df`` with the column's step, of 2^``bits``, in the new column ``name``; NULL is on the first.

    Numbers are cut at their quantiles.  Other values are ranked among the
    distinct values, so that equal values share a step and order is kept.
    """
    steps = 1 << bits
    if dict(df.dtypes)[column] in ("int", "bigint", "double", "float", "smallint", "tinyint"):
        cuts = [i / steps for i in range(1, steps)]
        bounds = df.agg(F.percentile_approx(column, cuts)).first()[0] or []
        below = F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(column)) if bounds else F.array()
        return df.withColumn(name, F.when(F.col(column).isNull(), 0).otherwise(F.size(below)))
    values = staged(df.select(column).where(F.col(column).isNotNull()).distinct())
    at = free_name(values, "at")
    ranked = numbered(values, [column], at).select(column, F.floor(F.col(at) * steps / max(values.count(), 1)).alias(name))
    return df.join(small_side(staged(ranked)), column, "left").fillna(0, [name])


def shard_rows(df: DataFrame, by: Sequence[str], shards: int, bits: int = BITS) -> DataFrame:
    """``df`` with its ``shard``, from 0, and ``slot`` in it, from 0, along the curve over ``by``.

    Shards hold equal numbers of rows, at most one apart.  Every row gets a
    place of its own, equal rows too; with fewer rows than shards some stay
    empty.  All columns pass through, so keep to those that are needed; columns
    named ``shard`` or ``slot`` are replaced.
    """
    rows = staged(df)
    total = rows.count()
    steps = []
    for column in by:
        steps.append(free_name(rows, f"{column}_step"))
        rows = _with_steps(rows, column, steps[-1], bits)
    curve, at = free_name(rows, "curve"), free_name(rows, "at")
    placed = numbered(rows.withColumn(curve, hilbert_index([F.col(s) for s in steps], bits)), [curve, *by], at)
    shard = F.expr(f"{at} * {shards} div {max(total, 1)}")
    first = F.call_function("div", shard * total + (shards - 1), F.lit(shards).cast("long"))
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, shard.cast("int").alias("shard"), (F.col(at) - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded rows as one Parquet folder for each shard, rows in slot order within files.

    Runs of slots are dealt to as many tasks as the session's shuffle
    partitions, so a shard may be any size.
    """
    order = ["shard", "slot"]
    sharded.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(path)
