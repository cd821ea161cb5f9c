"""The inventory of payloads against a recursive walk in plain Python."""

from __future__ import annotations

import os

import model
import pytest
from helpers import feed

from hoursync import jobs


def walk(value, path, generated):
    """Every (path, type) at or below a value."""
    if isinstance(value, dict):
        yield path, "object"
        for name, member in value.items():
            yield from walk(member, f"{path}.{'*' if path == generated else name}", generated)
    elif isinstance(value, list):
        yield path, "array"
        for element in value:
            yield from walk(element, f"{path}[*]", generated)
    else:
        yield path, {str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")


def expected(rows, side):
    out = {}
    for text, at in rows:
        value = model.parse(text)
        for key in set(walk(value, "$", "$.data.menus" if side == "menu" else None)) if value is not model.MISSING else ():
            n, first, last = out.get((side, *key), (0, at, at))
            out[(side, *key)] = (n + 1, min(first, at), max(last, at))
    return {(*k, *v) for k, v in out.items()}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_inventory_matches_a_walk(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    wanted = set()
    for side in ("menu", "rule"):
        rows = [tuple(r) for r in spark.read.parquet(f"{tables}/{side}_feed.parquet").select("response", "fetched_at").collect()]
        wanted |= expected(rows, side)
    found = [tuple(r) for r in jobs.payload_shape_profile(spark, tables).collect()]
    assert set(found) == wanted and len(found) == len(wanted)
