"""Column expressions for reading JSON payloads held as VARIANT.

Payloads are parsed once into Spark's VARIANT type and navigated with
``try_variant_get``.  Typed ``from_json`` is avoided on purpose: it turns a
whole array into NULL when one element has an unexpected type (flags written
as ``1``/``0``, a stray scalar among schedule rules), while VARIANT keeps every
element and lets each one be judged on its own.

Every function here takes and returns ``Column`` objects, so the same
helpers work in ``select`` lists and inside higher-order-function lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANT_ARRAY = "array<variant>"
VARIANT_MAP = "map<string,variant>"

# JSON texts (as printed by to_json) that JavaScript treats as false: null,
# false, the empty string and every spelling of the number zero.
FALSY_JSON = r'^(null|false|""|-?0+(\.0+)?([eE][+-]?[0-9]+)?)\z'


def text_mark(text: Column) -> Column:
    """A value that only this text has, to follow it in :func:`wrap_and_parse`."""
    return F.xxhash64(text).cast("string")


def wrap_and_parse(text: Column) -> Column:
    """Parse ``[text,"mark"]``: the first half of a strict parse (see :func:`unwrap`)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), text_mark(text), F.lit('"]')))


def unwrap(wrapped: Column, mark: Column) -> Column:
    """The payload of a :func:`wrap_and_parse` result, or NULL unless the text was exactly one value.

    Spark's parser rejects malformed text and objects that repeat a member
    name, but stops reading after the first complete value, so
    ``{"a":1} {"b":2}`` or ``{"a":1}]`` would parse.  Here the mark must come
    second: text that ends early, or holds more values, keeps it from there.
    """
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    second = F.try_variant_get(wrapped, "$[1]", "string")
    return F.when(second == mark, first)


def parse_strict(text: Column) -> Column:
    """Parse JSON text into a VARIANT, or NULL when it is not exactly one valid JSON value.

    Inside a conditional expression Spark may evaluate the parse twice; plans
    that parse large payloads use :func:`hoursync.sources.feeds.parsed`,
    which materialises the parse in its own projection first.
    """
    return unwrap(wrap_and_parse(text), text_mark(text))


def starts_object(text: Column) -> Column:
    """True when the first non-blank character of the text opens a JSON object."""
    return text.rlike(r"^\s*\{")


def path(*members: str | int) -> str:
    """Build a variant path; member names are quoted so any name is allowed."""
    parts = ["$"]
    for m in members:
        if isinstance(m, int):
            parts.append(f"[{m}]")
        else:
            parts.append("['" + m.replace("\\", "\\\\").replace("'", "\\'") + "']")
    return "".join(parts)


def member(v: Column, *members: str | int) -> Column:
    """The JSON value at a member path, as VARIANT; SQL NULL when a step is missing."""
    return F.try_variant_get(v, path(*members), "variant")


def json_array(v: Column, *members: str | int) -> Column:
    """The array at a member path as ``array<variant>``; NULL unless it is an array."""
    return F.try_variant_get(v, path(*members), VARIANT_ARRAY)


def json_object(v: Column, *members: str | int) -> Column:
    """The object at a member path as ``map<string,variant>``; NULL unless an object."""
    return F.try_variant_get(v, path(*members), VARIANT_MAP)


def is_container(x: Column) -> Column:
    """True when a VARIANT holds an object or an array."""
    first = F.substring(F.to_json(x), 1, 1)
    return first.isin("{", "[")


def scalar_text(v: Column, *members: str | int) -> Column:
    """Scalar text of the value at a path.

    A string gives its content, a number or boolean its JSON text.  Missing
    members, JSON null, objects and arrays give NULL, as does a path into a
    value that is not an object.
    """
    x = member(v, *members) if members else v
    return F.when(~is_container(x), F.try_variant_get(x, "$", "string"))


def truthy(x: Column) -> Column:
    """JavaScript truthiness of a VARIANT value; never NULL.

    Missing (SQL NULL), ``null``, ``false``, zero and ``""`` are false;
    everything else is true, including ``"0"``, ``"false"``, ``[]`` and ``{}``.
    """
    j = F.to_json(x)
    return F.coalesce(~j.rlike(FALSY_JSON), F.lit(False))


def is_string(x: Column) -> Column:
    """True when a VARIANT holds a JSON string."""
    return F.coalesce(F.schema_of_variant(x) == F.lit("STRING"), F.lit(False))


def is_json_null(x: Column) -> Column:
    """True when a VARIANT holds JSON null (which is not SQL NULL)."""
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def empty_array(element_type: str) -> Column:
    """A typed empty array literal."""
    return F.array().cast(f"array<{element_type}>")
