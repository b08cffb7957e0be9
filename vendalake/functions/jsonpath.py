"""Column expressions over parsed JSON payloads (Spark VARIANT).

Payload mappings must tell an absent key from an explicit ``null`` and a
string ``"1500"`` from the number ``1500``; a fixed ``from_json`` schema loses
both distinctions, a VARIANT keeps them. All helpers take and return Columns,
so they stay inside whole-stage code generation.

* An absent path gives SQL NULL; a JSON ``null`` gives a VARIANT null
  (``is_variant_null``).
* ``truthy`` follows the platforms' handler semantics for ``a or b``: present
  and not null, ``""``, ``0``, ``false``, ``[]`` or ``{}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]

# White space stripped from the ends of text: ASCII white space, the
# separators 0x1c-0x1f, NEL, the no-break space and the Unicode spaces.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL unless the whole text is one JSON value.

    The parser stops after the first value and ignores what follows. So the text
    is read as the first of two array items, whose second marks the end: a digest of
    the text, which the text itself can't contain.

    A key repeated in one object keeps its last value when the session sets
    ``spark.sql.variant.allowDuplicateKeys`` (see ``vendalake.session``).
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    both = F.filter(
        F.array(F.try_variant_get(items, "$", "array<variant>")),
        lambda found: (F.size(found) == 2) & (F.try_variant_get(found[1], "$", "string") == F.md5(text)),
    )
    return F.get(F.get(both, F.lit(0)), F.lit(0))


def _quote(key: str) -> str:
    return f'["{key}"]' if "'" in key else f"['{key}']"


def path_of(*keys: str | int) -> str:
    """A VARIANT path from keys and array indices, e.g. ``$['customer']['email']``."""
    return "$" + "".join(f"[{k}]" if isinstance(k, int) else _quote(k) for k in keys)


def node(v: Column, *keys: str | int) -> Column:
    """The sub-value at the given keys (SQL NULL when absent)."""
    for i, key in enumerate(keys):
        if isinstance(key, str) and "'" in key and '"' in key:  # no path can name it
            entries = F.try_variant_get(node(v, *keys[:i]), "$", "map<string,variant>")
            return node(F.try_element_at(entries, F.lit(key)), *keys[i + 1:])
    return F.try_variant_get(v, path_of(*keys), "variant") if keys else v


def kind(x: Column) -> Column:
    """The JSON type name: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID."""
    return F.schema_of_variant(x)


def is_null(x: Column) -> Column:
    """Present and JSON null."""
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def is_object(x: Column) -> Column:
    """A JSON object; tested by a cast to the empty struct, which neither copies nor describes it."""
    return F.try_variant_get(x, "$", "struct<>").isNotNull()


def is_nonempty_object(x: Column) -> Column:
    return is_object(x) & (kind(x) != F.lit("OBJECT<>"))


def is_array(x: Column) -> Column:
    return F.coalesce(kind(x).startswith("ARRAY"), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(kind(x) == F.lit("STRING"), F.lit(False))


def is_number(x: Column) -> Column:
    k = kind(x)
    return F.coalesce(k.isin(NUMERIC_KINDS) | k.startswith("DECIMAL"), F.lit(False))


def is_boolean(x: Column) -> Column:
    return F.coalesce(kind(x) == F.lit("BOOLEAN"), F.lit(False))


def text(x: Column) -> Column:
    """The value as text: strings as they are, other values as JSON text; NULL for absent or null."""
    return F.try_variant_get(x, "$", "string")


def array_len(x: Column) -> Column:
    """Number of elements when ``x`` is an array, else NULL."""
    return F.array_size(F.try_variant_get(x, "$", "array<variant>"))


def truthy(x: Column) -> Column:
    """Handler truthiness: present and not null, "", 0, false, [] or {}; never NULL."""
    return F.coalesce(
        F.when(x.isNull() | is_null(x), F.lit(False))
        .when(is_string(x), text(x) != F.lit(""))
        .when(is_boolean(x), F.try_variant_get(x, "$", "boolean"))
        .when(is_number(x), F.try_variant_get(x, "$", "double") != F.lit(0.0))
        .when(is_array(x), F.coalesce(array_len(x), F.lit(0)) > 0)
        .when(is_object(x), kind(x) != F.lit("OBJECT<>"))
        .otherwise(F.lit(True)),
        F.lit(False),
    )


def truthy_of(x: Column, k: Column) -> Column:
    """``truthy`` given the value's already computed JSON type ``k`` (cheaper in wide projections)."""
    return F.coalesce(
        F.when(x.isNull() | (k == "VOID"), F.lit(False))
        .when(k == "STRING", text(x) != F.lit(""))
        .when(k == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        .when(k.isin(NUMERIC_KINDS) | k.startswith("DECIMAL"), F.try_variant_get(x, "$", "double") != 0)
        .when(k.startswith("ARRAY"), F.coalesce(array_len(x), F.lit(0)) > 0)
        .when(k.startswith("OBJECT"), k != F.lit("OBJECT<>"))
        .otherwise(F.lit(True)),
        F.lit(False),
    )


def first_truthy(*xs: Column) -> Column:
    """``a or b or ... or z``: the first truthy value, else the last one as it is."""
    *head, last = xs
    return F.coalesce(*[F.when(truthy(x), x) for x in head], last)


def bad_block(x: Column) -> Column:
    """A block that is present but null or not an object (dereferencing it would fail)."""
    return x.isNotNull() & ~is_object(x)


def strip(value: Column) -> Column:
    """Remove leading and trailing white space, tabs, line breaks and no-break spaces."""
    return F.btrim(value, F.lit(WHITESPACE))
