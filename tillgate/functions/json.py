"""JSON text columns flattened into typed parts at the same grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(c: str, path: str = "", type: str = "variant") -> Column:
    """The text as a VARIANT, or what it holds at ``path`` (such as ``.data``) as ``type``; null unless all of it is one JSON value.

    Spark's parser ignores what follows the first value.  The text is therefore
    parsed as the first of two elements of an array, and counts only if the
    second is found where it was put.
    """
    both = f"try_parse_json(concat('[', `{c}`, ', 0]'))"
    return F.expr(f"if(try_variant_get({both}, '$[1]', 'int') = 0 and try_variant_get({both}, '$[2]', 'variant') is null, "
                  f"try_variant_get({both}, '$[0]{path}', '{type}'), null)")


def is_object(value: Column) -> Column:
    """True for a VARIANT that holds a JSON object, false for any other and for null."""
    return F.coalesce(F.startswith(F.schema_of_variant(value), F.lit("OBJECT")), F.lit(False))


def is_json_object(c: str) -> Column:
    """True when the text is a JSON object; false for other JSON, junk or null."""
    return is_object(parse_json(c))


def json_fields(c: str, fields: Sequence[str], prefix: str = "") -> list[Column]:
    """The named top-level fields of a JSON object text, as strings.

    A string value is returned as is, any other value as its JSON text; a
    missing field, a non-object or text that is not JSON gives null.
    """
    value = parse_json(c)
    return [F.when(is_object(value), F.try_variant_get(value, f"$.{f}", "string")).alias(prefix + f) for f in fields]


def stage_flatten(df, columns: dict[str, Sequence[str]]):
    """Replace each JSON column by its named parts (``<column>_<field>``) and a ``<column>_is_object`` flag."""
    out = df
    for c, fields in columns.items():
        out = out.select(*[x for x in out.columns if x != c], *json_fields(c, fields, prefix=f"{c}_"),
                         is_json_object(c).alias(f"{c}_is_object")) if c in out.columns else out
    return out
