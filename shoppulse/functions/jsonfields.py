"""JSON checks and field access on message text, via Spark's VARIANT type.

A message is parsed once with ``try_parse_json``; fields and their JSON kinds are then read
from the variant, all inside the JVM and whole-stage code generation.

Spark's parser stops after the first JSON value of a text and ignores what follows. So the text is
parsed as the only element of an array, where anything after it shows.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A JSON object is the only JSON text whose first non-blank character is '{'.
_OBJECT_START = r"^[ \t\r\n]*\{"


def parse_variant(text: Column) -> Column:
    """The text as the element of a JSON array, or null when that does not parse.

    Of a key that an object repeats, the last value counts; the session setting for that is read
    when the expression is made.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_json_text(text: Column, variant: Column) -> Column:
    """True when the text is exactly one JSON value."""
    # Only a text with a closing bracket of its own can end the array early.
    balanced = ~F.contains(text, F.lit("]")) | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    alone = F.variant_get(variant, "$[0]", "variant").isNotNull() & F.variant_get(variant, "$[1]", "variant").isNull()
    return F.coalesce(alone & balanced, F.lit(False))


def is_object_text(text: Column, variant: Column) -> Column:
    """True when the text is one JSON object (not an array, string or number) and nothing else."""
    return F.coalesce(F.regexp_like(text, F.lit(_OBJECT_START)), F.lit(False)) & is_json_text(text, variant)


def field_kind(variant: Column, key: str) -> Column:
    """JSON kind of a top-level key: 'STRING', 'BIGINT', 'VOID' (null), 'OBJECT<...>', ...

    Null when the key is absent.
    """
    return F.schema_of_variant(F.variant_get(variant, f"$[0].{key}", "variant"))


def field_text(variant: Column, key: str) -> Column:
    """A top-level key as text: strings as given, numbers as their digits, null when absent."""
    return F.try_variant_get(variant, f"$[0].{key}", "string")


def field_long(variant: Column, key: str) -> Column:
    return F.try_variant_get(variant, f"$[0].{key}", "bigint")
