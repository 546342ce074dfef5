"""Reading JSON text as Spark's VARIANT values.

``try_parse_json`` turns text into a VARIANT (NULL when it is not JSON), and
the helpers below read typed fields from it with the JVM's own functions, so
documents of any shape are handled without a fixed schema or Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """The JSON value that is the whole text; NULL when anything follows it.

    ``try_parse_json`` stops after the first value, so the text is read once as
    the only element of an array and once as the only field of an object.  No
    text can close both before its end.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    record = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(record.isNotNull() & F.try_variant_get(array, "$[1]", "variant").isNull(), F.try_variant_get(array, "$[0]", "variant"))


def kind(v: Column) -> Column:
    """'OBJECT', 'ARRAY', 'STRING', 'BIGINT', 'NULL', ... of a VARIANT."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z_]+)", 1)


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def string_field(v: Column, path: str) -> Column:
    """The field as text only when it is a JSON string, else NULL."""
    f = field(v, path)
    return F.when(kind(f) == "STRING", F.try_variant_get(f, "$", "string"))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v) == "OBJECT", F.lit(False))


def array_field(v: Column, path: str) -> Column:
    """The field as ARRAY<VARIANT> when it is a JSON array, else NULL."""
    return F.try_variant_get(v, path, "array<variant>")


def object_field(v: Column, path: str) -> Column:
    """The field as MAP<STRING, VARIANT> when it is a JSON object, else NULL."""
    f = field(v, path)
    return F.when(kind(f) == "OBJECT", F.try_variant_get(f, "$", "map<string,variant>"))
