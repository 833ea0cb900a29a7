"""Schema-on-read access to the JSON property bag, with built-in expressions.

Text is parsed into Spark's VARIANT type once; values are then read by key
with their JSON kind checked, so a number is never mistaken for a string.
``try_parse_json`` alone tolerates text after the object, so a strict check
adds two cheap guards: the text must end in ``}``, and wrapping it in ``[ ]``
must give an array of exactly one element (which rejects ``{..}{..}``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.parse import parse_double

_OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*\z"
_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object (false for NULL)."""
    text = _col(text)
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(_OBJECT_SHAPE) & single
                      & F.try_parse_json(text).isNotNull(), F.lit(False))


def json_object(text: Column | str) -> Column:
    """The text as a VARIANT when it is exactly one JSON object, else NULL."""
    text = _col(text)
    return F.when(is_json_object(text), F.try_parse_json(text))


def field(obj: Column, key: str) -> Column:
    """Top-level value of ``key`` as a VARIANT; NULL when absent."""
    return F.try_variant_get(obj, f"$['{key}']", "variant")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT: STRING, BIGINT, DECIMAL(p,s), OBJECT<..>, VOID, ..."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL")


def string_field(obj: Column, key: str, default: str | None = "") -> Column:
    """The value of ``key`` when it is a JSON string, else ``default``."""
    value = field(obj, key)
    result = F.when(kind(value) == "STRING", F.variant_get(value, "$", "string"))
    return F.coalesce(result, F.lit(default)) if default is not None else result


def number_field(obj: Column, key: str) -> Column:
    """``key`` as a JSON number, or a string holding a decimal number; else 0.0."""
    value = field(obj, key)
    return F.coalesce(
        F.when(is_number(value), F.variant_get(value, "$", "double"))
        .when(kind(value) == "STRING", parse_double(F.variant_get(value, "$", "string"))),
        F.lit(0.0))
