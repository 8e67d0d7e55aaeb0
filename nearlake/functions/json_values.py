"""Strict, typed accessors for untrusted JSON files, built on Spark's VARIANT type.

Spark's casts are lenient: they coerce ``"1"`` to a number and ``1`` to a string. Manifest
validation must distinguish the two, so these getters return null on a JSON type mismatch.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    map_keys,
    regexp_extract_all,
    sha2,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from nearlake.functions.batches import ColumnLike, column
from nearlake.functions.expressions import null_as_false

# Matches a string, an unquoted literal or number, or one structural character.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[^"{}\[\],:]++|.'
# Integers of up to 15 digits are exact as doubles; longer ones are compared as text.
_NUMBER = r"^-?([0-9]{1,15}$|[0-9]+[.E])"


def parse_json_file(payload: ColumnLike) -> Column:
    """Parse a file's bytes as exactly one JSON value, returning null if they are invalid.

    Spark's parser ignores content after the first value. To reject it, the text is wrapped in an
    array followed by its own hash as a sentinel, which must parse as the second element.

    For duplicate object keys, the last value wins. Spark only exposes this as a session-level
    config, which this function enables as a side effect.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = try_validate_utf8(column(payload).cast("string"))
    sentinel = sha2(payload, 256)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return transform(
        array(json_list(wrapped)),
        lambda items: when(json_string(get(items, 1)) == sentinel, get(items, 0)),
    )[0]


def _path(keys: tuple[str, ...]) -> str:
    return "$" + "".join(f"['{key}']" for key in keys)


def json_member(value: ColumnLike, *keys: str) -> Column:
    """Return the value at the nested path `keys`; the result is SQL null only if it is missing."""
    return try_variant_get(value, _path(keys), "variant")


def json_text(value: ColumnLike, *keys: str) -> Column:
    """Serialize a member as compact JSON with sorted keys."""
    return to_json(json_member(value, *keys))


def json_string(value: ColumnLike, *keys: str) -> Column:
    is_string = json_text(value, *keys).startswith('"')
    return when(is_string, try_variant_get(value, _path(keys), "string"))


def json_number(value: ColumnLike, *keys: str) -> Column:
    return json_text(value, *keys).try_cast("decimal(38, 18)")


def json_integer(value: ColumnLike, *keys: str) -> Column:
    """Return an integral JSON number as a bigint, regardless of its notation."""
    number = json_number(value, *keys)
    return when(number % 1 == 0, number.try_cast("bigint"))


def json_list(value: ColumnLike, *keys: str) -> Column:
    return try_variant_get(value, _path(keys), "array<variant>")


def json_keys(value: ColumnLike, *keys: str) -> Column:
    """Return the keys of a JSON object."""
    return map_keys(try_variant_get(value, _path(keys), "map<string, variant>"))


def json_equals(left: Column, right: Column) -> Column:
    """Return whether two `json_text` results are non-null and equal; ``1e2`` equals ``100``."""

    def normalize_tokens(text: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(_TOKEN), 0),
            lambda token: when(
                token.rlike(_NUMBER), (token.try_cast("double") + 0.0).cast("string")
            ).otherwise(token),
        )

    return null_as_false(
        (left == right) | (normalize_tokens(left) == normalize_tokens(right))
    )
