"""Decode the JSON payload of storage notifications into typed columns.

A payload counts only when it is exactly one JSON object: null, empty,
truncated or trailing text, arrays, scalars and ``null`` all decode to a
payload whose every value is null. Values keep their JSON type:

* strings (``bucket``, ``name``, ``contentType``) are taken only from JSON
  strings, with escapes decoded;
* integers come from JSON integers or from strings of decimal digits;
* times come from RFC 3339 strings in UTC (``Z`` or ``+00:00``, up to six
  fraction digits).

Anything else gives null. Parsing uses Spark's VARIANT type, so each
payload is parsed once, in the JVM, and fields are read from the binary
encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD = "_payload"

RFC3339_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)\z"
DECIMAL_INTEGER = r"^-?[0-9]+\z"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_object(data: Column) -> Column:
    """VARIANT of the payload when it is exactly one JSON object, else null.

    ``try_parse_json`` ignores text after the first value. So the payload is
    parsed as the first element of an array whose second is the payload's hash,
    which comes second only if the payload is one whole value.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), data, F.lit(","), F.xxhash64(data).cast("string"), F.lit("]")))
    whole = F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(data)
    value = F.try_variant_get(pair, "$[0]", "variant")
    return F.when(whole & F.schema_of_variant(value).startswith("OBJECT<"), value)


def _field(payload: Column, key: str) -> Column:
    return F.variant_get(payload, f"$.{key}", "variant")


def _type(value: Column) -> Column:
    return F.schema_of_variant(value)


def string_value(payload: Column, key: str) -> Column:
    """The key's value when it is a JSON string, else null."""
    value = _field(payload, key)
    return F.when(_type(value) == "STRING", F.variant_get(value, "$", "string"))


def json_text(payload: Column, key: str) -> Column:
    """A string value as it is; any other non-null value as its JSON text."""
    value = _field(payload, key)
    kind = _type(value)
    return (
        F.when(kind == "STRING", F.variant_get(value, "$", "string"))
        .when(kind.isNotNull() & (kind != "VOID"), F.to_json(value))
    )


def utc_time_text(payload: Column, key: str) -> Column:
    """The key's string when it is an RFC 3339 UTC time, else null."""
    text = string_value(payload, key)
    return F.when(text.rlike(RFC3339_UTC), text)


def print_utc_seconds(rfc3339: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a validated RFC 3339 UTC string.

    The digits are taken from the text itself, so the result does not
    depend on the session time zone; an impossible date gives null.
    """
    valid = rfc3339.try_cast("timestamp").isNotNull()
    return F.when(
        valid,
        F.concat(F.substring(rfc3339, 1, 10), F.lit(" "), F.substring(rfc3339, 12, 8)),
    )


def with_payload(df: DataFrame, data: str = "data") -> DataFrame:
    """Add the parsed payload as the hidden column ``_payload``."""
    return df.withColumn(PAYLOAD, parse_object(F.col(data)))


# Typed payload columns: (output name, JSON key, kind).
PAYLOAD_FIELDS = (
    ("bucket", "bucket", "string"),
    ("name", "name", "string"),
    ("generation", "generation", "integer"),
    ("metageneration", "metageneration", "integer"),
    ("content_type", "contentType", "string"),
    ("size", "size", "integer"),
    ("time_created", "timeCreated", "time"),
    ("updated", "updated", "time"),
)


def _typed(value: Column, kind: Column, text: Column, how: str) -> Column:
    """A variant ``value`` with its type name ``kind`` and string form ``text``, as ``how``."""
    if how == "string":
        return F.when(kind == "STRING", text)
    if how == "integer":
        # JSON integers parse to the integer types; a number written with a
        # fraction or an exponent (even 5.0) parses to a decimal or double and
        # is not an integer here, nor is one beyond the BIGINT range.
        return (
            F.when(kind.isin(*INTEGER_TYPES), F.variant_get(value, "$", "bigint"))
            .when((kind == "STRING") & text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))
        )
    if how == "time":
        return F.when((kind == "STRING") & text.rlike(RFC3339_UTC), text).try_cast("timestamp")
    raise ValueError(how)


def decode_payload(df: DataFrame, keep: list[str], data: str = "data") -> DataFrame:
    """``keep`` columns plus the typed payload columns of ``data``.

    Each step is its own projection, so the payload is parsed once and each
    field's value and type are read once per row.
    """
    # The optimizer would copy the parsing into every filter on a payload column. It
    # moves no filter past a value that depends on the partition, so this condition, which
    # is always true, keeps the parsing in one place.
    parsed = df.select(*keep, F.when(F.spark_partition_id() >= 0, parse_object(F.col(data))).alias(PAYLOAD))
    fields = [_field(F.col(PAYLOAD), key).alias(f"_v{i}") for i, (_, key, _) in enumerate(PAYLOAD_FIELDS)]
    values = parsed.select(*keep, *fields)
    indexes = range(len(PAYLOAD_FIELDS))
    described = values.select(
        *keep,
        *[F.col(f"_v{i}") for i in indexes],
        *[_type(F.col(f"_v{i}")).alias(f"_k{i}") for i in indexes],
        *[F.try_variant_get(F.col(f"_v{i}"), "$", "string").alias(f"_s{i}") for i in indexes],
    )
    return described.select(
        *keep,
        *[
            _typed(F.col(f"_v{i}"), F.col(f"_k{i}"), F.col(f"_s{i}"), how).alias(name)
            for i, (name, _, how) in enumerate(PAYLOAD_FIELDS)
        ],
    )
