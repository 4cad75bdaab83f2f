"""Column builders for notification payloads: decode, parse against a fixed schema, classify.

A payload is accepted when its bytes are valid UTF-8 holding one JSON object whose field "id" is
an integer literal within signed 64 bits. Everything runs as JVM expressions: one strict
`from_json` per message, and a second, syntax-only parse only for the few messages whose typed
parse failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "id BIGINT, client_id BIGINT, _corrupt STRING"
SYNTAX_SCHEMA = "_corrupt STRING"

# Strict JSON: no single quotes, no NaN/Infinity, no comments; report broken input in `_corrupt`.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}

# Reasons a message is set aside, in the order they are tested.
REASON_EMPTY = "empty"
REASON_NOT_JSON = "not_json"
REASON_BAD_ID = "bad_id"


def raw_text(value: Column) -> Column:
    """The payload bytes reinterpreted as a string, without validation."""
    return value.cast("string")


def decoded_text(value: Column) -> Column:
    """The payload decoded as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw_text(value))


def is_blank(value: Column) -> Column:
    """NULL, zero bytes or only JSON white space."""
    return value.isNull() | raw_text(value).rlike(r"^[ \t\r\n]*$")


def parsed_payload(text: Column) -> Column:
    """Struct<id, client_id, _corrupt> from a strict parse; fields that fail their type are NULL."""
    return F.from_json(text, PAYLOAD_SCHEMA, STRICT_JSON)


def is_json_object(text: Column, parsed: Column) -> Column:
    """Whether `text` is syntactically one JSON object.

    The typed parse also flags a field of the wrong type, so only then is the text parsed a
    second time with a schema that cannot fail on types. The last non-blank character must
    close the object, and no other value may stand before it.
    """
    syntax_ok = F.when(
        parsed["_corrupt"].isNull(), F.lit(True)
    ).otherwise(F.from_json(text, SYNTAX_SCHEMA, STRICT_JSON)["_corrupt"].isNull())
    return parsed.isNotNull() & syntax_ok & text.rlike(r"\}[ \t\r\n]*$") & is_single_value(text)


def is_single_value(text: Column) -> Column:
    """Whether nothing but white space follows the first JSON value of `text`.

    The parser stops after one value. Only a text with more than one closing brace can hide
    another one, and is parsed again as the sole element of an array.
    """
    braces = F.length(text) - F.length(F.translate(text, "}", ""))
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(braces > 1, F.coalesce(F.size(alone) == 1, F.lit(False))).otherwise(F.lit(True))


def with_classification(df: DataFrame, value: str = "value") -> DataFrame:
    """`df` plus `_id`, `_client_id` and `_reason` (NULL when accepted) for its payload column.

    The payload is parsed in its own projection, so the optimizer keeps one `from_json` per row
    instead of inlining the parse into every expression that reads a field of it.
    """
    text = raw_text(F.col(value))
    parsed = df.select(
        "*",
        parsed_payload(text).alias("_parsed"),
        F.is_valid_utf8(text).alias("_utf8"),
        is_blank(F.col(value)).alias("_blank"),
    )
    p = F.col("_parsed")
    syntax_ok = F.when(p["_corrupt"].isNull(), F.lit(True)).otherwise(
        F.from_json(text, SYNTAX_SCHEMA, STRICT_JSON)["_corrupt"].isNull()
    )
    is_object = F.col("_utf8") & p.isNotNull() & syntax_ok & text.rlike(r"\}[ \t\r\n]*$") & is_single_value(text)
    reason = (
        F.when(F.col("_blank"), F.lit(REASON_EMPTY))
        .when(~is_object, F.lit(REASON_NOT_JSON))
        .when(p["id"].isNull(), F.lit(REASON_BAD_ID))
    )
    staged = parsed.withColumn("_reason", reason)
    accepted = F.col("_reason").isNull()
    return staged.select(
        *[c for c in df.columns],
        F.when(accepted, p["id"]).alias("_id"),
        F.when(accepted, p["client_id"]).alias("_client_id"),
        "_reason",
    )


def top_level_fields(value: Column) -> Column:
    """Distinct top-level field names of a valid JSON object payload, else NULL."""
    text = raw_text(value)
    parsed = parsed_payload(text)
    ok = (~is_blank(value)) & F.is_valid_utf8(text) & is_json_object(text, parsed)
    return F.when(ok, F.array_distinct(F.json_object_keys(text)))


def canonical_payload(id_col: Column, client_col: Column) -> Column:
    """UTF-8 JSON bytes of {"id": .., "client_id": ..}, writing a NULL client as null."""
    body = F.to_json(
        F.struct(id_col.cast("bigint").alias("id"), client_col.cast("bigint").alias("client_id")),
        {"ignoreNullFields": "false"},
    )
    return F.encode(body, "UTF-8")


def client_key(client_col: Column) -> Column:
    """Message key: the client id in decimal as UTF-8 bytes, NULL when there is no client."""
    return F.encode(client_col.cast("bigint").cast("string"), "UTF-8")
