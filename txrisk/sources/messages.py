"""Encode and decode the topic's JSON messages. All functions support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    sha2,
    struct,
    substr,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from txrisk.functions.numbers import parse_decimal
from txrisk.functions.structs import with_pushdown_barrier, explode_variants
from txrisk.functions.times import parse_event_time
from txrisk.operators.cleaning import validate
from txrisk.schemas import BALANCES, MONEY_COLUMNS, TEXT, build_schema

# Columns in the message payload, and their JSON field names where these differ.
MESSAGE_COLUMNS = (
    "transaction_id",
    "event_time",
    "tx_type",
    "amount",
    "sender_id",
    "receiver_id",
    *BALANCES,
    "is_fraud",
    "fraud_pattern",
    "feed_source",
)
_JSON_FIELD_NAMES = {
    "event_time": "timestamp",
    "tx_type": "type",
    "feed_source": "source",
}

# Fields are read as strings so that a type mismatch in one doesn't affect the others. Two are read as
# variants to preserve what a string would lose: a number's exact digits and whether a value was quoted.
MESSAGE_SCHEMA = build_schema(
    build_schema(
        **{_JSON_FIELD_NAMES.get(name, name): TEXT for name in MESSAGE_COLUMNS}
    ),
    timestamp=VariantType(),
    is_fraud=VariantType(),
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_VARIANT_FIELDS = ("timestamp", "is_fraud")
_TEXT_FIELDS = [
    name
    for name in MESSAGE_SCHEMA.names
    if name not in (*_VARIANT_FIELDS, *MONEY_COLUMNS)
]

# Matches a line that may be, or contain, a number reformatted by the parser.
_REWRITTEN_NUMBER_REGEX = r'(?m)^([\[{]|"?-?Infinity|0$|-?[0-9]++\.)'
# In valid JSON, captures the text before the next unquoted number, and then that number.
_NEXT_NUMBER_REGEX = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def encode_messages(
    transfers_df: DataFrame, columns: Sequence[str] = MESSAGE_COLUMNS
) -> DataFrame:
    """Add ``msg_value`` and ``msg_key``. Keying by sender keeps each account's transfers in order."""
    payload = struct(
        *[col(name).alias(_JSON_FIELD_NAMES.get(name, name)) for name in columns]
    )
    return transfers_df.withColumns(
        {
            "msg_key": nullif("sender_id", lit("")),
            "msg_value": to_json(payload, {"ignoreNullFields": "false"}),
        }
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Parse ``msg_value`` into typed columns, setting ``is_corrupt`` if it is not a single strict JSON object."""
    body, label = col("_body"), col("_label")
    fields = {name: body[_JSON_FIELD_NAMES.get(name, name)] for name in MESSAGE_COLUMNS}
    fields |= {name: parse_decimal(fields[name]) for name in MONEY_COLUMNS} | {
        "event_time": parse_event_time(col("_time")),
        "is_fraud": when(label.isin("true", "false"), label == "true"),
    }
    # Subexpression elimination doesn't apply inside a generator, so convert the variants to strings beforehand.
    variant_strings = {
        "_time": body["timestamp"].cast("string"),
        "_label": to_json(body["is_fraud"]),
    }
    typed_columns = explode_variants([{"is_corrupt": body.isNull()} | fields])
    return (
        _with_parsed_body(messages_df)
        .withColumns(variant_strings)
        .select(*messages_df.columns, typed_columns)
    )


def decode_and_validate_messages(messages_df: DataFrame) -> DataFrame:
    """Decode and validate messages, setting ``reject_reason`` to ``corrupt`` for those that cannot be decoded."""
    reject_reason = when(col("is_corrupt"), "corrupt").otherwise(col("reject_reason"))
    return validate(decode_messages(messages_df)).withColumn(
        "reject_reason", reject_reason
    )


def with_archive_line(messages_df: DataFrame) -> DataFrame:
    """Add ``json_line``: the message as single-line JSON with its topic position, or null if it is corrupt.

    The position is spliced into the raw JSON to preserve unknown fields and the original formatting of values.
    Raw line breaks are safe to replace because strict JSON allows them only as whitespace.
    """
    position = struct(
        *[
            col(name).alias(f"_{name}")
            for name in ("seq", "kafka_partition", "kafka_offset")
        ]
    )
    single_line_json = btrim(translate("msg_value", "\r\n\t", "   "))
    json_prefix = rtrim(left(single_line_json, length(single_line_json) - 1))
    separator = when(json_prefix == "{", "").otherwise(",")
    line = concat(json_prefix, separator, substr(to_json(position), lit(2)))
    return _with_parsed_body(messages_df).select(
        *messages_df.columns, when(col("_body").isNotNull(), line).alias("json_line")
    )


def _with_parsed_body(messages_df: DataFrame) -> DataFrame:
    """Add ``_body``, the parsed struct, or null if parsing fails. Only edge cases are parsed more than once."""
    raw_json = col("msg_value")
    body = col("_body")
    messages_df = messages_df.withColumn(
        "_body", with_pushdown_barrier(_parse_strict_json(raw_json, MESSAGE_SCHEMA))
    )

    # Variants can't represent some JSON, such as duplicate keys. Parse each separately so that only that field is lost.
    def with_variant_fields(parsed: Column) -> Column:
        for name in _VARIANT_FIELDS:
            parsed = parsed.withField(
                name,
                from_json(
                    raw_json,
                    build_schema(**{name: VariantType()}),
                    _STRICT_JSON_OPTIONS,
                )[name],
            )
        return parsed

    fallback_body = _evaluate_once(
        _parse_strict_json(
            raw_json,
            build_schema(MESSAGE_SCHEMA, **dict.fromkeys(_VARIANT_FIELDS, TEXT)),
        ),
        with_variant_fields,
    )
    messages_df = messages_df.withColumn(
        "_body", with_pushdown_barrier(coalesce(body, fallback_body))
    )
    may_be_rounded = concat_ws("\n", *[body[name] for name in _TEXT_FIELDS]).rlike(
        _REWRITTEN_NUMBER_REGEX
    )
    restored_body = when(
        may_be_rounded, _restore_numeric_literals(body, raw_json)
    ).otherwise(body)
    return messages_df.withColumn("_body", with_pushdown_barrier(restored_body))


def _parse_strict_json(raw_json: Column, schema: StructType) -> Column:
    """Parse ``raw_json`` into a struct, or null unless it is exactly one strict JSON object matching ``schema``.

    ``from_json`` ignores trailing content after the first value. To detect it, the message is wrapped in an
    array and followed by its checksum, which is parsed as the second item only if there is no trailing content.
    """
    checksum = xxhash64(raw_json).cast("string")
    envelope = concat(
        lit('{"items":['), raw_json, lit(',{"transaction_id":"'), checksum, lit('"}]}')
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = parsed["error"].isNull() & (
            get(parsed["items"], 1)["transaction_id"] == checksum
        )
        return when(is_valid, get(parsed["items"], 0))

    return _evaluate_once(
        from_json(
            envelope,
            build_schema(items=ArrayType(schema), error=TEXT),
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_envelope,
    )


def _restore_numeric_literals(body: Column, raw_json: Column) -> Column:
    """Return ``body`` with the numbers in its string fields restored to their original literals in ``raw_json``.

    The parser converts these numbers via a double, so distinct IDs could collide. To avoid this, they are quoted
    and wrapped in sentinels that no message contains; the quotes and sentinels are stripped after parsing.
    """
    sentinel = sha2(raw_json, 256)
    start_sentinel = concat(sentinel, lit("<"))
    end_sentinel = concat(lit(">"), sentinel)
    quoted_json = regexp_replace(
        raw_json,
        _NEXT_NUMBER_REGEX,
        concat(lit('$1"'), start_sentinel, lit("$2"), end_sentinel, lit('"')),
    )
    sentinel_regex = concat(
        lit('"?'), start_sentinel, lit("|"), end_sentinel, lit('"?')
    )

    def strip_sentinels(parsed: Column) -> Column:
        restored_fields = {
            name: regexp_replace(parsed[name], sentinel_regex, "")
            for name in _TEXT_FIELDS
        }
        return struct(
            *[
                restored_fields.get(name, body[name]).alias(name)
                for name in MESSAGE_SCHEMA.names
            ]
        )

    return _evaluate_once(
        from_json(quoted_json, build_schema(**dict.fromkeys(_TEXT_FIELDS, TEXT))),
        strip_sentinels,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]
