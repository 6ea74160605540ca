"""Parse binary message payloads that are expected to contain a single UTF-8 JSON object."""

import json
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from weirwatch.functions.columns import with_expensive_columns
from weirwatch.session import repartition_if_small

STRING_TAG = "s"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
# Spark converts a JSON number to a double even when it is read as a string. This matches numbers that
# may not round-trip: all except short ones with no exponent or redundant zero.
_LOSSY_NUMBER_PATTERN = (
    r"(?!(?:0|-?[1-9]\d{0,17}|-?[1-9]\d{0,5}\.(?:0|\d{0,5}[1-9])|-?0\.(?:0|\d{0,2}[1-9]))[^\d.eE])"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}\]])"
)
_VALUE_PREFIX_PATTERN = r"[:,\[]\s*+"
# Lossy numbers are parsed as strings prefixed with these two Unicode noncharacters.
_NUMBER_MARKER = "\ufdd0\ufdd1"
_CHECKSUM_FIELD = "_checksum STRING"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}


def decode_payload(payload: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes.

    Spark can only replace invalid bytes, so replacement characters already in the payload are
    JSON-escaped first to distinguish them from the ones Spark inserts.
    """
    text = payload.cast("string")
    json_escape = json.dumps(_REPLACEMENT_CHARACTER).strip('"')
    escaped = F.replace(text, F.lit(_REPLACEMENT_CHARACTER), F.lit(json_escape))
    repaired = F.replace(F.make_valid_utf8(escaped), F.lit(_REPLACEMENT_CHARACTER))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def may_contain_any(payload: Column, *keywords: str) -> Column:
    """Return false only if no key or value in the payload can equal one of the plain ASCII ``keywords``.

    This substring prefilter is much cheaper than parsing. Payloads with Unicode escapes always pass,
    because an escape can encode any character.
    """
    text = payload.cast("string")
    return reduce(
        or_, (text.contains(keyword) for keyword in (*keywords, "\\u"))
    ) | ~F.is_valid_utf8(text)


def with_json_body(raw_df: DataFrame, fields: list[str]) -> DataFrame:
    """Parse the DDL ``fields`` of each ``payload`` into ``body``, which is null unless it is a single JSON object.

    String fields accept any other JSON value as text and preserve the original number formatting.
    Struct and array fields are null on a type mismatch.
    """
    return _with_body(
        raw_df, f"STRUCT<{', '.join(fields)}, {_CHECKSUM_FIELD}>", tagged=False
    )


def with_tagged_body(raw_df: DataFrame) -> DataFrame:
    """Add ``body``, a map of all top-level fields as strings, including duplicate keys.

    Every JSON string, including keys, is prefixed with ``STRING_TAG`` so that the string "1" can be
    distinguished from the number 1.
    """
    return _with_body(raw_df, "MAP<STRING, STRING>", tagged=True)


@cache
def listed_objects(field: str, schema: str) -> Column:
    """Parse the items of an ``ARRAY<STRING>`` field of ``body`` into structs, with null for non-objects.

    Items are parsed individually because one type mismatch would otherwise invalidate the whole array.
    """
    items = F.col("body")[field]
    tagged_field = STRING_TAG + field
    tagged_text = _tag_strings(_escape_numbers(decode_payload(F.col("payload"))))
    tagged_items = F.from_json(tagged_text, f"{tagged_field} ARRAY<STRING>")[
        tagged_field
    ]

    def parse_item(item: Column, tagged_item: Column) -> Column:
        fields = _unescape_numbers(
            F.from_json(_escape_numbers(item), schema), DataType.fromDDL(schema)
        )
        return F.when(tagged_item.startswith("{"), fields)

    return F.when(items.isNotNull(), F.zip_with(items, tagged_items, parse_item))


def _tag_strings(text: Column) -> Column:
    return F.regexp_replace(text, _JSON_STRING, f'"{STRING_TAG}$1')


def _escape_numbers(text: Column) -> Column:
    """Quote lossy JSON numbers as marker-prefixed strings, without affecting whether the JSON is valid."""
    lossy_value_pattern = _VALUE_PREFIX_PATTERN + _LOSSY_NUMBER_PATTERN
    next_number_pattern = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{lossy_value_pattern})[^"])*+{_VALUE_PREFIX_PATTERN})({_LOSSY_NUMBER_PATTERN})'
    quoted = F.regexp_replace(text, next_number_pattern, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(text.rlike(lossy_value_pattern), quoted).otherwise(text)


def _unescape_numbers(value: Column, data_type: DataType) -> Column:
    """Recursively restore the numbers in a value parsed from the output of :func:`_escape_numbers`."""
    if isinstance(data_type, StructType):
        fields = (
            _unescape_numbers(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _unescape_numbers(item, data_type.elementType)
        )
    return F.regexp_replace(value, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1")


def _with_body(raw_df: DataFrame, body_type: str, tagged: bool) -> DataFrame:
    text, framed, body, restored = _build_body_columns(body_type, tagged)
    parsed_df = with_expensive_columns(
        repartition_if_small(raw_df, "seq").withColumn("_text", text), _framed=framed
    )
    return with_expensive_columns(
        parsed_df.withColumn("_body", body), body=restored
    ).drop("_text", "_framed", "_body")


@cache
def _build_body_columns(
    body_type: str, tagged: bool
) -> tuple[Column, Column, Column, Column]:
    """Build ``_text``, ``_framed``, ``_body`` and ``body`` in dependency order. Cached for reuse across micro-batches."""
    decoded = decode_payload(F.col("payload"))
    text = F.col("_text")
    framed = F.col("_framed")
    body = F.col("_body")
    # Spark reports type mismatches the same way as syntax errors. To distinguish them, reparse those
    # rare payloads with a schema that has no data fields.
    is_well_formed = _parse_with_checksum(text, f"STRUCT<{_CHECKSUM_FIELD}>")[
        "trouble"
    ].isNull()
    is_object = framed["trouble"].isNull() | is_well_formed
    parsed_columns = _parse_with_checksum(text, body_type), F.when(
        is_object, _extract_single_object(framed, text)
    )
    if tagged:
        return _tag_strings(decoded), *parsed_columns, body
    restored = F.when(
        text.contains(_NUMBER_MARKER),
        _unescape_numbers(body, DataType.fromDDL(body_type)),
    ).otherwise(body)
    return _escape_numbers(decoded), *parsed_columns, restored


def _parse_with_checksum(text: Column, body_type: str) -> Column:
    """Parse ``text`` as the first item of a JSON array whose second item holds its checksum.

    ``from_json`` ignores trailing content after the first object. Inside the array, trailing
    content either causes a syntax error or displaces the checksum.
    """
    framed = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(',{"_checksum":"'),
        _checksum(text),
        F.lit('"}]}'),
    )
    return F.from_json(
        framed, f"items ARRAY<{body_type}>, trouble STRING", _STRICT_JSON_OPTIONS
    )


def _extract_single_object(framed: Column, text: Column) -> Column:
    items = framed["items"]
    return F.when(F.get(items, 1)["_checksum"] == _checksum(text), F.get(items, 0))


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")
