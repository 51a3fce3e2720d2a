"""Strict JSON parsing.

Spark's JSON functions stop after the first value and accept single quotes and ``NaN``, so they
would treat a payload with trailing garbage as valid. Here the text is wrapped in two envelopes, once
as an array element and once as an object field. Only a single JSON value is valid in both.

Spark also normalizes numbers (``12.50`` becomes ``12.5``), so non-integers are quoted before parsing.
"""

import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from playledger.schemas import BOOLEAN, STRING, record, string_schema

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# JSON values that need no decoding: non-negative integers and strings of common ASCII characters.
# The characters are listed individually so that Java can test them with a single table lookup.
PLAIN_STRING = f'"[{string.ascii_letters}{string.digits} .,:/@+=_-]*"'
PLAIN_VALUE = rf"{PLAIN_STRING}|0|[1-9][0-9]*"

# Captures everything before the next number that is not a plain integer, then the number itself.
NEXT_FRACTION = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9][0-9]*+)(?![.eE]))*+)([0-9-][0-9.eE+-]*+)'


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``; return null unless it is one valid JSON object matching it."""
    return _parse_value(text, schema, lambda value: value)


def is_valid_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type; false for null."""
    return _parse_value(text, STRING, lambda _: F.lit(True)).isNotNull()


def extract_json_scalar(text: Column, field_name: str) -> Column:
    """Extract a top-level string, number or boolean as text; null for other types or invalid JSON.

    Nearly all payloads are flat objects of plain values. A regex fast path validates those and
    captures the field at half the cost of parsing. Other payloads fall back to the JSON parser.
    """
    key_pattern = f'"{re.escape(field_name)}"'
    other_field = f"(?!{key_pattern}){PLAIN_STRING} ?: ?(?:{PLAIN_VALUE})"
    flat_object = rf"^\{{ ?(?:{other_field}, ?)*+{key_pattern} ?: ?({PLAIN_VALUE})(?:, ?{other_field})*+ ?\}}\z"
    token = F.nullif(F.regexp_extract(text, flat_object, 1), F.lit(""))
    return F.coalesce(F.replace(token, F.lit('"')), _parse_scalar(text, field_name))


def _parse_scalar(text: Column, field_name: str) -> Column:
    """Extract a scalar field with the JSON parser; return null for arrays and objects.

    Spark returns nested values as JSON text, which a string value may resemble. Values that start
    with a bracket or brace are therefore parsed again to check their type.
    """
    field_type = F.schema_of_variant(
        F.from_json(text, record(**{field_name: VariantType()}))[field_name]
    )

    def extract_scalar(parsed: Column) -> Column:
        value = parsed[field_name]
        return F.when(
            value.rlike(r"^[\[{]"), F.when(field_type == "STRING", value)
        ).otherwise(value)

    return _parse_value(text, string_schema(field_name), extract_scalar)


def _parse_value(
    text: Column, value_type: DataType, extract: Callable[[Column], Column]
) -> Column:
    """Apply ``extract`` to the parsed value, or return null if ``text`` is invalid."""
    is_valid_element = _parse_envelope(
        '{"values":[', text, "]", record(), lambda _: F.lit(True)
    )
    quoted_text = F.regexp_replace(text, NEXT_FRACTION, '$1"$2"')
    schema = record(value=value_type)
    result = _parse_envelope(
        '{"value":', quoted_text, "", schema, lambda parsed: extract(parsed["value"])
    )
    return F.when(is_valid_element, result)


def _parse_envelope(
    prefix: str,
    text: Column,
    suffix: str,
    schema: StructType,
    extract: Callable[[Column], Column],
) -> Column:
    """Parse the wrapped text once and apply ``extract``; null if parsing fails or stops early."""
    wrapped = F.concat(F.lit(prefix), text, F.lit(suffix + ',"closed":true}'))
    parsed = F.from_json(
        wrapped, record(schema, closed=BOOLEAN, broken=STRING), STRICT_JSON_OPTIONS
    )

    def extract_if_valid(envelope: Column) -> Column:
        return F.when(
            envelope["broken"].isNull() & envelope["closed"], extract(envelope)
        )

    return F.get(F.transform(F.array(parsed), extract_if_valid), 0)
