"""Strict conversion of JSON text to column values, built on Spark's JSON functions.

Each record is parsed once, with its fields read as strings. That is enough to convert nearly every
value. For ambiguous cases, such as whether ``true`` was quoted, the record is parsed again as a
variant, which preserves JSON types but is several times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    rtrim,
    schema_of_variant,
    split,
    substring_index,
    try_parse_json,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from playledger.functions.dates import from_epoch_millis

SENTINEL_KEY = "playledger:seal"
CORRUPT_RECORD_COLUMN = "parse_error"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Numeric formats accepted on load. Spark's casts would also accept "NaN", "1d" or " 7 ".
INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Matches Spark's string representation of objects, arrays, booleans and floating-point numbers.
MAYBE_NON_STRING_PATTERN = r'\A([{\[]|true\z|false\z|-?[0-9]+[.eE]|"-?Infinity"\z)'

# A number with more than 15 digits or an exponent may lose precision as a double.
INEXACT_NUMBER_PATTERN = r"[0-9](?:[0-9.]{16}|[eE][+-]?[0-9]+\s*[,}\]])"

# Group 1 is everything up to the next numeric value outside a string; group 2 is that number.
NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)


def quote_inexact_numbers(text: Column) -> Column:
    """Quote all numbers in a record if Spark's parser might round any of them."""
    quoted = regexp_replace(text, NEXT_NUMBER_PATTERN, '$1"$2"')
    return when(text.rlike(INEXACT_NUMBER_PATTERN), quoted).otherwise(text)


def parse_with_sentinel(text: Column, keys: list[str] | None = None) -> Column:
    """Parse ``text`` inside an array that ends with a sentinel containing the text's hash.

    Spark's parser stops after one value and ignores trailing content, so two concatenated records
    would load as just the first. Inside an array, trailing content either causes a syntax error or
    displaces the sentinel. See :func:`extract_single_object`.
    """
    record_type = MapType(StringType(), StringType())
    if keys is not None:
        record_type = StructType(
            [StructField(key, StringType()) for key in [*keys, SENTINEL_KEY]]
        )
    schema = (
        StructType()
        .add(SENTINEL_KEY, ArrayType(record_type))
        .add(CORRUPT_RECORD_COLUMN, StringType())
    )
    sentinel = concat(lit(f',{{"{SENTINEL_KEY}":'), _hash_text(text), lit("}"))
    wrapped = concat(lit(f'{{"{SENTINEL_KEY}":['), text, sentinel, lit("]}"))
    return from_json(wrapped, schema, STRICT_JSON_OPTIONS)


def extract_single_object(text: Column, parsed: Column) -> Column:
    """Return the fields as strings if ``text`` is exactly one JSON object, and null otherwise.

    The result is a struct that starts with the keys passed to :func:`parse_with_sentinel`, or a
    map if no keys were passed.
    """
    is_valid = parsed[CORRUPT_RECORD_COLUMN].isNull() & (
        get(parsed[SENTINEL_KEY], 1)[SENTINEL_KEY] == _hash_text(text)
    )
    return when(is_valid, get(parsed[SENTINEL_KEY], 0))


def get_variant_at_path(text: Column, path: str) -> Column:
    """Return the value at a JSON path in a record, as a variant."""
    return variant_get(try_parse_json(text), path, "variant")


def is_string_or_integer(text: Column, variant: Column) -> Column:
    """Check whether a JSON value, given as both ``text`` and ``variant``, is a string or integer."""
    return ~text.rlike(MAYBE_NON_STRING_PATTERN) | (
        schema_of_variant(variant) == "STRING"
    )


def cast_json_value(text: Column, data_type: str) -> Column:
    """Cast the text of a JSON value to ``data_type``, returning null if it is invalid.

    ``double`` accepts finite numbers, quoted or not. ``bigint`` accepts only whole numbers, and
    ``timestamp_ntz`` accepts whole epoch milliseconds.
    """
    if data_type == "string":
        return text
    if data_type == "double":
        number = text.try_cast("double")
        return when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)
    if data_type == "bigint":
        return _parse_whole_number(text)
    if data_type == "timestamp_ntz":
        return from_epoch_millis(_parse_whole_number(text))
    raise ValueError(f"JSON values cannot be loaded into a {data_type} column")


def _hash_text(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_whole_number(text: Column) -> Column:
    """Parse a bigint, requiring all fractional digits to be zero once the exponent is applied."""
    parts = split(text, "[eE]")
    mantissa = parts[0]
    exponent = coalesce(get(parts, 1), lit("0")).try_cast("double")
    significant_length = length(rtrim(replace(mantissa, lit(".")), lit("0")))
    is_whole = (
        significant_length <= length(substring_index(mantissa, ".", 1)) + exponent
    )
    return (
        when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        .when(text.isNull() | ~text.rlike(NUMBER_PATTERN), None)
        .when(~mantissa.rlike("[1-9]"), 0)
        .when(~is_whole | (F.abs(text.try_cast("double")) > 2.0**63), None)
        .otherwise(text.try_cast("decimal(38,0)").try_cast("bigint"))
    )
