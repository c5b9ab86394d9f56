"""Parse raw JSON records into typed staging rows.

A raw record is a row of ``file_path`` and ``raw_text``: one log line or one whole song file. The
same rules apply whether it comes from a folder, a stream or a packed delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode_outer,
    get,
    isnotnull,
    isnull,
    struct,
    trim,
    when,
)

from playledger.functions import json_values
from playledger.sources.manifest import EVENT_MANIFEST, Manifest, plain_key
from playledger.tables import STAGING_EVENTS, STAGING_SONGS
from playledger.warehouse.spec import TableSpec
from playledger.warehouse.writer import REJECTION, rejection


def is_blank(text: Column) -> Column:
    """Check whether a record is empty or contains only spaces. Loads skip these silently."""
    return trim(text) == ""


def with_json_members(raw_df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add a ``members`` column holding each record's top-level JSON values as strings.

    The column is a struct of ``keys`` if given, otherwise a map of all keys. It is null unless the
    record is exactly one JSON object. For duplicate keys, the last value is kept.
    """
    text = col("_exact")
    quoted_df = raw_df.withColumn(
        "_exact", json_values.quote_inexact_numbers(col("raw_text"))
    )
    parsed_df = quoted_df.withColumn(
        "_sealed", json_values.parse_with_sentinel(text, keys)
    )
    members = json_values.extract_single_object(text, col("_sealed"))
    return parsed_df.select(
        *raw_df.columns, _pushdown_barrier(members).alias("members")
    )


def parse_records(
    raw_df: DataFrame, spec: TableSpec, manifest: Manifest, *, keep_blank: bool = False
) -> DataFrame:
    """Parse and validate each record into ``file_path``, the table's columns and ``rejection``.

    ``rejection`` is null for a valid record. Otherwise its reason is ``malformed`` (not exactly one
    JSON object) or ``bad_value``, with the first column whose value does not match its type.
    Missing keys and JSON nulls become nulls, and extra keys are ignored. Blank records are dropped
    unless ``keep_blank`` is set, in which case they are rejected as malformed.
    """
    manifest.check_fits(spec)
    raw_text = col("raw_text")
    columns = {}
    errors = []
    for (name, data_type, _), path in zip(spec.fields, manifest.paths):
        key = plain_key(path)
        variant = json_values.get_variant_at_path(raw_text, path)
        if key:
            text = col("members")[key]
        else:
            text = json_values.get_variant_at_path(
                json_values.quote_inexact_numbers(raw_text), path
            )
            text = text.cast("string")
        columns[name] = json_values.cast_json_value(text, data_type)
        is_valid = (
            json_values.is_string_or_integer(text, variant)
            if data_type == "string"
            else isnotnull(name)
        )
        errors.append(when(text.isNotNull() & ~is_valid, name))

    # Avoid coalesce: codegen would put all checks in one method too large for the JVM to compile.
    first_bad_column = get(array_compact(array(*errors)), 0)
    validated_df = (
        with_json_members(
            raw_df if keep_blank else raw_df.filter(~is_blank(raw_text)),
            manifest.top_level_keys,
        )
        .withColumns(columns)
        .withColumn("_bad_column", first_bad_column)
    )
    source_cols = col("file_path"), raw_text
    rejection_col = when(
        isnull("members"), rejection("malformed", None, *source_cols)
    ).when(
        isnotnull("_bad_column"),
        rejection("bad_value", col("_bad_column"), *source_cols),
    )
    record = _pushdown_barrier(struct(*spec.columns, rejection_col.alias(REJECTION)))
    return validated_df.select("file_path", record.alias("record")).select(
        "file_path", "record.*"
    )


def parse_log_lines(
    raw_df: DataFrame, manifest: Manifest = EVENT_MANIFEST
) -> DataFrame:
    """Parse log lines into events, mapping the manifest's paths to columns by position."""
    return parse_records(raw_df, STAGING_EVENTS, manifest)


def parse_song_files(raw_df: DataFrame) -> DataFrame:
    """Parse song files into catalog rows, mapping JSON keys to columns by exact name."""
    return parse_records(raw_df, STAGING_SONGS, Manifest.of_keys(STAGING_SONGS.columns))


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, with only their staging columns."""
    return parsed_df.filter(col(REJECTION).isNull()).drop("file_path", REJECTION)


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return ``reason``, ``column_name``, ``file_path`` and ``raw_text`` of rejected records."""
    return parsed_df.filter(col(REJECTION).isNotNull()).select(f"{REJECTION}.*")


def _pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Spark would otherwise rewrite downstream filters in terms of the raw text, and reparse the
    record for each column they reference.
    """
    return explode_outer(array(value))
