"""Test data builders and result comparison helpers. All names and records are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playledger.sources.manifest import EVENT_KEYS
from playledger.star.facts import StagedFacts
from playledger.tables import STAGING_EVENTS, STAGING_SONGS
from playledger.warehouse import Field, TableSpec, Warehouse

NOON = dt.datetime(2024, 11, 9, 12)
EPOCH = dt.datetime(1970, 1, 1)

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LOG_LINES = TableSpec(
    "log_lines", (Field("file_path"), Field("line_no", "bigint"), Field("line_text"))
)
SONG_FILES = TableSpec("song_files", (Field("file_path"), Field("file_text")))
INPUT_TABLES = (STAGING_EVENTS, STAGING_SONGS, LOG_LINES, SONG_FILES)


def at(**offset: float) -> dt.datetime:
    """Return a timestamp offset from noon on Saturday 2024-11-09."""
    return NOON + dt.timedelta(**offset)


def make_event(**overrides: object) -> dict:
    """Build a valid play event for the default song, applying ``overrides``."""
    defaults = {"page": "NextSong", "artist": "Ann", "song": "Alpha", "length": 200.0}
    return {
        **defaults,
        "userid": "1",
        "sessionid": 7,
        "level": "free",
        "ts": NOON,
        **overrides,
    }


def song(**overrides: object) -> dict:
    defaults = {
        "song_id": "SO1",
        "title": "Alpha",
        "artist_id": "AR1",
        "artist_name": "Ann",
    }
    return {**defaults, "duration": 200.0, "year": 2001, **overrides}


def log_line(row: Mapping[str, object]) -> str:
    """Serialize a staging row as a JSON line in the app's log format."""
    record = {key: row.get(key.lower()) for key in EVENT_KEYS}
    if record["ts"] is not None:
        record["ts"] = (record["ts"] - EPOCH) // dt.timedelta(milliseconds=1)
    return json.dumps(record)


def create_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.data_type]) for field in spec.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"a string, b bigint"``."""
    spec = TableSpec(
        "rows", tuple(Field(*column.split()) for column in schema.split(","))
    )
    table = create_arrow_table(spec, (dict(zip(spec.columns, row)) for row in rows))
    return spark.createDataFrame(table, spec.ddl)


def events_frame(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(STAGING_EVENTS, rows), STAGING_EVENTS.ddl
    )


def songs_frame(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(STAGING_SONGS, rows), STAGING_SONGS.ddl
    )


def create_staged_facts(
    spark: SparkSession, events: Iterable[Mapping], songs: Iterable[Mapping]
):
    return StagedFacts(events_frame(spark, events), songs_frame(spark, songs))


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the four input tables as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        table = create_arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def write_files(root: Path, contents_by_path: Mapping[str, str]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, text in contents_by_path.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")
    return str(root)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return pa.table(connection.sql(sql))


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count each distinct row, for comparisons that ignore order but respect duplicates."""
    return Counter(
        collect_tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    double_columns = {
        field.name for field in actual.schema if field.type == pa.float64()
    }
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_columns.__contains__)
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_tuples(actual.sort_by(sort_keys)),
        collect_tuples(expected.sort_by(sort_keys)),
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan of ``rows``, which is the final AQE plan once collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def executed_plan(rows: DataFrame) -> str:
    rows.collect()
    return physical_plan(rows)


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_before_commit(warehouse: Warehouse, table: str) -> Warehouse:
    """Return a warehouse at the same location that fails between writing and committing ``table``."""

    class FailingWarehouse(Warehouse):
        def _commit(self, state, operation, **changes):
            if state.spec.name == table:
                raise Stopped(table)
            super()._commit(state, operation, **changes)

    return FailingWarehouse(warehouse.spark, warehouse.root.location)
