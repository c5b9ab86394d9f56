"""Test parsing of raw JSON records into typed columns. The invalid records are synthetic."""

import datetime as dt
import json

import pytest

from playledger.quality.deliveries import count_json_keys
from playledger.sources import records
from playledger.sources.manifest import (
    EVENT_KEYS,
    EVENT_MANIFEST,
    Manifest,
    ManifestError,
)
from playledger.warehouse import Field, TableSpec
from tests.support import executed_plan, create_df, collect_tuples

SAMPLE_SPEC = TableSpec(
    "sample",
    (
        Field("text"),
        Field("real", "double"),
        Field("whole", "bigint"),
        Field("at", "timestamp_ntz"),
    ),
)

VALID_RECORDS = {
    "{}": {},
    ' {"text": null, "other": [1, {"text": 2}]}\t': {},
    '{"TEXT": "other key"}': {},
    '{"text": ""}': {"text": ""},
    '{"text": " \\"caf\\u00e9\\" 😀\\\\"}': {"text": ' "café" 😀\\'},
    '{"text": "null"}': {"text": "null"},
    '{"text": "true"}': {"text": "true"},
    '{"text": "1.5"}': {"text": "1.5"},
    '{"text": "[Live]"}': {"text": "[Live]"},
    '{"text": "a", "text": "b"}': {"text": "b"},
    '{"text": -12}': {"text": "-12"},
    '{"text": 123456789012345678901234}': {"text": "123456789012345678901234"},
    '{\n  "real": 1\n}\n': {"real": 1.0},
    '{"real": "-1.5e2"}': {"real": -150.0},
    '{"real": 152.92036}': {"real": 152.92036},
    '{"whole": 12.0}': {"whole": 12},
    '{"whole": 1e3}': {"whole": 1000},
    '{"whole": "1200e-2"}': {"whole": 12},
    '{"whole": -0.0e-999}': {"whole": 0},
    '{"whole": 2.82879384806159e17}': {"whole": 282_879_384_806_159_000},
    '{"whole": 7.000000000000000000, "text": "1e5, \\" 2"}': {
        "whole": 7,
        "text": '1e5, " 2',
    },
    '{"whole": "9007199254740993"}': {"whole": 2**53 + 1},
    '{"whole": 9007199254740993.0}': {"whole": 2**53 + 1},
    '{"whole": -9223372036854775808}': {"whole": -(2**63)},
    '{"at": "1710037800123"}': {"at": dt.datetime(2024, 3, 10, 2, 30, 0, 123000)},
    '{"at": -1}': {"at": dt.datetime(1969, 12, 31, 23, 59, 59, 999000)},
}

INVALID_VALUE_RECORDS = {
    '{"text": true}': "text",
    '{"text": 1.5}': "text",
    '{"text": 12.0}': "text",
    '{"text": 1e999}': "text",
    '{"text": ["a"]}': "text",
    '{"text": {}}': "text",
    '{"real": "abc"}': "real",
    '{"real": ""}': "real",
    '{"real": "NaN"}': "real",
    '{"real": "1d"}': "real",
    '{"real": 1e999}': "real",
    '{"real": true}': "real",
    '{"whole": 12.5}': "whole",
    '{"whole": "12.5"}': "whole",
    '{"whole": 1e-30}': "whole",
    '{"whole": 1e-400}': "whole",
    '{"whole": 1e999999999}': "whole",
    '{"whole": 4503599627370496.5}': "whole",
    '{"whole": "1.00000000000000000000000000000000000000001"}': "whole",
    '{"at": 1737849600000.0001}': "at",
    '{"whole": 9007199254740993.5}': "whole",
    '{"whole": 9223372036854775808}': "whole",
    '{"whole": [1]}': "whole",
    '{"at": "2024-01-01"}': "at",
    '{"at": 9223372036854775807}': "at",
    '{"at": "x", "real": "y", "text": "fine"}': "real",
}

MALFORMED_RECORDS = [
    '{"text": "cut',
    "plain words",
    "[]",
    '[{"text": "a"}]',
    '"heartbeat"',
    "null",
    "12",
    "\t",
    "{'text': 'a'}",
    '{"real": NaN}',
    '{"text": "a"} trailing',
    '{"text": "a"}{"text": "b"}',
    '{"text": "a"}, {"text": "b"}',
    '{"text": "a"}]',
    '{"text": "a"}, 1]',
    '{"text": "a"}], "more": [{}',
    '{"other": [1,], "text": "a"}',
    '{"other": "bad \\x escape", "text": "a"}',
    '{"text": "bad \\x escape"}',
    '{"whole": 007}',
    '{"whole": 00000000000000000007}',
    '{"whole": 1e3, 5: 1}',
]


def create_raw_df(spark, texts):
    return create_df(
        spark, "file_path string, raw_text string", [(text, text) for text in texts]
    )


@pytest.fixture(scope="module")
def typed(spark):
    texts = [*VALID_RECORDS, *INVALID_VALUE_RECORDS, *MALFORMED_RECORDS, "", "   "]
    parsed_df = records.parse_records(
        create_raw_df(spark, texts), SAMPLE_SPEC, Manifest.of_keys(SAMPLE_SPEC.columns)
    )
    return {row.pop("file_path"): row for row in parsed_df.toArrow().to_pylist()}


@pytest.mark.parametrize("text", VALID_RECORDS)
def test_valid_record_is_parsed_into_typed_columns(typed, text):
    non_null_values = {
        name: value for name, value in typed[text].items() if value is not None
    }
    assert non_null_values == VALID_RECORDS[text]


@pytest.mark.parametrize("text", [*INVALID_VALUE_RECORDS, *MALFORMED_RECORDS])
def test_invalid_record_is_rejected_entirely(typed, text):
    assert typed[text]["rejection"] == {
        "reason": "bad_value" if text in INVALID_VALUE_RECORDS else "malformed",
        "column_name": INVALID_VALUE_RECORDS.get(text),
        "file_path": text,
        "raw_text": text,
    }


def test_blank_records_are_skipped(typed):
    assert "" not in typed and "   " not in typed


def test_manifest_maps_nested_paths_to_columns_by_position(spark):
    paths = ["$['user']['name']", "$.scores[1]", '$["text"]', "$['absent']['deep']"]
    manifest = Manifest.from_json(json.dumps({"jsonpaths": paths}))
    line = '{"text": 5, "scores": [1, 2.5], "user": {"name": "Kim"}}'
    parsed_df = records.parse_records(
        create_raw_df(spark, [line]), SAMPLE_SPEC, manifest
    )
    assert collect_tuples(records.select_valid_records(parsed_df)) == [
        ("Kim", 2.5, 5, None)
    ]
    assert manifest.top_level_keys == ["user", "scores", "text", "absent"]


def test_manifest_with_wrong_path_count_is_rejected_before_any_job(spark):
    with pytest.raises(ManifestError, match="17 paths.*18 columns"):
        records.parse_log_lines(
            create_raw_df(spark, []), Manifest.of_keys(EVENT_KEYS[1:])
        )


@pytest.mark.parametrize(
    "document",
    [
        "",
        "[]",
        "{}",
        '{"jsonpaths": "$.a"}',
        '{"jsonpaths": ["a"]}',
        '{"jsonpaths": [1]}',
    ],
)
def test_malformed_manifest_is_rejected(document):
    with pytest.raises(ManifestError):
        Manifest.from_json(document)


def test_manifest_json_round_trip():
    assert Manifest.from_json(EVENT_MANIFEST.to_json()) == EVENT_MANIFEST


def test_record_is_parsed_once_regardless_of_filters(spark):
    raw_df = spark.range(3).selectExpr(
        "'f' AS file_path", "concat('{\"ts\":', id, '}') AS raw_text"
    )
    events_df = records.select_valid_records(records.parse_log_lines(raw_df))
    assert (
        executed_plan(events_df.filter("ts IS NOT NULL OR page = 'Home'")).count(
            "from_json"
        )
        == 1
    )


def test_key_counts_use_last_value_of_duplicate_key_like_the_loader(spark):
    raw_df = create_raw_df(
        spark, ['{"page":null,"page":"Home"}', '{"auth":"x","auth":null,"ts":null}']
    )
    counts = (
        count_json_keys(raw_df)
        .select("json_key", "present_count", "null_count")
        .collect()
    )
    assert sorted(counts) == [("auth", 1, 1), ("page", 1, 0), ("ts", 1, 1)]
