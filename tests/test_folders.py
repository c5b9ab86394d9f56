"""Tests for unpacking deliveries into folders and reading them back."""

import pytest
from pyspark.errors import PythonException

from playledger.plans.loader import Loader
from playledger.sources import folders
from tests.support import to_multiset, create_df, write_files

LINES_SCHEMA = "file_path string, line_no bigint, raw_text string"
FILES_SCHEMA = "file_path string, raw_text string"


def test_log_lines_are_written_in_order_to_their_file_path(spark, tmp_path):
    lines = [
        ("2025/01/a.json", 2, "é"),
        ("2025/01/a.json", 1, "one"),
        ("2025/01/a.json", 3, ""),
    ]
    folders.unpack_log_lines(create_df(spark, LINES_SCHEMA, lines), str(tmp_path))
    assert (tmp_path / "2025/01/a.json").read_text(encoding="utf-8") == "one\né\n\n"
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["a.json"]


@pytest.mark.parametrize(
    ("count", "options"), [(260_000, {}), (50, {"lines_per_piece": 4})]
)
def test_large_log_is_written_as_single_file(spark, tmp_path, count, options):
    large_log_df = spark.range(1, count + 1).selectExpr(
        "'01/a.json'", "id", "string(id)"
    )
    lines_df = create_df(spark, LINES_SCHEMA, [("01/b.piece-1", 1, "short")]).union(
        large_log_df
    )
    folders.unpack_log_lines(lines_df, str(tmp_path), **options)
    assert sorted(path.name for path in (tmp_path / "01").iterdir()) == [
        "a.json",
        "b.piece-1",
    ]
    assert (tmp_path / "01/a.json").read_text().split() == list(
        map(str, range(1, count + 1))
    )
    line_counts_df = (
        folders.read_log_folder(spark, str(tmp_path)).groupBy("file_path").count()
    )
    assert to_multiset(line_counts_df) == to_multiset(
        [("01/a.json", count), ("01/b.piece-1", 1)]
    )


def test_load_warns_about_hidden_paths(warehouse, tmp_path):
    paths = ("a.json", "_b.json", "_x/c.json", "y/z/.d.json")
    root = write_files(tmp_path / "songs", dict.fromkeys(paths, "{}"))
    with pytest.warns(
        UserWarning, match=r"3 hidden names .*'_b.json', '_x', 'y/z/.d.json'"
    ):
        assert Loader(warehouse).copy_songs(root).stored_rows == 1


def test_stream_warns_about_hidden_paths(spark, tmp_path):
    root = write_files(tmp_path / "logs", dict.fromkeys(("a.json", "01/_b.json"), "{}"))
    with pytest.warns(UserWarning, match=r"1 hidden names .*'01/_b.json'"):
        assert folders.stream_log_folder(spark, root).isStreaming


def test_song_files_round_trip_with_nested_paths_and_special_characters(
    spark, tmp_path
):
    root = str(tmp_path / "my songs+more")
    files = [
        ("top.json", "{\n}\n"),
        ("A/year=1/C/a b+c%20.json", "😀"),
        ("A/B/C/D/deep.json", "x"),
    ]
    folders.unpack_song_files(create_df(spark, FILES_SCHEMA, files), root)
    actual_df = folders.read_song_folder(spark, root + "/")
    assert actual_df.columns == ["file_path", "raw_text"]
    assert to_multiset(actual_df) == to_multiset(files)


def test_crlf_line_endings_are_stripped(spark, tmp_path):
    root = write_files(tmp_path, {"a.json": "one\r\ntwo"})
    assert to_multiset(folders.read_log_folder(spark, root)) == to_multiset(
        [("a.json", "one"), ("a.json", "two")]
    )


@pytest.mark.parametrize("path", ["../outside.json", "/outside.json"])
def test_unpack_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PythonException, match="not a plain relative file path"):
        folders.unpack_song_files(
            create_df(spark, FILES_SCHEMA, [(path, "{}")]), str(tmp_path / "root")
        )
    assert not (tmp_path / "outside.json").exists()
