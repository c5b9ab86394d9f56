"""Tests for warehouse commits, constraints, identity columns, file layout and the catalog."""

import datetime as dt
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from playledger.warehouse import (
    Field,
    MissingTableError,
    RefusedWriteError,
    TableSpec,
    Warehouse,
)
from playledger.warehouse.catalog import (
    get_bucket_sizes,
    apply_colocated,
    publish_views,
)
from tests.support import to_multiset, executed_plan, create_df, collect_tuples

NOTES = TableSpec("notes", (Field("name", required=True), Field("score", "int")))
TICKETS = TableSpec(
    "tickets",
    (
        Field("id", "bigint", required=True),
        Field("owner", required=True),
        Field("seat", "bigint"),
    ),
    identity="id",
    distribute_by="owner",
    sort_by=("seat",),
)
DIARY = TableSpec("diary", (Field("day", "date"), Field("note")), partition_by="day")
MONDAY = dt.date(2025, 1, 6)
TUESDAY = dt.date(2025, 1, 7)


@pytest.fixture
def warehouse(warehouse):
    warehouse.create(NOTES, TICKETS, DIARY)
    return warehouse


def notes(spark, *rows):
    return create_df(spark, "name string, score int", rows)


def tickets(spark, num_rows, owner_expr="id % 10"):
    return spark.range(num_rows).selectExpr(
        f"{owner_expr} AS owner", "xxhash64(id) AS seat"
    )


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_table_spec_rejects_unknown_columns():
    with pytest.raises(ValueError, match="no column b"):
        TableSpec("t", (Field("a"),), sort_by=("b",))


def test_create_is_idempotent_and_drop_clears_table_state(spark, warehouse):
    warehouse.append("notes", notes(spark, ("a", 1)), marks={"job": 3})
    warehouse.create(NOTES)
    assert collect_tuples(warehouse.read("notes")) == [("a", 1)]

    warehouse.drop("notes", "notes", "never_made")
    assert warehouse.tables() == ["diary", "tickets"]
    with pytest.raises(MissingTableError):
        warehouse.read("notes")

    warehouse.create(NOTES)
    assert warehouse.read("notes").isEmpty() and warehouse.state("notes").marks == {}


def test_commits_are_visible_to_other_warehouse_instances(spark, warehouse):
    reader = Warehouse(spark, warehouse.root.location)
    for _ in range(6):
        warehouse.drop("notes")
        assert not Warehouse(spark, warehouse.root.location).exists("notes")
        warehouse.create(NOTES)
        assert reader.state("notes") == warehouse.state("notes")


def test_append_maps_column_list_by_position_and_casts_values(spark, warehouse):
    misnamed_df = create_df(spark, "name string, x int", [("5", 583)])
    warehouse.append("notes", misnamed_df, columns=["score", "name"])
    warehouse.append("notes", create_df(spark, "name string", [("alone",)]))
    assert to_multiset(warehouse.read("notes")) == to_multiset(
        [("583", 5), ("alone", None)]
    )
    for columns in (["name"], ["name", "name"], ["name", "unknown"]):
        with pytest.raises(ValueError, match="cannot fill"):
            warehouse.append("notes", notes(spark), columns=columns)


def test_rows_with_null_in_required_column_are_quarantined(spark, warehouse):
    report = warehouse.append("notes", notes(spark, ("", None), (None, 2)))
    assert (report.stored_rows, report.rejected_rows) == (1, 1)
    assert collect_tuples(warehouse.read("notes")) == [("", None)]
    rejected_df = warehouse.rejects("notes").select("score", "rejection.*")
    assert collect_tuples(rejected_df) == [(2, "required_null", "name", None, None)]


def test_strict_write_reports_violation_and_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("notes", notes(spark, ("old", 1)), strict=True)
    with pytest.raises(RefusedWriteError, match="notes refused: 1 of 2 .* in name"):
        warehouse.replace("notes", notes(spark, ("new", 1), (None, 2)), strict=True)
    assert collect_tuples(warehouse.read("notes")) == [("old", 1)]
    assert warehouse.rejects("notes").isEmpty()


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.replace("notes", notes(spark, ("old", 1)))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS name"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("notes", failing_df)
    assert collect_tuples(warehouse.read("notes")) == [("old", 1)]


def test_commit_fails_on_concurrent_write_conflict(spark, warehouse, monkeypatch):
    original_write = warehouse._write

    def write_after_concurrent_commit(*args):
        Warehouse(spark, warehouse.root.location).append(
            "notes", notes(spark, ("rival", 1))
        )
        return original_write(*args)

    monkeypatch.setattr(warehouse, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        warehouse.append("notes", notes(spark, ("late", 2)))
    assert collect_tuples(warehouse.read("notes")) == [("rival", 1)]


def test_replace_preserves_reader_snapshot_and_lists_retired_folders(spark, warehouse):
    snapshot_df = warehouse.save(NOTES, notes(spark, ("old", 1)))
    assert warehouse.retired_folders("notes") == []
    warehouse.replace("notes", snapshot_df.withColumn("score", col("score") + 1))
    assert (collect_tuples(snapshot_df), collect_tuples(warehouse.read("notes"))) == (
        [("old", 1)],
        [("old", 2)],
    )
    (retired_folder,) = warehouse.retired_folders("notes")
    assert all(
        file.is_relative_to(urlparse(retired_folder).path)
        for file in get_input_files(snapshot_df)
    )


def test_identity_skips_rejected_rows_and_continues_across_appends_and_compaction(
    spark, warehouse
):
    warehouse.append("tickets", tickets(spark, 50, "nullif(id % 10, 0)"))
    first_batch_rows = to_multiset(warehouse.read("tickets"))
    first_batch_version = warehouse.state("tickets").version
    warehouse.append("tickets", tickets(spark, 5))
    warehouse.compact("tickets")
    assert len(warehouse.state("tickets").folders) == 1
    warehouse.append("tickets", tickets(spark, 5))

    all_rows = to_multiset(warehouse.read("tickets"))
    assert sorted(row[0] for row in all_rows.elements()) == list(range(55))
    assert (
        to_multiset(warehouse.read_appended("tickets", first_batch_version))
        + first_batch_rows
        == all_rows
    )

    warehouse.replace("tickets", tickets(spark, 2))
    assert to_multiset(warehouse.read("tickets").select("id")) == to_multiset(
        [(0,), (1,)]
    )
    with pytest.raises(ValueError, match="rewritten"):
        warehouse.read_appended("tickets", first_batch_version)


def test_replace_partitions_leaves_other_partitions_untouched(spark, warehouse):
    def create_diary_df(*rows):
        return create_df(spark, "day date, note string", rows)

    warehouse.replace(
        "diary", create_diary_df((MONDAY, "a"), (TUESDAY, "b"), (None, "c"))
    )
    monday_files = get_input_files(warehouse.read("diary", [MONDAY]))
    warehouse.replace_partitions(
        "diary", create_diary_df((TUESDAY, "new")), [TUESDAY, None]
    )
    assert to_multiset(warehouse.read("diary")) == to_multiset(
        [(MONDAY, "a"), (TUESDAY, "new")]
    )
    assert get_input_files(warehouse.read("diary", [MONDAY])) == monday_files
    with pytest.raises(ValueError, match="outside"):
        warehouse.replace_partitions(
            "diary", create_diary_df((MONDAY, "stray")), [TUESDAY]
        )


def test_compaction_rewrites_only_small_files_sharing_a_partition(spark, warehouse):
    schema = "day date, note string"
    warehouse.append(
        "diary", create_df(spark, schema, [(MONDAY, str(n**9)) for n in range(2000)])
    )
    warehouse.append("diary", create_df(spark, schema, [(TUESDAY, "alone")]))
    initial_files = set(get_input_files(warehouse.read("diary")))
    for note in "abc":
        warehouse.append("diary", create_df(spark, schema, [(MONDAY, note)]))
    expected_rows = to_multiset(warehouse.read("diary"))

    warehouse.compact("diary", small_file_bytes=20_000)
    final_files = set(get_input_files(warehouse.read("diary")))
    assert initial_files < final_files and len(final_files - initial_files) == 1
    assert to_multiset(warehouse.read("diary")) == expected_rows


def test_files_are_bucketed_and_sorted(spark, warehouse):
    warehouse.append("tickets", tickets(spark, 2000))
    buckets_by_owner = {}
    for file in get_input_files(warehouse.read("tickets")):
        file_data = pq.ParquetFile(file).read().to_pydict()
        assert file_data["seat"] == sorted(file_data["seat"])
        for owner in file_data["owner"]:
            buckets_by_owner.setdefault(owner, set()).add(
                re.search(r"_(\d+)\.", file.name)[1]
            )
    assert Counter(map(len, buckets_by_owner.values())) == {1: 10}


def test_colocated_read_avoids_shuffle(spark, warehouse, as_if_large):
    for _ in range(2):
        warehouse.append("tickets", tickets(spark, 100))
    counts_df = apply_colocated(
        warehouse, ["tickets"], lambda df: df.groupBy("owner").count()
    )
    assert "Exchange" not in executed_plan(counts_df)
    assert to_multiset(counts_df) == to_multiset(
        (str(owner), 20) for owner in range(10)
    )


def test_skewed_bucket_is_written_and_read_by_multiple_tasks(
    spark, warehouse, as_if_large
):
    warehouse.append("tickets", tickets(spark, 20_000, "IF(id % 50 = 0, id, 0)"))
    largest_bucket = (
        get_bucket_sizes(warehouse, "tickets").orderBy(desc("bytes")).first()
    )
    assert largest_bucket.files > 1
    partial_dfs = []

    def count_by_owner(df):
        partial_dfs.append(df.groupBy("owner").count())
        return partial_dfs[-1]

    counts_df = apply_colocated(
        warehouse,
        ["tickets"],
        count_by_owner,
        hot_bucket_bytes=largest_bucket.bytes - 1,
    )
    assert to_multiset(counts_df) == to_multiset(
        warehouse.read("tickets").groupBy("owner").count()
    )
    non_skewed_df, skewed_df = partial_dfs
    assert "Exchange" not in executed_plan(
        non_skewed_df
    ) and "Exchange" in executed_plan(skewed_df)
    assert "0" in dict(collect_tuples(skewed_df)) and len(
        collect_tuples(non_skewed_df)
    ) > len(collect_tuples(skewed_df))


def test_bucket_count_scales_with_data_unless_fixed(spark, warehouse, tmp_path):
    auto_sized_warehouse = Warehouse(spark, str(tmp_path / "sized"))
    auto_sized_warehouse.create(TICKETS)
    for write_method, min_buckets, expected in (
        ("append", 16, 16),
        ("append", 64, 16),
        ("replace", 32, 32),
    ):
        getattr(auto_sized_warehouse, write_method)(
            "tickets", tickets(spark, 2), min_buckets=min_buckets
        )
        assert auto_sized_warehouse.state("tickets").buckets == expected
    warehouse.replace("tickets", tickets(spark, 2), min_buckets=32)
    assert warehouse.state("tickets").buckets == 4


def test_published_views_expose_committed_rows_to_sql(spark, warehouse):
    warehouse.append("notes", notes(spark, ("a", 1), (None, 2)))
    publish_views(warehouse, "published")
    assert collect_tuples(spark.sql("SELECT * FROM published.notes")) == [("a", 1)]
    assert spark.table("published.tickets").columns == TICKETS.columns

    warehouse.replace("notes", notes(spark, ("b", 2)))
    warehouse.drop("diary")
    publish_views(warehouse, "published")
    assert collect_tuples(spark.table("published.notes")) == [("b", 2)]
    assert len(spark.catalog.listTables("published", "playledger_notes_*")) == 1
    assert not spark.catalog.tableExists("published.diary")
