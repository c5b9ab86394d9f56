"""Test the shared checkpoint directory and job behavior under task failures and retries."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from playledger.session import checkpoint_and_count, run_concurrently, get_shared_folder
from playledger.warehouse import Field, TableSpec
from tests.support import collect_tuples

NUM_ROWS = 60_000


@pytest.fixture
def flaky_rows(spark):
    """Return a DataFrame whose tasks fail on their first attempt, after emitting all their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return (
        spark.range(NUM_ROWS, numPartitions=2)
        .toDF("value")
        .mapInArrow(fail_first_attempt, "value bigint")
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_uses_shared_dir_and_counts_retried_rows_once(spark, flaky_rows):
    checkpointed_df, count = checkpoint_and_count(flaky_rows)
    assert count == checkpointed_df.count() == NUM_ROWS
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in checkpointed_df.inputFiles()
    )


@pytest.mark.parametrize("identity", ["id", None])
def test_retried_tasks_do_not_duplicate_rows_or_skip_ids(
    warehouse, flaky_rows, identity
):
    fields = (Field("id", "bigint"), Field("value", "bigint"))
    warehouse.create(TableSpec("numbers", fields, identity=identity))
    assert warehouse.append("numbers", flaky_rows).stored_rows == NUM_ROWS
    ids, values = zip(*collect_tuples(warehouse.read("numbers")))
    assert sorted(values) == list(range(NUM_ROWS))
    assert set(ids) == (set(values) if identity else {None})


def test_ids_assigned_in_layout_shuffle_stay_gapless_under_retries(
    warehouse, flaky_rows
):
    fields = (
        Field("id", "bigint"),
        Field("value", "bigint"),
        Field("at", "timestamp_ntz"),
    )
    layout = {"identity": "id", "distribute_by": "value", "sort_by": ("at",)}
    warehouse.create(TableSpec("readings", fields, **layout))
    timestamp_expr = "timestampadd(SECOND, value, TIMESTAMP_NTZ '2024-01-01') AS at"
    warehouse.append("readings", flaky_rows.selectExpr("value", timestamp_expr))
    ids, values, _ = zip(*collect_tuples(warehouse.read("readings")))
    assert sorted(ids) == sorted(values) == list(range(NUM_ROWS))


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(3).count())]
        )
    assert finished == [3]
