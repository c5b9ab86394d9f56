"""Test named queries against their SQL statements on typical, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from playledger.queries import named_queries
from playledger.statements import has_statement, load_statement
from tests.awkward import write_edge_case_dataset
from tests.conftest import spy_on_writes
from tests.support import (
    assert_tables_equal,
    physical_plan,
    run_sql,
    collect_tuples,
    write_dataset,
)

DATASETS = ["usual", "awkward", "empty"]

# Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition sorts or windows.
UNSCALABLE_OPERATORS_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*SinglePartition"
)
QUERIES_WITH_SQL = [name for name in named_queries() if has_statement(name)]


def assert_scalable(rows):
    assert not re.findall(UNSCALABLE_OPERATORS_PATTERN, physical_plan(rows))


@pytest.fixture(scope="module")
def folders(test_data, tmp_path_factory):
    return {
        "usual": str(test_data / "sf0.01"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield futures of the selected tests' query results.

    Small jobs spend most of their time waiting, so several run concurrently. Every plan that a
    query writes, checkpoints or returns is checked for unscalable operators.
    """
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]

    def run_query(name, dataset):
        df = named_queries()[name](spark, folders[dataset])
        assert_scalable(df)
        return df.toArrow()

    with pytest.MonkeyPatch.context() as monkeypatch:
        spy_on_writes(monkeypatch, assert_scalable)
        pool = ThreadPoolExecutor(max_workers=4)
        yield {
            (case["name"], case["dataset"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, name, dataset):
    return results[name, dataset].result()


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_statement(result, folders, name, dataset):
    assert_tables_equal(result, run_sql(folders[dataset], load_statement(name)))
    assert result.num_rows or dataset == "empty"


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", ["plays_on_weekday"])
def test_duplicates_of_weekday_fact_share_one_id(result, folders, name, dataset):
    expected = run_sql(folders[dataset], load_statement("saturday_facts"))
    assert_tables_equal(result.drop_columns("songplay_id"), expected)

    facts = collect_tuples(run_sql(folders[dataset], load_statement("facts")))
    saturday_count = sum(start_time.isoweekday() == 6 for start_time, *_ in facts)
    assert (
        len(set(collect_tuples(result)))
        == len(set(result["songplay_id"].to_pylist()))
        == saturday_count
    )
