"""Test that Bloom filtering preserves join results and keeps unmatched rows out of the shuffle."""

import pytest

from playledger.operators import joins
from tests.support import to_multiset, create_df


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the left-side row count of each shuffle join."""
    counts, original_skew_join = [], joins.skew_join

    def skew_join_spy(left, *args):
        counts.append(left.count())
        return original_skew_join(left, *args)

    monkeypatch.setattr(joins, "skew_join", skew_join_spy)
    return counts


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("words", "n_keys"), [(1, 200), (16, 200), (16, 0)])
def test_matches_plain_join_regardless_of_filter_saturation(spark, how, words, n_keys):
    keys = [None, 3, 3, *range(-300, 300)]
    left = create_df(
        spark, "payload string, key bigint", [(f"row {key}", key) for key in keys]
    )
    right_rows = [(None, 0), (3, 1), *((3 * n, n) for n in range(-100, 100))][:n_keys]
    right = create_df(spark, "key bigint, mark int", right_rows)
    actual = joins.sieved_join(left, right, "key", how, words)
    expected = left.join(right, "key", how)
    assert actual.dtypes == expected.dtypes and to_multiset(actual) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("how", "n_rows"), [("inner", 500), ("left", 50_000)])
def test_sparse_lookup_shuffles_few_unmatched_rows(
    spark, large_lookups, shuffled, how, n_rows
):
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 100)
    assert joins.lookup_join(df, lookup_df, "id", how, sparse=True).count() == n_rows
    assert 500 <= shuffled[0] <= 510


def test_falls_back_to_unfiltered_join_when_keys_exceed_filter_capacity(
    spark, large_lookups, shuffled, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SIEVE_KEYS", 9)
    assert (
        joins.lookup_join(spark.range(100), spark.range(10), "id", sparse=True).count()
        == 10
    )
    assert shuffled == [100]


def test_unsupported_join_types_are_rejected(spark):
    with pytest.raises(ValueError, match="inner and left"):
        joins.sieved_join(spark.range(1), spark.range(1), "id", "left_anti")
