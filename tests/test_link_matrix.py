"""Tests for tiled sparse matrix products and the iterative models using them, against dense NumPy."""

import numpy as np
import pytest

from playledger.models import tastes
from tests.support import at, create_df, physical_plan, collect_tuples


def test_taste_model_matches_dense_update_without_joins(spark, written):
    dense = np.array([[1.0, 2.0, 0.0], [0.0, 0.5, 3.0]])
    rows = [
        (str(user), str(artist), dense[user, artist])
        for user, artist in zip(*dense.nonzero())
    ]
    interests_df = create_df(
        spark, "user_id string, artist_id string, interest double", rows
    )
    first_masses, second_masses = (
        np.array(
            [
                row[1:]
                for row in sorted(
                    collect_tuples(tastes.fit_taste_model(interests_df, 2, n).masses)
                )
            ]
        )
        for n in (1, 2)
    )
    likelihoods = np.exp(
        tastes.EVIDENCE_DISCOUNT * dense @ np.log(first_masses / first_masses.sum(0))
    )
    responsibilities = (
        likelihoods / likelihoods.sum(1, keepdims=True) + tastes.SMOOTHING / 2
    )
    assert np.allclose(second_masses, dense.T @ responsibilities, rtol=1e-12, atol=0)
    assert not any("Join" in physical_plan(df) for df in written)
