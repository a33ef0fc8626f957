"""Tests for Shapley contributions, surrogate rules and prototypes."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import to_pandas
from tillguard.config import ForestConfig
from tillguard.explain.attributions import feature_attributions
from tillguard.models.isolation_forest import IsolationForest
from tillguard.plans import features


@pytest.mark.parametrize("n_rows", [3, 600])
def test_contributions_match_brute_force_shapley_values(spark, n_rows):
    columns = {
        "a": "sin(id)",
        "b": "id % 3 + 0D",
        "c": "tan(id)",
        "d": "sqrt(id)",
        "e": "cos(id * id)",
        "flat": "1D",
    }
    df = spark.range(600).selectExpr(
        "id AS row_id", *(f"{expr} AS {name}" for name, expr in columns.items())
    )
    forest = IsolationForest.fit(df, list(columns), ForestConfig(n_trees=8))
    trees = brute_force.group_nodes_by_tree(forest.nodes.to_pylist())
    actual = to_pandas(
        feature_attributions(df.where(f"row_id < {n_rows}").coalesce(1), forest),
        "row_id",
        "feature",
    )
    for row_id, row in to_pandas(df, "row_id")[:3].iterrows():
        expected = brute_force.shapley_values(trees, row.to_dict())
        assert actual.contribution[row_id].to_dict() == pytest.approx(
            expected, abs=1e-12
        )
    assert not actual.contribution[:, "flat"].any()
    np.testing.assert_allclose(actual.base_value, -brute_force.mean_path(trees, {}))
