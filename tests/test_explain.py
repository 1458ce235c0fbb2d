"""Tests that model explanations match their mathematical definitions."""

import shutil

import numpy as np
import pytest
from rentlens.explain.stability import noise_stability
from rentlens.models.ensemble import assemble_trees
from rentlens.models.forest import ForestSettings, fit_forest
from rentlens.models.network import NetworkSettings, fit_network
from rentlens.models.training import train_rent_network
from rentlens.models.trees import predict_tree
from tests.helpers import make_matrix_df, to_pandas

FEATURE_NAMES = ["a", "b", "c", "constant"]


@pytest.fixture(scope="module")
def toy(spark):
    """Return a dataset with interacting features, a forest fitted on it, and the forest's local predict function."""
    rng = np.random.default_rng(8)
    features = np.column_stack([rng.random((400, 3)), np.ones(400)])
    labels = 4 * features[:, 0] * features[:, 1] + features[:, 2]
    df = make_matrix_df(spark, features, labels)
    model = fit_forest(df, ForestSettings(trees=20, max_depth=6, features="all"))
    trees = assemble_trees(model.trees.toArrow()).values()
    return (
        df,
        features,
        labels,
        model,
        lambda inputs: np.mean([predict_tree(tree, inputs) for tree in trees], axis=0),
    )


def test_noise_stability_is_deterministic(matrix, small_forest):
    audit = to_pandas(noise_stability(small_forest, matrix.val))
    trials = audit.filter(like="trial_")
    np.testing.assert_allclose(
        audit["prediction_std"], trials.std(axis=1, ddof=0), atol=1e-12
    )
    np.testing.assert_allclose(
        audit["predicted"], to_pandas(small_forest.predict(matrix.val))["predicted"]
    )
    assert (
        0
        < audit["stability_ratio"][0]
        == pytest.approx(audit["prediction_std"].mean() / audit["label_std"][0])
    )
    assert trials.equals(
        to_pandas(noise_stability(small_forest, matrix.val.repartition(3))).filter(
            like="trial_"
        )
    )
