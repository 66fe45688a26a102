"""Test that searches over the default hyperparameter grids meet minimum metrics on the realistic sample data."""

import pytest

from holdfast.plans import exploration, final_models, searches
from tests.support import collect_by_key

pytestmark = pytest.mark.slow


def test_final_models_meet_minimum_metrics(spark, sample_dir):
    models = collect_by_key(final_models.final_models_run(spark, sample_dir), "model")
    assert min(row.roc_auc for row in models.values()) >= 0.83
    assert models["RF_Accuracy"].accuracy >= 0.87 and models["ET_Recall"].recall >= 0.8


def test_networks_meet_minimum_roc_auc(spark, sample_dir):
    trials = searches.network_grid_search(spark, sample_dir).collect()
    assert len(trials) == 36 and max(row.roc_auc_mean for row in trials) >= 0.8
    assert (
        exploration.elimination_network_run(spark, sample_dir).first().roc_auc >= 0.65
    )
    assert exploration.tree_network_run(spark, sample_dir).first().roc_auc >= 0.7
