"""Test that a forest search schedules its longest tasks first to avoid stragglers."""

from holdfast.config import SplitSettings
from holdfast.learning import forest
from holdfast.learning.dataset import prepare_model_data
from holdfast.learning.settings import EXTRA_TREES, RANDOM_FOREST, ForestSetting
from tests.support import make_input_df, generate_learnable_subscribers


def test_schedules_larger_and_deeper_forests_first_regardless_of_family(
    spark, monkeypatch
):
    data = prepare_model_data(
        make_input_df(spark, "subscribers", generate_learnable_subscribers(100)),
        None,
        SplitSettings(n_folds=2),
    )
    trials = {
        0: ForestSetting(RANDOM_FOREST, 3, 10, 1, 0.8),
        1: ForestSetting(RANDOM_FOREST, 7, 14, 2, 0.8),
        2: ForestSetting(EXTRA_TREES, 7, 10, 8, "sqrt"),
        3: ForestSetting(EXTRA_TREES, 3, None, 8, "sqrt"),
    }
    original_on_fit_sample = forest.on_fit_sample
    scheduled_trials = []

    def spy_on_fit_sample(data, tasks, *args):
        scheduled_trials.extend(list(task.trials) for task in tasks)
        return original_on_fit_sample(data, tasks, *args)

    monkeypatch.setattr(forest, "on_fit_sample", spy_on_fit_sample)
    actual = (
        forest.validate_forests(data, trials).select("trial", "fold", "n").collect()
    )
    assert scheduled_trials == [[2, 3], [2, 3], [1], [1], [0], [0]]
    assert sorted(actual) == [
        (trial, fold, 50) for trial in trials for fold in data.folds
    ]
