"""Tests for the limit on concurrent MLlib fits."""

import time
from types import SimpleNamespace

from holdfast.learning import challengers
from holdfast.learning.dataset import prepare_model_data
from holdfast.learning.settings import SvmSetting
from holdfast.operators.encoding import ALL_FOLDS
from tests.support import make_input_df, generate_learnable_subscribers


def test_fits_run_sequentially_on_all_rows_when_cache_budget_is_exceeded(
    spark, monkeypatch
):
    events = []

    def fake_fit(df):
        events.append("start")
        time.sleep(0.2)
        events.append(df.count())

    monkeypatch.setattr(
        challengers, "_estimator", lambda *_: SimpleNamespace(fit=fake_fit)
    )
    monkeypatch.setattr(challengers, "CACHED_ROWS_PER_CORE", 1)
    data = prepare_model_data(
        make_input_df(spark, "subscribers", generate_learnable_subscribers(300)),
        folded=False,
    )
    challengers.fit_challengers(
        data, {0: SvmSetting(0.1), 1: SvmSetting(0.2)}, [ALL_FOLDS]
    )
    assert events == ["start", 300, "start", 300]
