"""Tests that metrics computed from packed, sorted score runs match those computed from one row per score."""

import pytest

from holdfast.operators import ranking, score_runs
from tests.support import collect_by_key


def test_packed_metrics_match_unpacked_across_multiple_slices(spark, monkeypatch):
    monkeypatch.setattr(score_runs, "ROWS_AT_ONCE", 5000)
    monkeypatch.setattr(score_runs, "SLICE_SCORES", 500)
    scores_df = spark.range(24_000, numPartitions=2).selectExpr(
        "array('distinct', 'ties', 'constant', 'one class', NULL)[id % 5] AS model",
        "int(id % 5 != 3 AND hash(id) % 3 = 0) AS label",
        "CASE id % 5 WHEN 1 THEN id % 101 / 100 WHEN 2 THEN 0.5 ELSE abs(sin(id)) END AS score",
    )
    expected = collect_by_key(ranking.evaluate(scores_df, ["model"]), "model")
    actual = collect_by_key(
        ranking.evaluate(scores_df, ["model"], packed=True), "model"
    )
    assert {model: row.asDict() for model, row in actual.items()} == {
        model: row.asDict() | {"pr_auc": pytest.approx(row.pr_auc, abs=1e-12)}
        for model, row in expected.items()
    }
    slices = score_runs.slice_sums(
        scores_df.filter("model = 'distinct'"), ["model"], "true"
    ).collect()
    assert max(row.n_scores for row in slices) < 0.6 * expected["distinct"].n_scores
