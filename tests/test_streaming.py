"""The streaming jobs give the same tables whatever the order of arrival, the batching, and the stops in between."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.versions import BucketedLog
from holdfast.streaming import feeds, feeds_sql, predictions, predictions_sql
from tests.awkward_tables import BOUNDARY_TIMESTAMPS, generate_edge_case_tables
from tests.support import (
    HEADER_LINE,
    assert_matches_sql,
    collect_by_key,
    make_csv_line,
    generate_learnable_subscribers,
    roc_auc,
    write_input,
)

FEEDS = ("export_lines", "account_updates", "live_scores", "churn_outcomes")
SQL_BY_JOB = {
    feeds.stream_export_dedup: feeds_sql.DISTINCT_DELIVERED_RECORDS,
    feeds.stream_account_upsert: feeds_sql.CURRENT_ACCOUNTS,
    feeds.stream_quality_monitor: feeds_sql.DAILY_QUALITY,
    predictions.stream_outcome_join: predictions_sql.MATCHED_OUTCOMES,
    predictions.stream_performance_monitor: predictions_sql.WEEKLY_PERFORMANCE,
    predictions.stream_alert_volume: predictions_sql.ALERT_VOLUME,
}


def write_feed_batch(folder, part):
    """Let a random third of every feed arrive. Even the lines of one CSV file are scattered."""
    tables = generate_edge_case_tables()
    for name in FEEDS:
        rows = random.Random(name).sample(tables[name], len(tables[name]))
        write_input(folder, name, rows[part::3], part)
    return write_input(folder, "churn_models", tables["churn_models"])


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_late_rows_and_a_crash_after_a_write_change_nothing(
    spark, tmp_path, monkeypatch, job
):
    data_dir = write_feed_batch(tmp_path, 0)
    output = str(tmp_path / "out")
    job(spark, data_dir, output)

    write_table = OutputFolder.write_table

    def write_and_crash(*arguments):
        write_table(*arguments)
        raise RuntimeError("crashed before the batch was committed")

    write_feed_batch(tmp_path, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed before"
    ):
        patch.setattr(OutputFolder, "write_table", write_and_crash)
        job(spark, data_dir, output)

    write_feed_batch(tmp_path, 2)
    assert_matches_sql(
        job(spark, data_dir, output, files_per_batch=1), data_dir, SQL_BY_JOB[job]
    )


@pytest.mark.parametrize(
    "job",
    [predictions.stream_outcome_join, predictions.stream_performance_monitor],
    ids=lambda job: job.__name__,
)
def test_a_batch_of_nothing_but_redeliveries_changes_nothing(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    for name in ("churn_models", "churn_outcomes", "live_scores"):
        write_input(tmp_path, name, tables[name])
    data_dir = write_input(tmp_path, "live_scores", tables["live_scores"], part=1)
    assert_matches_sql(
        job(spark, data_dir, files_per_batch=1), data_dir, SQL_BY_JOB[job]
    )


@pytest.mark.parametrize(
    "job",
    [predictions.stream_outcome_join, predictions.stream_performance_monitor],
    ids=lambda job: job.__name__,
)
def test_one_very_late_row_opens_only_its_own_part_of_the_history(
    spark, tmp_path, monkeypatch, job
):
    def row(part, **values):
        moment = datetime(2020, 1, 1) + timedelta(days=200 * part)
        return {
            "case_id": part << 20,
            "scored_at": moment,
            "observed_at": moment,
            "received_at": moment,
            **values,
        }

    write_input(tmp_path, "churn_models", [{"model_id": 1, "threshold": 0.5}])
    data_dir = write_input(tmp_path, "churn_outcomes", [])
    output = str(tmp_path / "out")
    for part in range(6):
        write_input(
            tmp_path,
            "live_scores",
            [row(part, prediction_id=part, model_id=1, score=0.9)],
            part,
        )
    job(spark, data_dir, output, files_per_batch=1)

    read, opened = BucketedLog.read, []
    monkeypatch.setattr(
        BucketedLog,
        "read",
        lambda *arguments: opened.append(read(*arguments)) or opened[-1],
    )
    write_input(
        tmp_path,
        "churn_outcomes",
        [row(part, outcome_id=part, churned=1) for part in (0, 5)],
        part=1,
    )
    assert_matches_sql(job(spark, data_dir, output), data_dir, SQL_BY_JOB[job])
    assert [len(history.inputFiles()) for history in opened] == [2]


def test_updates_without_a_phone_number_are_quarantined_once(
    spark, awkward_dir, tmp_path
):
    feeds.stream_account_upsert(spark, awkward_dir, str(tmp_path), files_per_batch=1)
    expected = {
        row["update_id"]
        for row in generate_edge_case_tables()["account_updates"]
        if row["v4"] is None
    }
    assert (
        set(
            collect_by_key(
                spark.read.parquet(str(tmp_path / "nameless_updates")), "update_id"
            )
        )
        == expected
    )


def test_csv_files_in_a_folder_are_deduplicated_across_runs(spark, tmp_path):
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    landing.mkdir()
    deliveries = {
        "monday": [make_csv_line(v4="310"), "broken"],
        "tuesday": [make_csv_line(v4="310.0"), make_csv_line(v4="7")],
    }
    for name, lines in deliveries.items():
        (landing / f"{name}.csv").write_text("\r\n".join([HEADER_LINE, *lines]))
        records = feeds.stream_csv_folder(spark, str(landing), str(output))
    assert set(collect_by_key(records, "v4")) == {310, 7}
    assert spark.read.parquet(str(output / "quarantine")).select(
        "line_no", "line"
    ).collect() == [(3, "broken")]


def test_scoring_keeps_its_stored_model_after_a_restart(spark, tmp_path):
    accounts = generate_learnable_subscribers(300, seed=1)

    def updates(first_id):
        times = {
            "updated_at": BOUNDARY_TIMESTAMPS[0],
            "received_at": BOUNDARY_TIMESTAMPS[0],
        }
        return [
            {**account, **times, "update_id": first_id + account["row_idx"]}
            for account in accounts
        ]

    data_dir = write_input(tmp_path, "subscribers", generate_learnable_subscribers(600))
    output = str(tmp_path / "out")
    write_input(tmp_path, "account_updates", updates(0))
    feeds.stream_churn_scoring(spark, data_dir, output)

    write_input(tmp_path, "subscribers", generate_learnable_subscribers(50, seed=2))
    write_input(tmp_path, "account_updates", updates(0) + updates(300), part=1)
    scores = collect_by_key(
        feeds.stream_churn_scoring(spark, data_dir, output), "update_id", "score"
    )
    before, after = (
        [scores[first_id + at] for at in range(300)] for first_id in (0, 300)
    )
    assert before == after
    assert roc_auc([account["y"] for account in accounts], before) > 0.75
