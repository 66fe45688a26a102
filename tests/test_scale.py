"""Tests for query plan properties that matter on a large cluster."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.operators import outcomes
from holdfast.operators.running import running_totals
from holdfast.plans import audit, evaluation, ingest
from holdfast.sources import deliveries
from holdfast.sources.storage import broadcast_if_small
from holdfast.sources.tables import read_table
from tests.support import assert_same_rows

AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def one_hot_group(spark):
    """Return a skewed DataFrame where one key has about 90% of the rows and another key is null."""
    df = spark.range(6000, numPartitions=4)
    return df.selectExpr(
        "id", "IF(id % 10 > 0, 5, nullif(id % 7, 0)) AS key", "id % 3 AS x"
    )


def test_running_totals_match_window_function(one_hot_group):
    window = Window.partitionBy("key")
    expected_df = one_hot_group.select(
        "*", F.sum("x").over(window.orderBy(F.desc("id"))), F.sum("x").over(window)
    )
    assert_same_rows(
        running_totals(one_hot_group, ["key"], [F.desc("id")], ["x"]).collect(),
        expected_df.collect(),
    )


def test_running_totals_distribute_skewed_key_across_partitions(one_hot_group):
    totals_df = running_totals(one_hot_group, ["key"], ["id"], ["x"])
    partition_counts_df = totals_df.groupBy(F.spark_partition_id()).agg(
        F.count("x_running").alias("n")
    )
    assert max(row.n for row in partition_counts_df.collect()) < 0.5 * 6000


def test_running_totals_recover_from_shuffle_output_and_cache_loss(
    spark, one_hot_group
):
    totals_df = running_totals(one_hot_group, ["key"], ["id"], ["x"])
    expected = totals_df.collect()
    sc = spark.sparkContext
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        sc.getConf().get("spark.executor.id")
    )
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(totals_df.collect(), expected)


def test_lookup_is_broadcast_only_within_row_limit(spark):
    facts_df = spark.range(100)
    lookup_df = spark.range(10)
    assert "BroadcastHashJoin" in get_executed_plan(
        facts_df.join(broadcast_if_small(lookup_df, row_limit=10), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        facts_df.join(broadcast_if_small(lookup_df, row_limit=9), "id")
    )


def test_uses_skew_join_when_labels_exceed_broadcast_limit(spark):
    session = spark.newSession()
    for key, value in AGGRESSIVE_SKEW_JOIN_SETTINGS.items():
        session.conf.set(key, value)
    ids_df = session.range(60_000, numPartitions=6)
    predictions_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS case_id", "rand(1) AS score"
    )
    outcomes_df = ids_df.selectExpr(
        "id AS outcome_id", "id AS case_id", "1 AS churned", "0 AS observed_at"
    )
    joined_df = predictions_df.join(
        broadcast_if_small(outcomes.case_labels(outcomes_df), row_limit=100), "case_id"
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = (
        evaluation.metrics_at_threshold(spark, sample_dir)
        ._jdf.queryExecution()
        .explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
                "formatted"
            )
        )
    )
    assert re.search(r"PushedFilters: \[.*In\(label.*In\(split_set", plan)
    assert (
        "ReadSchema: struct<model_id:bigint,split_set:string,label:int,score:double>"
        in plan
    )


def test_csv_lines_are_parsed_once_despite_downstream_filters(spark, sample_dir):
    accepted_df = deliveries.accepted_lines(
        deliveries.parse_lines(read_table(spark, sample_dir, "export_lines"))
    )
    plan = get_executed_plan(accepted_df.filter("y IN (0, 1) AND v8 > 0"))
    assert plan.count("from_csv") == 1
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        audit.missing_summary,
        audit.duplicate_counts,
        audit.correlation_matrix,
        audit.phone_conflicts,
        audit.approx_cardinality,
    ],
    ids=lambda job: job.__name__,
)
def test_profiling_jobs_scan_export_once(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("FileScan") == 1


def test_type_profile_splits_each_line_once(spark, sample_dir):
    plan = get_executed_plan(ingest.export_type_profile(spark, sample_dir))
    assert re.search(r"Generate posexplode\(if \(\(size\(fields#", plan)
