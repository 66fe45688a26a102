"""Test the code paths in the shared helpers that only large inputs trigger."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.llm.batches import sum_partitions
from holdfast.llm.columns import filter_by_keep_flags, row_key
from holdfast.llm.prefix_sums import with_prefix_sum
from holdfast.llm.scratch import stored_briefly
from holdfast.sources.storage import list_paths, shared_folder
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows


def test_sum_partitions_aggregates_across_multiple_blocks_and_levels(
    spark, monkeypatch
):
    monkeypatch.setattr("holdfast.llm.batches._FAN_IN", 2)
    monkeypatch.setattr("holdfast.llm.batches._BLOCK_LENGTH", 3)

    def accumulate_counts(counts, batch):
        np.add.at(counts, np.asarray(batch["id"]) % 4, 1)

    assert sum_partitions(
        spark.range(10, numPartitions=5), 8, np.int64, accumulate_counts
    ).tolist() == [3, 3, 2, 2, 0, 0, 0, 0]


def test_prefix_sum_on_skewed_key_matches_window_before_and_after_shuffle_output_loss(
    spark,
):
    df = spark.range(3000, numPartitions=4).selectExpr(
        "id", "IF(id % 10 > 0, 5, nullif(id % 7, 0)) AS key"
    )
    expected = df.select(
        "*", F.sum("id").over(Window.partitionBy("key").orderBy("id")) - F.col("id")
    ).collect()
    prefix_sum_df = with_prefix_sum(df, F.col("key"), ["id"], F.col("id"))
    assert_same_rows(prefix_sum_df.collect(), expected)
    sc = spark.sparkContext
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        sc.getConf().get("spark.executor.id")
    )
    assert_same_rows(prefix_sum_df.collect(), expected)


def test_keep_flags_above_broadcast_limit_use_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.scratch.BROADCAST_ROW_LIMIT", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = make_documents_df(
        session,
        [(1, "stays"), (None, "twice"), (None, "twice"), (None, "goes"), (2, "goes")],
    )
    filtered_df = filter_by_keep_flags(
        docs_df,
        docs_df.select(row_key().alias("row_key"), F.expr("text != 'goes' AS kept")),
    )
    assert sorted(row.text for row in filtered_df.collect()) == ["stays", "twice"]
    assert (
        "Broadcast" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_temporary_table_is_written_to_shared_folder_and_cleaned_up(spark):
    pattern = f"{shared_folder(spark)}/brief-*"
    with stored_briefly(spark.range(3), "brief") as temp_df:
        assert temp_df.count() == 3 and len(list_paths(spark, pattern)) == 1
    assert not list_paths(spark, pattern)
