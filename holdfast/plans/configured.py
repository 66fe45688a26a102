"""A config-driven study: columns, roles, models, thresholds and guardrails all come from a settings document."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.learning.dataset import prepare_model_data
from holdfast.learning.search import tune
from holdfast.learning.study_settings import COST_STUDY, StudySettings
from holdfast.operators import records, splits
from holdfast.operators.running import add_row_numbers
from holdfast.plans import inputs
from holdfast.plans.models import FINAL_MODELS, N_TOP_FEATURES
from holdfast.plans.preparation import store_split
from holdfast.plans.study import Study
from holdfast.schema import LABEL, ROW_ID, TEST, TRAIN_VAL
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.tables import read_table


def _open_study(
    valid_df: DataFrame, output: OutputFolder, settings: StudySettings
) -> Study:
    """Deduplicate and split the records. Row ids follow value order, so the split is independent of file layout."""
    distinct_df = (
        valid_df.select(*settings.layout.types)
        .distinct()
        .withColumnRenamed(settings.target, LABEL)
    )
    indexed_df = add_row_numbers(distinct_df, [], distinct_df.columns, ROW_ID)
    base_df = output.write_table(
        "model_base", indexed_df.select(ROW_ID, *settings.roles.predictors, LABEL)
    )
    output.write_document(
        "model_base_summary",
        {"n_rows_raw": valid_df.count(), "n_rows_model_base": base_df.count()},
    )
    split_df = store_split(records.filter_labelled(base_df), output, settings.split)
    data = prepare_model_data(
        splits.filter_split_set(split_df, TRAIN_VAL),
        splits.filter_split_set(split_df, TEST),
        settings.split,
        roles=settings.roles,
    )
    return Study(
        output, settings.split, output.read_document("split_config"), [], None, data
    )


def configured_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    document: Mapping[str, Any] = COST_STUDY,
) -> DataFrame:
    """Run the study defined by a settings document, from CSV ingestion to test set evaluation.

    Returns one row per model and threshold, with out-of-fold metrics. Only the ``chosen`` threshold has test counts.
    Writes the quarantined rows, the split, the fitted models, their tables and a report with the effective settings.
    """
    settings = StudySettings.from_document(document)
    output = OutputFolder(spark, output_dir, "study")
    valid_df = inputs.ingest_deliveries(
        read_table(spark, data_dir, "export_lines"), output, settings.layout
    )
    study = _open_study(valid_df, output, settings)
    models = tune(study.data, settings.searches)
    column_settings = {
        "target": settings.target,
        **asdict(settings.layout),
        **asdict(settings.roles),
    }
    study.conclude(FINAL_MODELS, models, findings={"columns": column_settings})

    row_counts = {
        "n_rows_raw": valid_df.count(),
        "n_train_val": study.data.n_training,
        "n_test": study.data.n_held_out,
    }
    result_dfs = []
    for model in models:
        top_features = (
            model.forest.importances().orderBy("importance_rank").take(N_TOP_FEATURES)
        )
        is_chosen = F.col("threshold") == model.threshold
        result_df = model.threshold_table.select(
            F.lit(model.name).alias("model"),
            "*",
            is_chosen.alias("chosen"),
            F.when(
                is_chosen, F.lit(model.test.tn_fp_fn_tp).cast("array<bigint>")
            ).alias("test_tn_fp_fn_tp"),
            F.lit([row.feature_name for row in top_features]).alias("top_features"),
            *(
                F.lit(count).cast("bigint").alias(name)
                for name, count in row_counts.items()
            ),
        )
        result_dfs.append(result_df)
    return reduce(DataFrame.union, result_dfs)
