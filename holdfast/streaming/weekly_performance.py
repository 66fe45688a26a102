"""Weekly confusion counts, updated incrementally as outcomes and corrections arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.metrics import CONFUSION_COLUMNS, confusion_metrics
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import materialize
from holdfast.sources.versions import BucketedLog, VersionedDataset

# Case ids increase over time, so bucketing by id range keeps a batch to a few buckets. Scattered ids use at most 256.
_CASE_BUCKET = "pmod(shiftright(case_id, 16), 256)"

_WEEK_KEYS = ("model_id", "week_start")
_COUNT_COLUMNS = ("n_predictions", *CONFUSION_COLUMNS)
_RATE_COLUMNS = ("accuracy", "recall", "precision")


def _tally(cases_df: DataFrame, sign: int) -> DataFrame:
    """Return the cases' contributions to the weekly counts using their latest labels. A negative sign retracts them."""
    labels_df = cases_df.groupBy("case_id").agg(F.expr("max(report).churned AS label"))
    weight = f"{sign} * n"
    return (
        cases_df.filter("model_id IS NOT NULL")
        .join(labels_df, "case_id")
        .selectExpr(
            *_WEEK_KEYS,
            f"{weight} AS n_predictions",
            f"IF(label = 0 AND NOT flagged, {weight}, 0) AS tn",
            f"IF(label = 0 AND flagged, {weight}, 0) AS fp",
            f"IF(label = 1 AND NOT flagged, {weight}, 0) AS fn",
            f"IF(label = 1 AND flagged, {weight}, 0) AS tp",
        )
    )


class WeeklyPerformance:
    """Confusion counts per model and week, recomputed only for the cases in each micro-batch.

    A label correction must retract its case's predictions from one count and add them to another, which streaming
    aggregations do not support. Each batch is therefore pre-aggregated to a few rows per case and stored, and the
    weekly counts are adjusted by the delta between the affected cases' contributions with and without the batch.
    """

    def __init__(self, output: OutputFolder) -> None:
        week_ddl = "model_id bigint, week_start date"
        report_ddl = "report struct<observed_at: timestamp_ntz, outcome_id: bigint, churned: int>"
        self.cases = BucketedLog(
            output,
            "case_history",
            f"case_id bigint, {week_ddl}, flagged boolean, n bigint, {report_ddl}",
        )
        metric_fields = [
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in _RATE_COLUMNS),
        ]
        self.weeks = VersionedDataset(
            output, "weekly_performance", ", ".join([week_ddl, *metric_fields])
        )

    def _history_of(self, cases_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the given cases' rows from earlier batches, scanning only their buckets."""
        buckets = [
            bucket
            for (bucket,) in cases_df.selectExpr(_CASE_BUCKET).distinct().collect()
        ]
        return self.cases.read(buckets, batch_id).join(cases_df, "case_id", "left_semi")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of deduplicated predictions and outcome reports. Replaying a batch is idempotent."""
        grouped = batch_df.groupBy("case_id", *_WEEK_KEYS, "flagged")
        updates_df = materialize(
            grouped.agg(F.count("*").alias("n"), F.max("report").alias("report"))
        )
        if batch_id == 0:
            counts_df = _tally(updates_df, +1)
        else:
            history_df = self._history_of(updates_df, batch_id)
            deltas_df = _tally(history_df.unionByName(updates_df), +1).unionByName(
                _tally(history_df, -1)
            )
            counts_df = (
                self.weeks.read([batch_id - 1])
                .select(deltas_df.columns)
                .unionByName(deltas_df)
            )
        self.cases.append(updates_df, F.expr(_CASE_BUCKET), batch_id)
        totals_df = counts_df.groupBy(*_WEEK_KEYS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        metrics = confusion_metrics()
        has_labels = F.expr("tn + fp + fn + tp > 0")
        self.weeks.write(
            batch_id,
            totals_df.withColumns(
                {name: F.when(has_labels, metrics[name]) for name in _RATE_COLUMNS}
            ),
        )

    def read(self) -> DataFrame:
        return self.weeks.read(self.weeks.numbers()[-1:]).drop("version")
