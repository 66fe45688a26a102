"""Incremental join of predictions and outcomes on ``case_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.outcomes import HORIZON_DAYS, match_outcomes
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import materialize
from holdfast.sources.versions import BucketedLog, VersionedDataset

# Length in days of the event-time periods that partition the event log.
PERIOD_DAYS = 30

_PREDICTION_SCHEMA = (
    "prediction_id bigint, model_id bigint, score double, scored_at timestamp_ntz"
)
_REPORT_SCHEMA = "outcome_id bigint, churned int, observed_at timestamp_ntz"
_MATCH_SCHEMA = "prediction_id bigint, outcome_id bigint, case_id bigint, model_id bigint, score double, churned int"


def _period_index(offset_days: int = 0) -> Column:
    return F.floor(
        (F.unix_date(F.to_date(F.coalesce("scored_at", "observed_at"))) + offset_days)
        / PERIOD_DAYS
    )


def _select_predictions(events: DataFrame) -> DataFrame:
    predictions = events.filter("prediction_id IS NOT NULL")
    return predictions.select(
        "case_id", "prediction_id", "model_id", "score", "scored_at"
    )


def _select_outcomes(events: DataFrame) -> DataFrame:
    return events.filter("outcome_id IS NOT NULL").select(
        "case_id", "outcome_id", "churned", "observed_at"
    )


class OutcomeJoin:
    """Appends each prediction-outcome pair once, in the batch where the later of the two rows arrives.

    Late data is never dropped, so a stream-stream join would keep both streams in state indefinitely. It would also
    send all rows of a hot ``case_id`` to one task. Instead, events are partitioned by period. Each batch reads only the
    periods that could contain a match and uses batch joins, where adaptive query execution handles skew.
    """

    def __init__(self, output: OutputFolder) -> None:
        self.arrivals = BucketedLog(
            output,
            "arrivals",
            f"case_id bigint, {_PREDICTION_SCHEMA}, {_REPORT_SCHEMA}",
        )
        self.matches = VersionedDataset(
            output, "labelled_predictions", f"{_MATCH_SCHEMA}, lag_days int"
        )

    def _within_reach(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' events in periods within the horizon after a new prediction or before a new outcome."""
        lookahead = F.sequence(_period_index(), _period_index(HORIZON_DAYS))
        lookback = F.sequence(_period_index(-HORIZON_DAYS), _period_index())
        periods = batch.select(
            F.explode(F.when(F.isnull("outcome_id"), lookahead).otherwise(lookback))
        ).distinct()
        return self.arrivals.read([period for (period,) in periods.collect()], batch_id)

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Process a batch of already deduplicated predictions and outcomes. Idempotent per batch."""
        new_events = materialize(events)
        matches = match_outcomes(
            _select_predictions(new_events), _select_outcomes(new_events)
        )
        if batch_id > 0:
            prior_events = self._within_reach(new_events, batch_id)
            matches = matches.unionByName(
                match_outcomes(
                    _select_predictions(new_events), _select_outcomes(prior_events)
                )
            )
            matches = matches.unionByName(
                match_outcomes(
                    _select_predictions(prior_events), _select_outcomes(new_events)
                )
            )
        self.arrivals.append(new_events, _period_index(), batch_id)
        self.matches.write(batch_id, matches)

    def read(self) -> DataFrame:
        return self.matches.read(self.matches.numbers()).drop("version")
