"""Shared logic for modelling runs: reusing an earlier run's split and features, and writing run reports."""

import platform
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

import holdfast
from holdfast.config import SplitSettings
from holdfast.learning.dataset import ModelData, prepare_split
from holdfast.learning.search import TEST_RESULT_COLUMNS, TunedModel, summarize
from holdfast.learning.stored import FittedModel
from holdfast.operators import records, splits
from holdfast.plans.models import store_top_features
from holdfast.plans.preparation import describe_base, store_model_base, store_split
from holdfast.schema import OBJECTIVES, ROW_ID
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import materialize
from holdfast.sources.tables import create_local_table


class ProtocolError(RuntimeError):
    """Raised when a run would violate, or has violated, the evaluation protocol that keeps its test results valid."""


def _accepted_features(output: OutputFolder) -> dict[str, Any]:
    return (
        output.read_document("accepted_features")
        if output.has("accepted_features")
        else {}
    )


def _has_split(output: OutputFolder) -> bool:
    return output.has("split") and output.has("split_config")


def validate_and_store_model_base(
    raw_df: DataFrame, output: OutputFolder, settings: SplitSettings
) -> DataFrame:
    """Check that any saved split and accepted features are consistent with the export, then store its model base.

    A mismatch raises ``ProtocolError`` before anything is written.
    """
    accepted = _accepted_features(output)
    if _has_split(output) or accepted:
        base_metadata = describe_base(records.labelled_base(raw_df))
        split_config = (
            output.read_document("split_config")
            if _has_split(output)
            else settings.of_split | base_metadata
        )
        if split_config["fingerprint"] != base_metadata["fingerprint"]:
            raise ProtocolError(
                f"the split in {output.root} was made for other data; evaluate the features again"
            )
        if (
            "basis" in accepted and accepted["basis"]["split"] != split_config
        ):  # Hand-written lists have no "basis"
            raise ProtocolError(
                f"the features in {output.root} were chosen under another split; evaluate them again"
            )
    return store_model_base(raw_df, output)


@dataclass(frozen=True)
class Study:
    """A model base prepared with the split and the accepted features from its output folder."""

    output: OutputFolder
    settings: SplitSettings
    split_config: Mapping[str, Any]
    features: Sequence[str]
    tolerances: Mapping[str, float] | None
    data: ModelData

    @classmethod
    def open(
        cls, base: DataFrame, output: OutputFolder, settings: SplitSettings
    ) -> "Study":
        """Load the saved split and accepted features for this base, creating and writing a split if none exists."""
        labelled_df = records.filter_labelled(base)
        if _has_split(output):
            split = materialize(
                splits.restore_split(labelled_df, output.read_table("split"))
            )
        else:
            split = store_split(labelled_df, output, settings)
        split_config = output.read_document("split_config")

        accepted = _accepted_features(output)
        features = sorted(
            {name for objective in OBJECTIVES for name in accepted.get(objective) or ()}
        )
        data = prepare_split(split, settings, features=features)
        return cls(
            output,
            settings,
            split_config,
            features,
            accepted.get("basis", {}).get("tolerances"),
            data,
        )

    def _store_models(
        self, folder: OutputFolder, models: Sequence[TunedModel]
    ) -> list[str]:
        """Write the model comparison and the per-model artifacts, and return the artifact names.

        The per-model artifacts are the trials, thresholds, features, settings and, for forests, the trees.
        """
        reports = {
            "comparison": summarize(folder.spark, models).select(
                "model", *TEST_RESULT_COLUMNS
            )
        }
        forests = {}
        for model in models:
            reports[f"{model.name}/trials"] = model.leaderboard
            reports[f"{model.name}/thresholds"] = model.threshold_table
            if model.forest:
                FittedModel(
                    model.name, model.forest, model.threshold, self.data.n_training
                ).save(folder)
                forests[model.name] = model.forest
            else:
                feature_rows = [(name,) for name in model.features]
                reports[f"{model.name}/features"] = create_local_table(
                    folder.spark, feature_rows, "feature_name string"
                )
        folder.write_reports(reports)
        if forests:
            store_top_features(forests, folder)
        folder.write_document(
            "best_settings", {model.name: _describe_model(model) for model in models}
        )
        forest_artifacts = [
            f"{name}/{artifact}"
            for name in forests
            for artifact in ("features", "model", "trees")
        ]
        return [*reports, *forest_artifacts, "best_settings"]

    def _check(self, models: Sequence[TunedModel]) -> dict[str, bool]:
        data, n_folds = self.data, self.settings.n_folds

        def thresholds_valid(objective: str) -> bool:
            return all(
                0 <= model.threshold <= 1
                for model in models
                if model.search.rule.objective == objective
            )

        return {
            "train_test_disjoint": data.training.join(
                data.held_out, ROW_ID, "left_semi"
            ).isEmpty(),
            "threshold_acc_valid": thresholds_valid("accuracy"),
            "threshold_rec_valid": thresholds_valid("recall"),
            "all_folds_scored": all(
                len(model.fold_scores) == n_folds for model in models
            ),
            "all_test_rows_scored": all(
                model.test.n == data.n_held_out for model in models
            ),
        }

    def conclude(
        self,
        name: str,
        models: Sequence[TunedModel],
        checks: Mapping[str, bool] | None = None,
        findings: Mapping[str, Any] | None = None,
    ) -> None:
        """Write model results and a ``run_report`` to subfolder ``name``; raise ``ProtocolError`` if a check fails."""
        folder = self.output.subfolder(name)
        artifacts = self._store_models(folder, models)
        checks = {
            **self._check(models),
            **(checks or {}),
            "artifacts_exist": all(map(folder.has, artifacts)),
        }
        versions = {
            "holdfast": holdfast.__version__,
            "python": platform.python_version(),
            "spark": folder.spark.version,
            "numpy": np.__version__,
            "pyarrow": pa.__version__,
        }
        report = {
            "finished_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "versions": versions,
            "settings": {
                **asdict(self.settings),
                "test_size": self.split_config["test_size"],
            },
            "base": self.output.read_document("model_base_summary"),
            "split": {
                **self.split_config,
                "n_train_val": self.data.n_training,
                "n_test": self.data.n_held_out,
            },
            "n_fit_rows": self.data.n_fit_rows,
            "accepted_features": self.features,
            "tolerances": self.tolerances,
            "models": {model.name: _describe_model(model) for model in models},
            "checks": checks,
            **(findings or {}),
        }
        folder.write_document("run_report", report)
        folder.require([*artifacts, "run_report"])
        if failed := [check for check, passed in checks.items() if not passed]:
            raise ProtocolError(
                f"checks {failed} failed; see {folder.path('run_report')}"
            )


def _describe_model(model: TunedModel) -> dict[str, Any]:
    return {
        "best_params": model.setting.parameters,
        "n_settings_tried": len(model.search.settings),
        "cv_score": model.cv_score,
        "threshold": model.threshold,
        "threshold_rule": asdict(model.search.rule),
    }
