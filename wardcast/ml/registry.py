"""Versioned model registry and batch scoring."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.clinical.risk import PREDICTED_CLASS, SCORE, predicted_class
from wardcast.ml.models import RiskModel
from wardcast.session import run_concurrently
from wardcast.sources.folders import Location
from wardcast.sources.schemas import CLINICAL_TABLES
from wardcast.sources.scratch import get_scratch_root
from wardcast.sources.versions import VersionStore
from wardcast.sources.warehouse import Warehouse

MODEL_VERSION = "boosted_trees_v1"


class ModelRegistry:
    """Stores the latest training run's models and metrics, which are replaced together."""

    def __init__(self, root: Location, name: str = "models"):
        self._versions = VersionStore(root / name)

    @classmethod
    def open(cls, source: Warehouse, folder: str | None) -> ModelRegistry:
        """Open the registry in ``folder``, or else a session-scoped one for the source tables."""
        if folder is not None:
            return cls(Location(source.spark, str(folder)))
        return cls(
            get_scratch_root(source.spark)
            / f"registry-{source.fingerprint(*CLINICAL_TABLES)}"
        )

    def exists(self) -> bool:
        return self._versions.exists()

    def replace(
        self, models: Mapping[str, RiskModel], metrics: Mapping[str, Any]
    ) -> None:
        """Make the models current, and show their metrics in ``models/metrics.json``."""
        with self._versions.publishing(metrics=metrics) as folder:
            save_jobs = [
                partial(model.save, folder / name) for name, model in models.items()
            ]
            run_concurrently(folder.spark, save_jobs)
        (self._versions.home / "metrics.json").write(
            json.dumps(metrics, indent=4).encode()
        )

    def load(self, name: str) -> RiskModel:
        return RiskModel.load(self._versions.current().folder / name)

    def metrics(self) -> dict[str, dict[str, float | None]]:
        return self._versions.current().details["metrics"]


def predictions(
    model: RiskModel, dated_matrix: DataFrame, version: str = MODEL_VERSION
) -> DataFrame:
    """Score a feature matrix that includes a ``discharge_date`` column."""
    return model.score(dated_matrix).select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        predicted_class("risk_score").alias(PREDICTED_CLASS),
        F.col("risk_score").alias(SCORE),
        F.lit(version).alias("model_version"),
    )
