"""Resumable end-to-end pipeline from the raw export to the risk reports."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.clinical.integrity import count_rows_by_table
from wardcast.ml.models import Boosting
from wardcast.ml.registry import ModelRegistry
from wardcast.plans.features import MATRIX_VIEW, build_feature_views
from wardcast.plans.loading import load_clinical_exports
from wardcast.plans.reporting import publish_risk_reports
from wardcast.plans.scoring import score_and_store_predictions
from wardcast.plans.training import train_readmission_models
from wardcast.sources.csv_files import compute_export_fingerprint
from wardcast.sources.schemas import CLINICAL_TABLES
from wardcast.sources.scratch import short_lived_scratch
from wardcast.sources.versions import VersionStore
from wardcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES = ("load", "features", "train", "score", "report")


@job
def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Load, build features, train, score and report, then return each stage's output row counts.

    A stage is skipped if it has already completed for its current input. An interrupted run
    therefore resumes at the incomplete stage, rerunning a stage invalidates those downstream,
    changing ``boosting`` triggers retraining, and a new export reruns every stage. The export can
    be a directory of CSV files.
    """
    run = PipelineRun(data_dir, Warehouse.for_output(spark, output_dir), boosting)
    for stage in STAGES:
        if run.is_finished(stage):
            logger.info("stage %s is up to date", stage)
        else:
            run.execute(stage)
    return run.inventory()


class PipelineRun:
    """Runs the pipeline stages for one export, checkpointing progress in the output directory."""

    def __init__(
        self, export_dir: str, output: Warehouse, boosting: Boosting = Boosting()
    ):
        spark, output_dir = output.spark, output.home.path
        self._export = Warehouse(spark, export_dir)
        self._output = output
        self._settings = {"train": f" with {boosting}"}
        self._jobs: dict[str, Callable[[], DataFrame]] = {
            "load": partial(load_clinical_exports, spark, export_dir, output_dir),
            "features": partial(build_feature_views, spark, output_dir, output_dir),
            "train": partial(
                train_readmission_models, spark, output_dir, output_dir, boosting
            ),
            "score": partial(
                score_and_store_predictions, spark, output_dir, output_dir
            ),
            "report": partial(publish_risk_reports, spark, output_dir, output_dir),
        }

    def execute(self, stage: str) -> DataFrame:
        """Run one stage on the stored output of its upstream stages and return its result."""
        logger.info("stage %s begins", stage)
        input_state = self._input_state(stage)
        self._progress(stage).record(finished_on=None)
        with short_lived_scratch(self._output.spark):
            result_df = self._jobs[stage]()
        self._progress(stage).record(finished_on=input_state)
        return result_df

    def is_finished(self, stage: str) -> bool:
        progress = self._progress(stage)
        if not progress.exists():
            return False
        return progress.current().details["finished_on"] == self._input_state(stage)

    def inventory(self) -> DataFrame:
        """Return the ``row_count`` of each stage's main artifacts, read back from storage."""
        output = self._output
        report_names = ("monthly_risk_summary", "encounter_class_risk_summary")
        artifacts = {
            "load": {name: output.read(name) for name in CLINICAL_TABLES},
            "features": {MATRIX_VIEW: output.read(MATRIX_VIEW)},
            "train": {
                "metrics": output.spark.range(len(ModelRegistry(output.home).metrics()))
            },
            "score": {
                "readmission_predictions": output.read("readmission_predictions")
            },
            "report": {name: output.report(name).read() for name in report_names},
        }
        count_dfs = [
            count_rows_by_table(tables).select(
                F.col("table_name").alias("artifact"),
                F.lit(stage).alias("stage"),
                "row_count",
            )
            for stage, tables in artifacts.items()
        ]
        return reduce(DataFrame.unionByName, count_dfs)

    def _progress(self, stage: str) -> VersionStore:
        return VersionStore(self._output.home / "progress" / stage)

    def _input_state(self, stage: str) -> str:
        """Fingerprint a stage's input: the export files, or the upstream run and stage settings."""
        if stage == STAGES[0]:
            return compute_export_fingerprint(self._export)
        upstream_progress = self._progress(STAGES[STAGES.index(stage) - 1])
        run_number = (
            upstream_progress.current().number if upstream_progress.exists() else 0
        )
        return f"run {run_number}{self._settings.get(stage, '')}"
