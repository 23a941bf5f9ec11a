"""Batch scoring and explanation jobs for the saved gradient-boosted trees model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.clinical.risk import HIGH_RISK
from wardcast.ml.models import BOOSTED_TREES, RiskModel
from wardcast.ml.registry import ModelRegistry, predictions
from wardcast.ml.splits import with_bucket, with_fold
from wardcast.ml.trees import risk_factors
from wardcast.plans.features import get_current_matrix, get_dated_matrix
from wardcast.plans.training import train_and_save, train_readmission_models
from wardcast.sources.schemas import READMISSION_PREDICTIONS
from wardcast.sources.scratch import materialize
from wardcast.sources.warehouse import Warehouse


@job
def score_and_store_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    matrix: DataFrame | None = None,
) -> DataFrame:
    """Score the feature matrix with the saved model and overwrite the predictions table.

    The new version is committed only if its row count matches the matrix. Pass ``matrix`` to
    reuse a dated feature matrix already built for ``data_dir``.
    """
    model = load_or_train_model(spark, data_dir, output_dir)
    if matrix is None:
        matrix = get_dated_matrix(spark, data_dir)
    scored_df = predictions(model, matrix)
    output_df = scored_df.withColumns(
        {
            "prediction_id": F.monotonically_increasing_id() + 1,
            "scored_at": F.current_timestamp(),
        }
    )
    table = Warehouse.for_output(spark, output_dir).table("readmission_predictions")
    table.replace(
        output_df.select(*READMISSION_PREDICTIONS.names), expected_rows=matrix.count()
    )
    return table.read().select(*scored_df.columns)


@job
def explain_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = HIGH_RISK,
    factors: int = 3,
) -> DataFrame:
    """Return the top ``factors`` features that increase each high-risk discharge's score.

    If no models are saved yet, they are trained on the same matrix snapshot that is explained.
    """
    registry = ModelRegistry.open(Warehouse(spark, data_dir), output_dir)
    matrix = get_current_matrix(spark, data_dir)
    if not registry.exists():
        matrix = materialize(with_bucket(matrix), "matrix")
        train_and_save(with_fold(matrix), registry)
    return risk_factors(registry.load(BOOSTED_TREES), matrix, threshold, factors)


def load_or_train_model(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> RiskModel:
    """Load the boosted trees model, first training and saving both models if none are saved."""
    registry = ModelRegistry.open(Warehouse(spark, data_dir), output_dir)
    if not registry.exists():
        train_readmission_models(spark, data_dir, output_dir)
    return registry.load(BOOSTED_TREES)
