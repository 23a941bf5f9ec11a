"""The two readmission models: a logistic regression baseline and gradient-boosted trees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardcast.clinical.cohort import LABEL
from wardcast.ml.features import NUMERIC_FEATURES
from wardcast.ml.preprocessing import Preprocessor
from wardcast.ml.splits import SEED, class_weights
from wardcast.sources.folders import Location
from wardcast.sources.scratch import enable_checkpoints

LOGISTIC_REGRESSION = "logistic_regression"
BOOSTED_TREES = "boosted_trees"

_MAX_LOGISTIC_ITERATIONS = 1_000
# Training stops once an iteration reduces the total loss by less than this. A tolerance on the mean
# loss would stop training on large datasets before the coefficients of rare categories converge.
_LOSS_TOLERANCE = 1e-5
_MIN_TOLERANCE = 1e-12

# The estimators run hundreds of short jobs on the same data. Tiny partitions are mostly overhead and
# huge ones overflow the executor cache, so scale up the partition count first, then partition size.
_MIN_ROWS_PER_TASK = 3_000
_MAX_ROWS_PER_TASK = 500_000
_TARGET_TASK_COUNT = 32


class ConvergenceError(RuntimeError):
    """Raised when training reaches its iteration limit, so the model may not have converged."""


def repartition_for_training(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort ``df`` deterministically by its unique ``key``, then checkpoint it.

    Spark ML estimators sample per partition. With a deterministic layout, the same seed produces
    the same model on any cluster.
    """
    spark = df.sparkSession
    num_partitions = max(
        min(math.ceil(row_count / _MIN_ROWS_PER_TASK), _TARGET_TASK_COUNT),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )
    enable_checkpoints(spark)
    return df.repartition(num_partitions, key).sortWithinPartitions(key).checkpoint()


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees."""

    rounds: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    seed: int = SEED
    min_rows_per_leaf: int = 10


@dataclass(frozen=True)
class RiskModel:
    """A classifier bundled with its preprocessor, for scoring raw feature matrix rows.

    If the training data has only one class, no classifier is fitted and every row is scored as
    ``only_label``, which is None if the training data was empty.
    """

    preprocessor: Preprocessor
    classifier: ProbabilisticClassificationModel | None
    only_label: int | None = None

    @classmethod
    def load(cls, folder: Location) -> RiskModel:
        preprocessor = Preprocessor.load(folder / "preprocessing")
        if not (folder / "classifier").exists():
            return cls(preprocessor, None, (folder / "only_label.json").read_json())
        return cls(
            preprocessor, PipelineModel.load((folder / "classifier").path).stages[0]
        )

    def save(self, folder: Location) -> None:
        self.preprocessor.save(folder / "preprocessing")
        if self.classifier is None:
            (folder / "only_label.json").create_json(self.only_label)
        else:
            PipelineModel([self.classifier]).save((folder / "classifier").path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk_score``, the predicted probability of readmission."""
        features_df = (
            df if self.classifier is None else self.preprocessor.with_vector(df)
        )
        return self.score_vectors(features_df, "risk_score").drop("features")

    def score_vectors(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col`` to rows that already have ``features``."""
        if self.classifier is None:
            return features_df.withColumn(
                output_col, F.lit(self.only_label).cast("double")
            )
        risk_score = vector_to_array("probability")[1]
        return self.classifier.transform(features_df).select(
            *features_df.columns, risk_score.alias(output_col)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is preprocessed once and reused across models."""

    preprocessor: Preprocessor
    vectors: DataFrame | None
    weights: list[Row]

    @classmethod
    def prepare(
        cls, train_df: DataFrame, numeric_features: Sequence[str] = NUMERIC_FEATURES
    ) -> TrainingSet:
        """Fit the preprocessor, compute class weights and checkpoint the feature vectors."""
        preprocessor = Preprocessor.fit(train_df, numeric_features)
        weights = sorted(class_weights(train_df).collect())
        if len(weights) < 2:
            return cls(preprocessor, None, weights)
        features_df = preprocessor.with_vector(train_df).select(
            "encounter_id", "features", LABEL
        )
        row_count = sum(row.train_rows for row in weights)
        return cls(
            preprocessor,
            repartition_for_training(features_df, "encounter_id", row_count),
            weights,
        )

    @property
    def size(self) -> int:
        return sum(row.train_rows for row in self.weights)

    def fit_logistic(self) -> RiskModel:
        """Fit logistic regression on the class-balanced log loss plus half the squared L2 norm."""
        # Spark divides the loss by the total weight, which is the row count for balanced weights.
        row_count = max(self.size, 1)
        estimator = LogisticRegression(
            regParam=1 / row_count,
            standardization=False,
            maxIter=_MAX_LOGISTIC_ITERATIONS,
            tol=max(_LOSS_TOLERANCE / row_count, _MIN_TOLERANCE),
        )
        model = self._fit(estimator, "balanced_weight")
        if (
            model.classifier
            and model.classifier.summary.totalIterations >= estimator.getMaxIter()
        ):
            raise ConvergenceError(
                f"the logistic fit took all {estimator.getMaxIter()} iterations"
            )
        return model

    def fit_boosted_trees(self, params: Boosting = Boosting()) -> RiskModel:
        """Fit gradient-boosted trees on the log loss, giving both classes equal total weight."""
        estimator = GBTClassifier(
            maxIter=params.rounds,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            seed=params.seed,
            minInstancesPerNode=params.min_rows_per_leaf,
        )
        return self._fit(estimator, "boosting_weight")

    def _fit(self, estimator: ProbabilisticClassifier, weight_col: str) -> RiskModel:
        if self.vectors is None:
            only_label = self.weights[0][LABEL] if self.weights else None
            return RiskModel(self.preprocessor, None, only_label)
        negative_weight, positive_weight = (row[weight_col] for row in self.weights)
        weighted_df = self.vectors.withColumn(
            "weight",
            F.when(F.col(LABEL) == 1, positive_weight).otherwise(negative_weight),
        )
        classifier = (
            estimator.setLabelCol(LABEL).setWeightCol("weight").fit(weighted_df)
        )
        return RiskModel(self.preprocessor, classifier)
