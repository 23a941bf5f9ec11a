"""Patient segmentation by acute care utilisation."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.clinical.cohort import LABEL
from wardcast.ml.models import ConvergenceError, repartition_for_training
from wardcast.ml.splits import SEED
from wardcast.sources.scratch import materialize

_MAX_ITERATIONS = 300
_MAX_STARTS = 10
_INIT_STEPS = 4


def cluster_patients(matrix: DataFrame, num_segments: int) -> DataFrame:
    """Run k-means on patients' standardised stays, conditions, medications and readmission rate."""
    usage = materialize(
        matrix.groupBy("patient_id").agg(
            F.count("*").alias("acute_stays"),
            F.avg("active_conditions").alias("mean_conditions"),
            F.avg("unique_medications_prescribed").alias("mean_medications"),
            F.avg(LABEL).alias("readmitted_share"),
        ),
        "patient-usage",
    )
    # Log-transform the stay count so that high-utilisation outliers do not each form a cluster.
    features = [
        F.log("acute_stays"),
        F.col("mean_conditions"),
        F.col("mean_medications"),
        F.col("readmitted_share"),
    ]
    k = usage.select(*features).distinct().limit(num_segments).count()
    if k < 2:
        return usage.withColumn("segment", F.lit(0))

    assembled = usage.withColumn(
        "features", array_to_vector(F.array(*_standardise_features(usage, features)))
    )
    train_df = repartition_for_training(assembled, "patient_id", usage.count())
    # Retry with the next seed if a run fails to converge or produces an empty cluster.
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=k,
            seed=SEED + attempt,
            initSteps=_INIT_STEPS,
            maxIter=_MAX_ITERATIONS,
            predictionCol="segment",
        ).fit(train_df)
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        if non_empty_clusters == k and model.summary.numIter < _MAX_ITERATIONS:
            return model.transform(train_df).drop("features")
    raise ConvergenceError(
        f"none of {_MAX_STARTS} starts of k-means settled on {k} segments"
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *[
            F.struct(F.avg(col), F.var_pop(col), F.min(col) == F.max(col))
            for col in features
        ]
    ).first()
    return [
        F.lit(0.0) if is_constant else (col - mean) / math.sqrt(variance)
        for col, (mean, variance, is_constant) in zip(features, stats)
    ]
