"""Feature profiling and preprocessing steps, each exposed as a standalone job for inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardcast.catalog import job
from wardcast.clinical.cohort import LABEL
from wardcast.ml import screening, splits
from wardcast.ml.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from wardcast.ml.preprocessing import Categories, Preprocessor, fit_numbers
from wardcast.operators.profiles import compute_approx_quantiles
from wardcast.plans.features import get_current_matrix, get_dated_matrix
from wardcast.sources.scratch import materialize
from wardcast.sources.versions import VersionStore
from wardcast.sources.warehouse import Warehouse


@job
def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of each numeric feature to spot outliers before training."""
    numeric_df = get_current_matrix(spark, data_dir, NUMERIC_FEATURES)
    return compute_approx_quantiles(numeric_df, percents).withColumnRenamed(
        "column", "feature"
    )


@job
def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate ROC-AUC per numeric feature to find uninformative features and leakage."""
    return screening.compute_univariate_auc(get_current_matrix(spark, data_dir))


@job
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each numeric feature's mean and missing values by year to explain score drift."""
    return screening.compute_yearly_feature_drift(get_dated_matrix(spark, data_dir))


@job
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each matrix row a fold: exactly 20% of each class is ``test``, the rest ``train``."""
    return folded_matrix(spark, data_dir, features=())


@job
def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training row count per label and the class weight used by each model."""
    return splits.class_weights(
        get_current_matrix(spark, data_dir, [LABEL]), splits.TEST_FRACTION
    )


@job
def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric feature values with the exact median of the training set."""
    df = folded_matrix(spark, data_dir, NUMERIC_FEATURES)
    fitted_features = fit_numbers(splits.filter_by_fold(df, "train"))
    return df.select(
        "encounter_id", *[f.filled().alias(f.name) for f in fitted_features]
    )


@job
def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the imputed numeric features to mean 0 and variance 1 on the training set."""
    df = folded_matrix(spark, data_dir, NUMERIC_FEATURES)
    fitted_features = fit_numbers(splits.filter_by_fold(df, "train"))
    return df.select(
        "encounter_id", *[f.scaled().alias(f.name) for f in fitted_features]
    )


@job
def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical feature values with the mode of the training set."""
    df = folded_matrix(spark, data_dir, CATEGORICAL_FEATURES)
    categories = Categories.fit(splits.filter_by_fold(df, "train"))
    return df.select(
        "encounter_id", *[f.filled().alias(f.name) for f in categories.features]
    )


@job
def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot indices of each row's categories. Values unseen in training have none."""
    df = folded_matrix(spark, data_dir, CATEGORICAL_FEATURES)
    return Categories.fit(splits.filter_by_fold(df, "train")).one_hot_rows(df)


@job
def preprocess_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build feature vectors and save the fitted preprocessor in ``preprocessing/`` for new data."""
    df = folded_matrix(spark, data_dir)
    preprocessor = Preprocessor.fit(splits.filter_by_fold(df, "train"))
    version_store = VersionStore(
        Warehouse.for_output(spark, output_dir).home / "preprocessing"
    )
    with version_store.publishing() as version_dir:
        preprocessor.save(version_dir)
    return preprocessor.with_vector_parts(df).select(
        "encounter_id", "fold", LABEL, "numeric_values", "hot_positions", "vector_size"
    )


def folded_matrix(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Materialize the matrix's id, label and ``features`` for reuse, and add each row's fold."""
    df = get_current_matrix(spark, data_dir, ["encounter_id", LABEL, *features])
    return splits.with_fold(materialize(splits.with_bucket(df), "matrix"))
