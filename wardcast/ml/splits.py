"""Deterministic splits of the feature matrix, based on ID hashes and independent of row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.clinical.cohort import LABEL

SEED = 42
TEST_FRACTION = 0.2

# Hashes of unique IDs are uniform, so a hex prefix of this length gives 4,096 evenly sized buckets.
_BUCKET_DIGITS = 3


def with_bucket(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the hash bucket used by :func:`with_fold`. Persisting it avoids rehashing every row."""
    if _bucket_column_name(seed) in df.columns:
        return df
    return df.withColumn(
        _bucket_column_name(seed),
        F.left(_hash_encounter_id(seed), F.lit(_BUCKET_DIGITS)),
    )


def with_fold(
    matrix: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``fold`` (``'train'`` or ``'test'``), stratified by label and exact to the nearest row.

    The test set holds the rows with the lowest MD5 hash of ID and seed. To avoid a global sort,
    only each label's cutoff row is looked up; other rows are compared with it without a shuffle.
    """
    bucketed = with_bucket(matrix, seed)
    bucket = F.col(_bucket_column_name(seed))
    sort_key = F.struct(_hash_encounter_id(seed).alias("digest"), "encounter_id")
    ids = bucketed.select(LABEL, bucket.alias("bucket"), "encounter_id")

    is_test = F.lit(False)
    for cutoff in _find_test_cutoffs(ids, sort_key, test_fraction).collect():
        key_in_range = sort_key <= F.struct(*map(F.lit, cutoff.place))
        in_range = F.when(bucket == cutoff.bucket, key_in_range).otherwise(
            bucket < cutoff.bucket
        )
        is_test |= (F.col(LABEL) == cutoff[LABEL]) & in_range
    fold = F.when(is_test, "test").otherwise("train")
    return bucketed.withColumn("fold", fold).drop(_bucket_column_name(seed))


def filter_by_fold(df: DataFrame, fold: str) -> DataFrame:
    return df.filter(F.col("fold") == fold)


def assign_patient_fold(num_folds: int, seed: int = SEED) -> Column:
    """Return a fold number shared by all rows of a patient, without stratifying by label."""
    return F.pmod(F.xxhash64("patient_id", F.lit(seed)), F.lit(num_folds)).cast("int")


def class_weights(df: DataFrame, test_fraction: float = 0.0) -> DataFrame:
    """Compute each label's training row count and the weights that correct class imbalance.

    ``balanced_weight`` gives each class half of the total weight. ``boosting_weight`` keeps the
    negatives at 1 and upweights the positives to the same total. If ``df`` is not yet split, pass
    ``test_fraction``: split sizes are exact, so they can be derived without running the split.
    """
    class_counts = [F.count_if(F.col(LABEL) == label) for label in (0, 1)]
    train_counts = F.array(
        *[n - _test_row_count(n, test_fraction) for n in class_counts]
    )
    negatives = F.col("sizes")[0]
    positives = F.col("sizes")[1]
    class_count = F.col("train_rows")
    return (
        df.agg(train_counts.alias("sizes"))
        .select("sizes", F.posexplode("sizes").alias(LABEL, "train_rows"))
        .filter(class_count > 0)
        .select(
            LABEL,
            class_count,
            ((negatives + positives) / (2 * class_count)).alias("balanced_weight"),
            (negatives / class_count).alias("boosting_weight"),
        )
    )


def _find_test_cutoffs(
    df: DataFrame, sort_key: Column, test_fraction: float
) -> DataFrame:
    """Find each label's last test row, if any, using bucket counts to rank only its bucket."""
    label_window = Window.partitionBy(LABEL)
    test_count = _test_row_count(F.sum("count").over(label_window), test_fraction)
    preceding_count = F.sum("count").over(label_window.orderBy("bucket")) - F.col(
        "count"
    )
    cutoff_buckets = (
        df.groupBy(LABEL, "bucket")
        .count()
        .withColumn("taken", test_count - preceding_count)
        .filter(F.col("taken").between(1, F.col("count")))
    )
    rank_window = Window.partitionBy(LABEL, "bucket").orderBy("place")
    return (
        df.join(F.broadcast(cutoff_buckets), [LABEL, "bucket"])
        .withColumn("place", sort_key)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") == F.col("taken"))
    )


def _hash_encounter_id(seed: int) -> Column:
    return F.md5(F.concat("encounter_id", F.lit(f":{seed}")))


def _bucket_column_name(seed: int) -> str:
    return f"bucket_of_seed_{seed}"


def _test_row_count(row_count: Column, test_fraction: float) -> Column:
    return F.round(row_count * test_fraction).cast("long")
