"""Model tests on the largest sample dataset, which is big enough to assess model quality."""

from itertools import product

import pytest
from pyspark import SparkContext

from tests.support import FAST_BOOSTING_PARAMS, assert_same_rows
from wardcast.clinical.cohort import LABEL
from wardcast.ml.models import TrainingSet
from wardcast.ml.splits import filter_by_fold
from wardcast.plans.preparation import folded_matrix
from wardcast.session import settings


@pytest.fixture(scope="module")
def rows(spark, large_dir):
    return folded_matrix(spark, large_dir)


def test_boosted_trees_are_independent_of_core_and_partition_count(
    spark, rows, monkeypatch
):
    def train_and_score(parallelism: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        with settings(spark, {"spark.sql.shuffle.partitions": parallelism}):
            train_df = filter_by_fold(rows, "train").repartition(parallelism)
            assert train_df.count() > 10_000
            model = TrainingSet.prepare(train_df).fit_boosted_trees(
                FAST_BOOSTING_PARAMS
            )
        return model.score(rows).select("encounter_id", "risk_score")

    assert_same_rows(train_and_score(2), train_and_score(5))
