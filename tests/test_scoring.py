"""Tests for training with default settings and for jobs that use the saved models."""

import json
import shutil
import time
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_stay,
    write_tables,
)
from wardcast.clinical import matrix
from wardcast.clinical.cohort import LABEL
from wardcast.plans.scoring import explain_risk_scores, score_and_store_predictions
from wardcast.streaming.risk import stream_score_discharges


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("trained"))


def test_feature_matrix_is_built_once_for_training_and_explanation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        matrix, "feature_matrix", matrix_spy := Mock(wraps=matrix.feature_matrix)
    )
    stays = [make_stay("finished", "a", 0, 1), make_stay("open", "a", 2, None)]
    data_dir = write_tables(tmp_path, patients=[{"patient_id": "a"}], encounters=stays)
    assert explain_risk_scores(spark, data_dir, data_dir).isEmpty()
    assert (tmp_path / "models" / "metrics.json").exists()
    assert matrix_spy.call_count == 1
