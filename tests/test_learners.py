"""Tests for the learners: optimality where verifiable, held-out accuracy otherwise, and no data leakage."""

import logging
from dataclasses import replace

import numpy as np
import pytest

from tests.examples import N_TRAIN
from wardcast.errors import MissingTableError, SizeLimitExceededError
from wardcast.models import logistic, store, training_rows, tree_table
from wardcast.models.boosting import Boosted
from wardcast.models.forest import Forest
from wardcast.models.logistic import LogisticParams
from wardcast.models.scoring import score

SMALL_LEARNERS = (
    LogisticParams(c=0.1),
    Forest(n_trees=40),
    Boosted(n_trees=60, max_depth=3, learning_rate=0.1),
)


@pytest.fixture
def several_partitions(monkeypatch):
    monkeypatch.setattr(training_rows, "ROWS_PER_PARTITION", N_TRAIN // 3)


def test_loading_missing_model_or_oversized_tree_raises(
    spark, ward, tmp_path, monkeypatch
):
    with pytest.raises(MissingTableError):
        store.load_model(spark, str(tmp_path))
    monkeypatch.setattr(tree_table, "MAX_TREE_NODES", 5)
    with pytest.raises(SizeLimitExceededError):
        store.read_tree_models(ward.sources, ward.linear_model.inputs)
