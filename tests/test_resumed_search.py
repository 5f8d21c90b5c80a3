"""Tests for resuming an interrupted hyperparameter search."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from tests.support import get_data_folder, collect_sorted
from wardcast.models.boosting import Boosted
from wardcast.models.forest import Forest
from wardcast.models.logistic import LogisticParams
from wardcast.queries import training

GRIDS = {
    LogisticParams: {"c": (0.1,)},
    Forest: {"n_trees": (5,), "max_depth": (3,)},
    Boosted: {"n_trees": (2, 6)},
}


def snapshot_records(folder):
    return {
        path: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in Path(folder).glob("*/*.json")
    }


def test_resumed_search_covers_full_grids_across_two_runs(spark):
    fits = training.resumable_search(spark, get_data_folder("sf0.01")).toPandas()
    assert fits.groupby("family").size().to_dict() == {
        "boosted": 75,
        "forest": 75,
        "logistic": 35,
    }
    assert set(fits.written_by_start[fits.family != "logistic"]) == {1, 2}
    by_candidate = fits.groupby(["family", "candidate"])
    assert (by_candidate.held_out_n.transform("sum") == fits.train_n).all()
    assert np.allclose(by_candidate.roc_auc.transform("mean"), fits.cv_roc_auc)
    best_auc = fits[fits.is_best].groupby("family").cv_roc_auc
    assert best_auc.size().tolist() == [5] * 3 and best_auc.max().equals(
        fits.groupby("family").cv_roc_auc.max()
    )
    assert best_auc.max().min() > 0.7


def test_search_returns_no_fits_with_too_few_stays(spark, ward_folder):
    assert collect_sorted(training.resumable_search(spark, ward_folder)) == []
