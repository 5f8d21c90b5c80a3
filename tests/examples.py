"""Synthetic hospital stays whose risk has linear, quadratic and interaction terms. The last feature is constant."""

import numpy as np

from tests.support import frame, pairwise_auc
from wardcast.models.predictors import expit

N_TRAIN, N_TEST = 2_400, 2_000

RNG = np.random.default_rng(7)
FEATURES = np.column_stack(
    [RNG.normal(size=(N_TRAIN + N_TEST, 8)), np.full(N_TRAIN + N_TEST, 0.1)]
)
TRUE_LOG_ODDS = (
    FEATURES[:, 0]
    + FEATURES[:, 1] ** 2
    + 1.5 * (FEATURES[:, 2] > 0) * (FEATURES[:, 3] > 0)
    - 2.5
)
LABELS = (RNG.random(len(FEATURES)) < expit(TRUE_LOG_ODDS)).astype(int)
TRAIN, TEST = slice(N_TRAIN), slice(N_TRAIN, None)


def holdout_auc(predictor):
    return pairwise_auc(predictor.raw_output(FEATURES[TEST]), LABELS[TEST])
