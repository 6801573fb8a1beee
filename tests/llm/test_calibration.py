"""The logistic fit behind the text scores."""

import numpy as np

from planlens.llm.compression import fit_logistic, logistic


def test_fit_settles_where_classes_lie_far_apart():
    rng = np.random.default_rng(1)
    labels = np.repeat([0, 1], (300, 3000))
    one = np.where(labels == 1, rng.normal(3, 0.2, 3300), rng.normal(-2, 2, 3300))
    features = np.column_stack([one, one**2, 40 * one + rng.normal(0, 1, 3300)])
    chance = logistic(features, fit_logistic(features, labels))
    assert np.mean((chance >= 0.5) == labels) > 0.97
    assert chance[labels == 1].min() > chance[labels == 0].mean()
