import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricetide.llm.boosting import fit_booster, fit_calibration


def test_booster_learns_feature_interaction_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 6))
    true_probs = np.where((features[:, 0] > 0.6) & (features[:, 3] < 0.3), 0.9, 0.1)
    labels = (rng.random(len(features)) < true_probs).astype(float)
    booster = fit_booster(features[:10_000], labels[:10_000], trees=40)
    assert (
        abs(booster.probabilities(features[10_000:]) - true_probs[10_000:]).mean()
        < 0.03
    )


def test_monotonic_constraint_holds_for_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    true_probs = np.where(
        (features[:, 0] > 0.5) & (features[:, 0] < 0.8 + features[:, 1] / 5), 0.9, 0.1
    )
    labels = (rng.random(len(features)) < true_probs).astype(float)
    sweeps = np.column_stack(
        [np.tile(np.linspace(-1, 2, 100), 50), features[:50, 1:].repeat(100, 0)]
    )

    def compute_deltas(**options) -> np.ndarray:
        booster = fit_booster(features, labels, trees=20, **options)
        return np.diff(booster.probabilities(sweeps).reshape(50, 100))

    assert compute_deltas().min() < -0.1
    assert (
        compute_deltas(rising=[0]).min() >= 0 and compute_deltas(rising=[0]).max() > 0.1
    )


def test_out_of_range_values_are_clamped_to_training_range():
    features = np.arange(100.0)[:, None]
    booster = fit_booster(features, (features[:, 0] >= 50).astype(float), trees=10)
    below_min, at_min, at_max, above_max = booster.probabilities(
        np.c_[[-1e9, 0, 99, 1e9]]
    )
    assert below_min == at_min < 0.1 and above_max == at_max > 0.9


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 1)), min_size=1))
def test_calibration_matches_isotonic_regression_minimax_formula(samples):
    raw_scores, labels = np.array(samples, float).T
    scores = np.unique(raw_scores)

    def positive_rate(low: float, high: float) -> float:
        return labels[(raw_scores >= low) & (raw_scores <= high)].mean()

    expected = [
        max(
            min(positive_rate(low, high) for high in scores[i:])
            for low in scores[: i + 1]
        )
        for i in range(len(scores))
    ]
    assert fit_calibration(raw_scores, labels).apply(scores) == pytest.approx(expected)
