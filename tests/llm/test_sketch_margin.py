"""The sketch filter must let through nearly all pairs at the wanted similarity, and no more than that needs."""

import numpy as np
import pytest

from adtrail.llm.near_duplicates import SAMPLES, SKETCH_BITS, most_differing_bits


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_margin_is_four_deviations_of_simulated_sketches(percent):
    rng = np.random.default_rng(3)
    differing = []
    for samples in rng.binomial(SAMPLES, 1 - percent / 100, 5000):
        toggles = rng.integers(0, SKETCH_BITS, 2 * samples)
        differing.append((np.bincount(toggles, minlength=SKETCH_BITS) & 1).sum())
    assert most_differing_bits(percent) == pytest.approx(np.mean(differing) + 4 * np.std(differing), abs=4)


def test_equal_sets_have_equal_sketches():
    assert most_differing_bits(100) == 0
