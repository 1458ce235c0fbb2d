"""Tests for peak memory usage when fitting the toxicity SVM. The words are randomly generated."""

import random
from string import ascii_lowercase

import numpy as np

from rentlens.llm.string_kernel import fit_svm
from tests.helpers import measure_peak_bytes


def test_fit_svm_holds_only_one_copy_of_the_kernel_matrix():
    rng = random.Random(3)
    words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(6000)]
    labels = np.where(np.arange(len(words)) % 2, 1.0, -1.0)
    landmarks = words[:200]
    peak_bytes = measure_peak_bytes(
        lambda: fit_svm(words, labels, np.ones(len(words)), landmarks)
    )
    assert peak_bytes < 1.5 * 8 * len(words) * len(landmarks)
