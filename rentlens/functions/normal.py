"""Vectorized standard normal distribution functions, which neither Spark SQL nor NumPy provides."""

import math

import numpy as np

_SERIES_CUTOFF = 3.0
_NUM_TERMS = 50
_NEWTON_STEPS = 6


def log_cdf(z_scores: np.ndarray) -> np.ndarray:
    """Return the log of the CDF, which stays accurate even where the CDF itself underflows.

    Uses a power series near 0 (Marsaglia, 2004) and Laplace's continued fraction in the tails.
    """
    abs_z = np.abs(z_scores)
    log_tails = np.empty(len(z_scores))
    is_central = abs_z < _SERIES_CUTOFF
    central_z = abs_z[is_central]
    tail_z = abs_z[~is_central]
    squares = central_z * central_z
    series = 1.0
    fraction = tail_z
    for term in range(_NUM_TERMS, 0, -1):
        series = 1 + series * squares / (2 * term + 1)
        fraction = tail_z + term / fraction
    log_tails[is_central] = np.log(
        0.5 - np.exp(_log_density(central_z)) * central_z * series
    )
    log_tails[~is_central] = _log_density(tail_z) - np.log(fraction)
    return np.where(z_scores < 0, log_tails, np.log1p(-np.exp(log_tails)))


def quantile(probabilities: np.ndarray) -> np.ndarray:
    """Return the inverse CDF, using Newton's method on the log CDF, which is concave."""
    targets = np.log(np.minimum(probabilities, 1 - probabilities))
    z_scores = -np.sqrt(2 * (math.log(0.5) - targets))
    for _ in range(_NEWTON_STEPS):
        log_probs = log_cdf(z_scores)
        z_scores -= (log_probs - targets) * np.exp(log_probs - _log_density(z_scores))
    return np.copysign(z_scores, probabilities - 0.5)


def _log_density(z_scores: np.ndarray) -> np.ndarray:
    return -(z_scores * z_scores + math.log(math.tau)) / 2
