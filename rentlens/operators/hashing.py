"""Deterministic pseudo-random numbers derived from keys, so that task retries produce the same values."""

import numpy as np

# Constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def hash64(keys: np.ndarray, *salts: int | np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of integer ``keys`` and ``salts``, using NumPy broadcasting for arrays."""
    bits = np.atleast_1d(keys).astype(np.uint64)
    for salt in salts:
        bits = bits + (
            np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)
        ) * np.uint64(_INCREMENT)
        for shift, multiplier in _MIX_STEPS:
            bits ^= bits >> np.uint64(shift)
            bits *= np.uint64(multiplier)
        bits ^= bits >> np.uint64(31)
    return bits


def uniform(keys: np.ndarray, *salts: int | np.ndarray) -> np.ndarray:
    """Return uniform samples in [0, 1)."""
    return (hash64(keys, *salts) >> np.uint64(11)) * 2.0**-53


def normal(keys: np.ndarray, *salts: int | np.ndarray) -> np.ndarray:
    """Return standard normal samples using the Box-Muller transform."""
    bits = hash64(keys, *salts)
    return np.sqrt(-2 * np.log1p(-uniform(bits, 0))) * np.cos(
        2 * np.pi * uniform(bits, 1)
    )
