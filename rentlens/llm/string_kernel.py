"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and a support vector machine on its Nystroem features.

A string is represented by its short character subsequences, with weights that decay for each skipped character.
A word with one letter inserted or deleted therefore remains similar to the original.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentlens.llm.texts import to_code_points, group_ids_from_sizes, ranges

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED_CHARS = 2
DECAY = 0.8
FEATURE_BITS = 22
_STRINGS_PER_BATCH = 1024
_EXAMPLES_PER_BATCH = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NEWTON_STEPS = 50


class SubsequenceEmbedding(NamedTuple):
    """Sparse unit vectors of hashed subsequence features, in COO format. The kernel is their dot product."""

    strings: np.ndarray
    features: np.ndarray
    weights: np.ndarray


class KernelSVM(NamedTuple):
    """A kernel SVM whose decision function is ``bias`` plus a weighted sum of kernel values with the ``landmarks``."""

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    def decision_function(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that computes the margin of each string.

        Landmark vectors are summed up front, so scoring cost is independent of the number of landmarks.
        """
        landmark_vectors = embed(self.landmarks)
        feature_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        np.add.at(
            feature_weights,
            landmark_vectors.features,
            (
                landmark_vectors.weights * self.coefficients[landmark_vectors.strings]
            ).astype(np.float32),
        )

        def compute_margins(strings: pa.Array) -> pa.Array:
            scores = np.zeros(len(strings))
            for batch in _batch_slices(len(strings)):
                vectors = embed(strings[batch].to_numpy(zero_copy_only=False))
                scores[batch] = np.bincount(
                    vectors.strings,
                    vectors.weights * feature_weights[vectors.features],
                    len(scores[batch]),
                )
            return pa.array(scores + self.bias)

        return compute_margins


def embed(strings: Sequence[str]) -> SubsequenceEmbedding:
    """Embed strings as sparse unit vectors, padding each with spaces so that subsequences capture its boundaries."""
    code_points = to_code_points("".join(f" {string} " for string in strings)).astype(
        np.uint64
    )
    string_ids = group_ids_from_sizes(
        np.fromiter(map(len, strings), np.int64) + 2
    ).astype(np.uint64)
    gap_bits = np.uint64(MAX_SKIPPED_CHARS.bit_length())
    entries = [np.empty(0, np.uint64)]
    for offsets in _subsequence_offsets():
        num_starts = max(len(code_points) - offsets[-1], 0)
        hashes = np.zeros(num_starts, np.uint64)
        for offset in offsets:
            hashes ^= code_points[offset : offset + num_starts]
            hashes *= _HASH_MULTIPLIER
        keys = string_ids[:num_starts] << np.uint64(FEATURE_BITS) | hashes >> np.uint64(
            64 - FEATURE_BITS
        )
        num_skipped = np.uint64(offsets[-1] + 1 - len(offsets))
        entries.append(
            (keys << gap_bits | num_skipped)[
                string_ids[:num_starts] == string_ids[offsets[-1] :]
            ]
        )
    entries = np.sort(np.concatenate(entries)).view(np.int64)
    keys = entries >> int(gap_bits)
    decays = (DECAY ** np.arange(MAX_SKIPPED_CHARS + 1))[
        entries & (1 << int(gap_bits)) - 1
    ]
    is_first = np.diff(keys, prepend=-1) > 0
    keys = keys[is_first]
    weights = np.bincount(np.cumsum(is_first) - 1, decays)
    row_indices = keys >> FEATURE_BITS
    norms = np.sqrt(np.bincount(row_indices, weights * weights))
    return SubsequenceEmbedding(
        row_indices, keys & (1 << FEATURE_BITS) - 1, weights / norms[row_indices]
    )


def kernel_matrix(
    left_strings: Sequence[str], right_strings: Sequence[str]
) -> np.ndarray:
    """Compute the pairwise kernel matrix: 1 for equal strings, 0 for strings with no common subsequence."""
    right_vectors = embed(right_strings)
    right_vectors = SubsequenceEmbedding(
        *(
            values[np.argsort(right_vectors.features, kind="stable")]
            for values in right_vectors
        )
    )
    matrix = np.zeros((len(left_strings), len(right_strings)))
    for batch in _batch_slices(len(left_strings), _STRINGS_PER_BATCH // 8):
        left_vectors = embed(left_strings[batch])
        starts, ends = (
            np.searchsorted(right_vectors.features, left_vectors.features, side)
            for side in ("left", "right")
        )
        left_indices = group_ids_from_sizes(ends - starts)
        right_indices = ranges(starts, ends - starts)
        flat_indices = (
            left_vectors.strings[left_indices] * len(right_strings)
            + right_vectors.strings[right_indices]
        )
        matrix[batch].flat = np.bincount(
            flat_indices,
            left_vectors.weights[left_indices] * right_vectors.weights[right_indices],
            matrix[batch].size,
        )
    return matrix


def fit_svm(
    strings: Sequence[str],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: list[str],
) -> KernelSVM:
    """Fit an SVM by minimizing half the squared norm plus the weighted squared hinge loss. ``labels`` are +1 or -1.

    The decision function is restricted to the span of the landmarks (Williams and Seeger, 2001), where it is linear
    in the whitened kernel values, and is optimized with Newton's method (Chapelle, 2007).
    """
    whitening = _whitening_matrix(landmarks)
    signed_features = np.ones((len(strings), whitening.shape[1] + 1))
    for batch in _batch_slices(len(strings), _EXAMPLES_PER_BATCH):
        signed_features[batch, :-1] = (
            kernel_matrix(strings[batch], landmarks) @ whitening
        )
    signed_features *= labels[:, None]

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + sample_weights @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        step = (
            _solve_least_squares(
                signed_features,
                sample_weights,
                np.flatnonzero(signed_features @ weights < 1),
            )
            - weights
        )
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(new_weights) > (1 - 1e-6) * objective(weights):
            break
        weights = new_weights
    return KernelSVM(landmarks, whitening @ weights[:-1], float(weights[-1]))


def _whitening_matrix(landmarks: list[str]) -> np.ndarray:
    """Return the matrix that maps landmark kernel values to coordinates in an orthonormal basis of their span."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    is_nonzero = eigenvalues > 1e-8
    return eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])


def _solve_least_squares(
    signed_features: np.ndarray, sample_weights: np.ndarray, support_indices: np.ndarray
) -> np.ndarray:
    """Solve for the optimal weights if only the support vectors incur loss. Rows are copied in batches to save memory."""
    hessian = np.eye(signed_features.shape[1])
    rhs = np.zeros(signed_features.shape[1])
    for batch in _batch_slices(len(support_indices), _EXAMPLES_PER_BATCH):
        rows = signed_features[support_indices[batch]]
        row_weights = 2 * sample_weights[support_indices[batch]]
        hessian += (rows.T * row_weights) @ rows
        rhs += row_weights @ rows
    return np.linalg.solve(hessian, rhs)


def _subsequence_offsets() -> Iterator[tuple[int, ...]]:
    """Yield every allowed tuple of character offsets for a subsequence, relative to its first character."""
    for length in SUBSEQUENCE_LENGTHS:
        for tail_offsets in combinations(
            range(1, length + MAX_SKIPPED_CHARS), length - 1
        ):
            yield 0, *tail_offsets


def _batch_slices(count: int, batch_size: int = _STRINGS_PER_BATCH) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))
