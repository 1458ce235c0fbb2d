"""A blocked Bloom filter (Putze et al., 2007) that lets tasks drop non-matching keys before a join.

Each key sets a few bits in one 64-bit cell. An undersized filter has more false positives, but no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentlens.llm.steps import stored
from rentlens.operators.batches import to_numpy
from rentlens.operators.frames import aggregate
from rentlens.operators.hashing import hash64

MAX_CELLS = 16 << 20
KEYS_PER_CELL = 4
BITS_PER_KEY = 4
CELLS_PER_FETCH = 2 << 20


def build_filter(keys_df: DataFrame, most_cells: int = MAX_CELLS) -> np.ndarray:
    """Build a Bloom filter from a DataFrame with one non-null bigint column. The input is scanned twice."""
    cells = np.zeros(min(keys_df.count() // KEYS_PER_CELL + 1, most_cells), np.int64)
    num_cells = len(cells)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_cell_indices_and_masks(to_numpy(batch[0]), num_cells)),
                ["cell", "bits"],
            )

    masks_df = aggregate(
        keys_df.mapInArrow(compute_masks, "cell int, bits bigint"),
        ["cell"],
        bits="bit_or(bits)",
    )
    chunk_starts = range(0, num_cells, CELLS_PER_FETCH)
    masks_df = stored(masks_df, len(chunk_starts))
    for start in chunk_starts:
        chunk = masks_df.filter(
            f"cell >= {start} AND cell < {start + CELLS_PER_FETCH}"
        ).toArrow()
        cells[to_numpy(chunk["cell"])] = to_numpy(chunk["bits"])
    return cells


def might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test keys for membership. Inserted keys always pass; the false positive rate is under 1% within capacity."""
    indices, masks = _cell_indices_and_masks(keys, len(cells))
    return cells[indices] & masks == masks


def _cell_indices_and_masks(
    keys: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash64(keys, 0)
    masks = np.zeros(len(keys), np.uint64)
    for i in range(BITS_PER_KEY):
        masks |= 1 << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * num_cells >> 32).astype(np.int32), masks.view(np.int64)
