"""Deterministic sampling that depends only on row keys and a seed, never on row order or partitioning."""

from pyspark.sql import DataFrame

from rentlens.columns import SEED
from rentlens.functions.sql import literal
from rentlens.operators.frames import derive_columns
from rentlens.operators.ranking import over, with_rank

_RANDOM_RESOLUTION = 1 << 53


def random_key(salt: str, *columns: str, seed: int = SEED) -> str:
    """Build an expression that hashes ``columns`` to a pseudo-random bigint. Different salts give independent values."""
    return f"xxhash64({seed}, {literal(salt)}, {', '.join(columns)})"


def sample_fixed_size(
    df: DataFrame,
    key: str,
    sample_size: int,
    total_rows: int,
    salt: str,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``sample_size`` of the input's ``total_rows`` rows without replacement, numbered in ``draw_no``.

    Selects the rows with the lowest random values. A prefilter passes about twice the sample size, keeping the
    final sort small regardless of partition count. The probability that it passes too few rows is below 1e-40.
    """
    randomized_df = derive_columns(
        df,
        _draw=f"pmod({random_key(salt, key, seed=seed)}, {_RANDOM_RESOLUTION}) / {_RANDOM_RESOLUTION}",
    )
    candidates_df = randomized_df.filter(
        f"_draw < {literal((2 * sample_size + 200) / max(total_rows, 1))}"
    )
    sample_df = candidates_df.orderBy("_draw", key).limit(sample_size)
    return derive_columns(
        sample_df, draw_no=f"row_number() {over([], ['_draw', key])}"
    ).drop("_draw")


def with_folds(df: DataFrame, key: str, num_folds: int, seed: int = SEED) -> DataFrame:
    """Randomly assign each row a ``fold`` from 1 to ``num_folds``. Fold sizes differ by at most one."""
    ranked_df = with_rank(df, [], [random_key("fold", key, seed=seed), key])
    return derive_columns(ranked_df, fold=f"int((rank - 1) % {num_folds} + 1)").drop(
        "rank", "group_rows"
    )
