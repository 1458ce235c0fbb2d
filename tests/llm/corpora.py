"""Small test corpora. All text, including the toxic and low-quality samples, is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentlens.llm.tokens import DEFAULT_TOKENIZER
from rentlens.operators.frames import create_local_df

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "ta", "ve", "so", "pi", "du", "bé", "ßa")
# Names that collide with operators' output or intermediate columns, plus some that need escaping.
CONFLICTING_COLUMNS = (
    "shard",
    "SLOT",
    "score",
    "predicted",
    "n_words",
    "n_hit",
    "item_ids",
    "hit_words",
    "spans",
    "contaminated",
    "row",
    "node",
    "label",
    "identity",
    "language",
    "fingerprint",
    "tokens",
    "part",
    "tie",
    "count",
    "toxic",
    "quality",
    "perplexity",
    "n_tokens",
    "keep",
    "lang_pred",
    "w",
    "start",
    "width",
    "record_id",
    "a.b",
    "back`tick",
)


def random_text(seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3))))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (-5, None),
    (101, ""),
    (102, " \t\r\n"),
    (103, "?! ... 123"),
    (104, "One"),
    (105, "ÉTÉ İstanbul 你好 😀 a\x00b"),
    (106, random_text(106, 120_000)),
    (107, "x" * 50_000),
    (108, "Said twice, the same."),
    (108, "Said twice, the same."),
    (108, "Another text under the same id"),
    (None, "A text without an id"),
    (2**62, "J̌ <|endoftext|> it's"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from rows of ID, text and optional language."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return create_local_df(
        spark, padded_rows, "doc_id bigint, text string, lang string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of the ``CONFLICTING_COLUMNS``, plus a map column, which Spark can't hash or compare."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.expr("map(1, 2) AS lookup"),
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` to handle nulls."""
    return sorted(map(tuple, rows), key=repr)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    """Load a tokenizer from ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(
    text: str | None, eos_id: int, name: str = DEFAULT_TOKENIZER
) -> list[int]:
    """Encode the full text directly with the ``tokenizers`` library and append ``eos_id``."""
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating the minimum label until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(statement))
