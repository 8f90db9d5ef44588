"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de ki lo mu ne pa ri so tu va ze".split(), repeat=3)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "?! ... --",
    "x",
    "nul\x00 nul nul\x00\x00",
    "Ünï ÇÖDE İstanbul ΟΔΟΣ 漢字 🙂 e\u0301 no\u00a0break next\u0085line\u2028unit\x1fsep",
    "it's <|endoftext|> 12,345 a_b ▁mark  two  spaces \\ back",
]


def generate_text(
    rng: random.Random, n_words: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    """Generate a text of `n_words` words sampled uniformly from the vocabulary."""
    return " ".join(rng.choices(vocabulary, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to `n_edits` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Build a `doc_id`, `text` DataFrame in up to three partitions, with each extra column set to ``mine``."""
    docs = make_df(spark, "doc_id long, text string", rows).coalesce(3)
    return docs.withColumns(dict.fromkeys(extra_columns, F.lit("mine")))


def write_table(folder: Path, name: str, **columns: Sequence | pa.Array) -> str:
    """Write a Parquet table to a corpus directory and return the directory path."""
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
