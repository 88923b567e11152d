"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "digest",
    "claim",
    "winner",
    "place",
    "spans",
    "count",
    "row",
    "member",
    "task",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = ["an", "be", "ção", "do", "el", "fü", "ga", "hi", "ist", "ko"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (4, "the same row twice"),
    (4, "the same row twice"),
    (5, "one id"),
    (5, "with two texts"),
    (-6, "İstanbul ΟΔΟΣ é ﬁn x  y　 中文😀 \x00\x1c \x85 ▁ a▁ b"),
    (7, "it's  <|endoftext|> a<|startoftext|>b <s> </w> x</w>\n\nI'LL 3.14,15!\n"),
    (8, generate_text(8, 30_000)),
    (9, "a" * 20_000),
]


def make_corpus(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def with_colliding_columns(rows: Rows) -> list[tuple]:
    """Extend each row with the extra column values that ``make_corpus`` adds."""
    return [(*row, *COLLIDING_COLUMNS) for row in rows]


def read_documents(data_dir: str) -> Rows:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))
