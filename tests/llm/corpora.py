"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé wörds 漢字 🙂 é",
    "a\x00b\x0bc\x0cd\r\ne",
    "x" * 70_000,
]
INTERNAL_COLUMN_NAMES = "row chunk digest size rank key group weight draw origin verdict node _salt _slice a.b".split()


def make_random_text(seed: object, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df, *extra_names: str):
    """Add columns whose names collide with internal or output columns. Each holds its own name as a literal."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)),
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
