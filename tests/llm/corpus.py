"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "İstanbul'da ΟΔΟΣ é ́ naïve space \x00\x1c\x85",
    "﻿日本語のテキスト 😀😀 it's 12345 <|endoftext|> #a",
    "a" * 5000,
    "many words, " * 50_000,
]


def documents(spark: SparkSession, rows, *colliding_columns: str) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, adding columns to test name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    extra_columns = {name: F.lit("clash") for name in colliding_columns}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def generate_words(
    seed: int, num_words: int, alphabet: str = "aeioubdklmnrst"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def replace_random_words(
    words: list[str], num_replacements: int, seed: int
) -> list[str]:
    positions = set(random.Random(seed).sample(range(len(words)), num_replacements))
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
