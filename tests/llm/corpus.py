"""Helpers for building small test corpora. All languages and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "sk ar vin dal or st en fj".split(),
    "south": "la mo ci on ez ta en ar".split(),
    "east": "ко ли на ро ст ев ми".split(),
}


def generate_text(seed: object, n_words: int, language: str = "north") -> str:
    rng = random.Random(f"{language}/{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, lang, source) rows, deriving `n_chars` from the text."""
    return create_small_dataframe(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def write_data_dir(data_dir: Path, **tables: DataFrame) -> str:
    for table_name, df in tables.items():
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def query_rows(data_dir: str, table_name: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet/*.parquet'"
        )
        return sorted(connection.execute(sql).fetchall())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
