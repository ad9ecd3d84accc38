"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.execution import create_local_frame

# Covers null, empty, blank and non-alphabetic text, ASCII and Unicode whitespace, and 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "12345 !?",
    "one",
    "a\xa0b c\x1cd\x85e \x00f",
    "\ufeff😀 İß 𝒜𝒷 ΣΑΣ\r\n",
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    block bucket component_id copies count end group id identity kept key kind lang_pred n n_links n_words pieces row
    score size slice spans start stream term text_key token_ids value visit weight word_count
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    tokens = random_words(seed, n_words)
    sentences = [
        " ".join(tokens[start : start + 10]) + "." for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_frame(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int | None, dict]:
    return {row[id_col]: row for row in collect_records(df)}


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
