"""Synthetic text generators and single-node reference implementations of the operators."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowtide.execution import create_small_dataframe
from rowtide.llm.encoding import vocabulary_path
from rowtide.llm.jobs import BYTE_TOKENIZER, END_ID

#: Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row version member score toxic repeats suspects part pool range_no digest print first "
    "sha256 payload original item_id n_tokens component a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "naïve café 日本語 🙂",
    "a  b\t\tc \n d.\n\nE",
    "x" * 5000,
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    df = create_small_dataframe(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def random_words(rng: Random, count: int) -> list[str]:
    letters = "abcdefghijklmnop"
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def mutate_text(rng: Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), changes):
        (words[index],) = random_words(rng, 1)
    return " ".join(words)


def tokenizer_path() -> str:
    return vocabulary_path(BYTE_TOKENIZER)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


def ids_of(text: str | None) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, END_ID]


def crc_of(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
