"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use internally for temporary columns.
CLASHING_COLUMNS = (
    "row",
    "spans",
    "kept",
    "count",
    "size",
    "tokens",
    "start",
    "root",
    "level",
    "doc_key",
    "_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "naïve café 日本語 🙂 end",
    "nul\x00byte",
    "a" * 5_000,
    "so on " * 2_000,
]


def make_corpus(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Build a multi-partition DataFrame of documents that includes `CLASHING_COLUMNS`. IDs start at 0 by default."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        }
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine")))


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words that are unlikely to repeat across calls."""
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


def find_component_roots(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
