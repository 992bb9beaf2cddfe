"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CLASHING_NAMES = (
    "content node bucket root rank size kept host path spans ids length offset sequence_id piece "
    "dropped _dropped copy decided_id n_lines_dropped n_words parts section cell score count"
).split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(create_df(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CLASHING_NAMES, "odd.name"]}
    )


def words(seed: Hashable, num_words: int) -> list[str]:
    """Generate random words deterministically from ``seed``."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_text(seed: Hashable, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_random_words(text: str, seed: Hashable, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    indices = random.Random(seed).sample(range(len(tokens)), num_edits)
    for index, word in zip(indices, words(f"edit {seed}", num_edits)):
        tokens[index] = word
    return " ".join(tokens)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using a naive algorithm."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df)))
