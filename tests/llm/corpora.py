"""Small test corpora. All words, labels and insults are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "id",
        "group",
        "digit",
        "length",
        "keep_id",
        "kept",
        "node",
        "component_id",
        "rank",
    ),
    *(
        "point",
        "shard",
        "slot",
        "size",
        "copies",
        "target",
        "weight",
        "score",
        "words",
        "word",
    ),
    *(
        "ids",
        "token_ids",
        "decoded",
        "features",
        "label",
        "probability",
        "count",
        "Block",
        "a.b`c",
    ),
    *(
        "number",
        "home",
        "found",
        "content",
        "pieces",
        "fault",
        "slice",
        "rows",
        "digest",
        "tree",
    ),
)

LONG_TEXT = " ".join(f"w{i % 977}x{i % 13}" for i in range(70_000))

EDGE_CASE_ROWS = [
    (1, "The same few words", "en", "a"),
    (1, "The same few words", "en", "a"),
    (2, "the SAME few words", "en", None),
    (3, None, None, "b"),
    (4, "", "en", "b"),
    (5, " \t\r\n", "en", "a"),
    (None, "a text without an id", "en", "b"),
    (6, LONG_TEXT, "xx", "a"),
    (7, "Ünïcode\u00a0ΚΕΙΜΕΝΟ 文字 \0 🙂", "el", "b"),
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(num_partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicates and conflicting columns."""
    return add_conflicting_columns(
        create_small_dataframe(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).coalesce(2)
    )


def generate_random_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ta ro mi en sul ka ti no le ver",
) -> str:
    """Generate ``num_words`` random words of one to three ``syllables`` each."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in ``columns``. Keys are scalars for a single column."""
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    )


def compute_component_ids(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    component_ids = list(range(num_nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
