"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "owner",
    "version",
    "row",
    "size",
    "label",
    "count",
    "rule",
    "removed",
    "original",
    "set_key",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Äpfel\u00a0äpfel 😀 e\u0301 \u0301x\x00y \x1c\x85z"),
    (None, "a text without an id"),
    (None, None),
    (9007, "a row that comes twice\nwith two lines"),
    (9007, "a row that comes twice\nwith two lines"),
    (9008, "one id with"),
    (9008, "two different texts"),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from `rows`, with extra columns to test for name collisions."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), schema
    ).select("*", *extra_columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", physical_plan(df)))
