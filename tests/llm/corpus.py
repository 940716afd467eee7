"""Small synthetic corpora and reference implementations of logic shared by several operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.storage import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no\u00a0break é😀 \x00\x1c end",
    "x" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "Score size row id key n copies spans kept length start Verdict component_id".split()


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate text of random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(num_words)
    )


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return a near-duplicate of `text` with `num_edits` words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from tuples, with conflicting columns and at most two partitions."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    df = create_small_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )
    return with_conflicting_columns(df.coalesce(2))
