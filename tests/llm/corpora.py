"""Small synthetic corpora and pure-Python reference helpers for verifying results."""

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "length",
    "size",
    "shard",
    "score",
    "rule",
    "blob",
    "words",
)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(
    rng: random.Random, n_words: int, vocabulary: int = 5000, stem: str = "w"
) -> str:
    return " ".join(f"{stem}{rng.randrange(vocabulary)}" for _ in range(n_words))


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|Arrow", plan)
