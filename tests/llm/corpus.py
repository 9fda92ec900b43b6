"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import to_dicts

_SYLLABLES = "an ba con de el for in ka lo men or pa re sta ter ul ver wen é ßu".split()

# Synthetic edge cases: null, empty, whitespace, control and non-BMP characters, heavy repetition.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "a\0b \0 \x1c\x85\xa0  c",
    "İSTANBUL ÉCOLE ẞ 𝒳𝒴 🙂🙂 中文 ▁ ▁▁x <s> </s> <|endoftext|>",
    "la " * 400,
    "x" * 3000,
]


def words(n_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def prose(n_words: int, seed: object) -> str:
    return " ".join(words(n_words, seed))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return table(spark, list(enumerate(texts)))


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus names that often collide or need quoting."""
    edge_case_names = ("c0", "_0", "a.b", "count", "row", "size")
    return df.select(
        "*", *(lit("own").alias(name) for name in {*edge_case_names, *names})
    )


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    return sorted(
        to_dicts(df), key=lambda row: (row[id_column] is None, row[id_column])
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
