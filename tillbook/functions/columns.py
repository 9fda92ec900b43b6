"""Helpers for building DataFrame columns from SQL expression strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# The dollar sign is escaped because Spark substitutes ${...} even inside a literal.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def to_sql_literals(*values: str) -> str:
    """Format the values as escaped, comma-separated SQL string literals."""
    return ", ".join(f"'{value.translate(_ESCAPES)}'" for value in values)


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a Column aliased to its keyword name."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword. All expressions resolve against the input ``df``."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})
