"""Exact decimal arithmetic that rounds once, half-up, at the end."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

# Enough precision for any sum of line amounts, with headroom to add or multiply at full scale.
AMOUNT_TYPE = "decimal(32,2)"
_TOTAL_TYPE = "decimal(37,7)"

# Maximum allowed difference between a stored value and its recomputed value.
TOLERANCE = "0.01"


def cents(amount: str) -> str:
    """Round the amount half-up to two decimal places."""
    return f"CAST({amount} AS {AMOUNT_TYPE})"


def zero_if_null(amount: str) -> str:
    """Replace a null amount, such as from an empty sum or division by zero, with 0."""
    return f"coalesce({amount}, 0)"


def difference(left: str, right: str) -> str:
    """Subtract two sums exactly; at maximum precision Spark would drop the last decimal place."""
    return f"(CAST({left} AS {_TOTAL_TYPE}) - CAST({right} AS {_TOTAL_TYPE}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide and round half-up to two decimal places; return null if the denominator is 0.

    Decimal division already rounds, to as few as six places, which can turn 0.0049999 into 0.005.
    Subtracting the remainder first truncates the quotient to three places, avoiding double rounding.
    """
    dividend = f"CAST({numerator} AS {_TOTAL_TYPE})"
    remainder = f"try_mod({dividend}, ({denominator}) * 0.001)"
    return cents(f"try_divide({dividend} - {remainder}, {denominator})")


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total`` to two decimal places; null if ``total`` is 0."""
    return ratio(f"100 * ({part})", total)


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double for use in dashboards."""
    return report.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS double) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in report.schema
        )
    )
