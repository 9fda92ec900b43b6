"""Unpivot reports into long-format metrics and compare expected with actual values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.money import AMOUNT_TYPE, TOLERANCE, cents
from tillbook.operators.joins import union_all


def unpivot_metrics(
    report: DataFrame, *keys: str, value_type: str = AMOUNT_TYPE
) -> DataFrame:
    """Unpivot numeric non-key columns into ``(*keys, metric, value)`` rows, keeping nulls."""
    stack_args = [
        f"{to_sql_literals(field.name)}, CAST(`{field.name}` AS {value_type})"
        for field in report.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]
    return report.selectExpr(
        *keys, f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (metric, value)"
    )


def compare_metrics(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str] = ("metric",),
    tolerance: str = TOLERANCE,
    absent_is_null: bool = False,
) -> DataFrame:
    """Compare long-format metrics, returning ``expected, actual, difference, status`` per key.

    A metric passes if its values differ by at most ``tolerance`` or are both null. By default, only
    metrics in ``actual`` are compared, and those missing from ``expected`` fail. With
    ``absent_is_null``, metrics from both sides are compared and missing values are treated as null.
    """
    combined_df = union_all(
        expected.selectExpr(*keys, f"{cents('value')} AS expected", "true AS listed"),
        actual.selectExpr(*keys, f"{cents('value')} AS actual", "true AS computed"),
    )
    comparison_df = combined_df.groupBy(*keys).agg(
        *to_aliased_columns(
            expected="max(expected)",
            actual="max(actual)",
            difference="abs(max(expected) - max(actual))",
            listed=f"count(listed) > 0 OR {absent_is_null}",
            computed=f"count(computed) > 0 OR {absent_is_null}",
        )
    )
    is_match = (
        f"difference <= {tolerance} OR (listed AND expected IS NULL AND actual IS NULL)"
    )
    return derive(
        comparison_df.filter("computed"), status=f"if({is_match}, 'PASS', 'FAIL')"
    ).drop("listed", "computed")
