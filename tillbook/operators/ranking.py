"""Rankings with deterministic tie-breaking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

TOP_N = 10


def order_by_metric(report: DataFrame, metric_col: str, key_col: str) -> DataFrame:
    """Sort by ``metric_col`` descending, then ``key_col`` ascending, with nulls last in both."""
    return report.orderBy(desc_nulls_last(metric_col), asc_nulls_last(key_col))
