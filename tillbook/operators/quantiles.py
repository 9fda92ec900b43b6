"""Exact quantiles without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive, to_aliased_columns


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one column per quantile q for each group: the value at ascending rank ceil(q * n).

    ``value_col`` is an integer or decimal column; nulls are ignored. Rows are counted per distinct
    value, and values are bucketed by their square root. If the maximum unscaled value is V, a group
    has about sqrt(V) buckets of at most 2 * sqrt(V) values, regardless of its row count.
    Cumulative counts are computed across buckets and then within each bucket.
    """
    keys_sql = ", ".join(keys)
    scale = getattr(df.schema[value_col].dataType, "scale", 0)
    histogram_df = derive(
        df.filter(f"{value_col} IS NOT NULL").groupBy(*keys, value_col).count(),
        _band=f"floor(signum({value_col}) * sqrt(abs(CAST({value_col} AS double)) * 1e{scale}))",
    )
    bucket_offsets_df = (
        histogram_df.groupBy(*keys, "_band")
        .agg(*to_aliased_columns(count="sum(count)"))
        .selectExpr(
            *keys,
            "_band",
            f"sum(count) OVER (PARTITION BY {keys_sql} ORDER BY _band) - count AS count",
            f"sum(count) OVER (PARTITION BY {keys_sql}) AS _size",
        )
    )
    bucket_window = f"OVER (PARTITION BY {keys_sql}, _band ORDER BY {value_col} ROWS UNBOUNDED PRECEDING)"
    ranked_df = derive(
        histogram_df.unionByName(bucket_offsets_df, allowMissingColumns=True),
        _place=f"sum(count) {bucket_window}",
        _size=f"max(_size) {bucket_window}",
    )
    quantile_exprs = {
        name: f"min(if(_place * {q.denominator} >= _size * {q.numerator}, {value_col}, NULL))"
        for name, q in quantiles.items()
    }
    return ranked_df.groupBy(*keys).agg(*to_aliased_columns(**quantile_exprs))
