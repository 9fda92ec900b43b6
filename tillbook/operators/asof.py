"""As-of join: match each row to the nearest earlier or later event with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive, to_aliased_columns
from tillbook.operators.joins import lookup, union_all
from tillbook.sources.scratch import materialize


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add struct ``output_col`` with the latest event at or before each row's time, or null.

    With ``forward``, match the earliest event at or after it instead. The struct holds ``time_col``
    and the other non-key columns of ``events_df``, which break ties in column order: the maximum
    is selected, or the minimum with ``forward``. Null keys and timestamps never match.

    To avoid a range join, both inputs are aggregated to one timeline row per key and timestamp.
    One window propagates the nearest event within each day and another propagates it across days.
    Regardless of skew, a window partition holds either one day's timestamps or one row per day.
    """
    keys_sql = ", ".join(keys)
    agg_func, sort_order = ("min", "DESC") if forward else ("max", "ASC")
    payload_cols = [
        column for column in events_df.columns if column not in (*keys, time_col)
    ]
    timeline_df = (
        union_all(
            df.selectExpr(*keys, time_col, "true AS _asked"),
            events_df.selectExpr(
                *keys,
                time_col,
                f"struct({', '.join([time_col, *payload_cols])}) AS _event",
            ),
        )
        .dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(
            *to_aliased_columns(
                _event=f"{agg_func}(_event)", _asked="count(_asked) > 0"
            )
        )
    )
    timeline_df = materialize(derive(timeline_df, _day=f"CAST({time_col} AS date)"))
    cross_day_window = f"PARTITION BY {keys_sql} ORDER BY _day {sort_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carryover_df = (
        timeline_df.groupBy(*keys, "_day")
        .agg(
            *to_aliased_columns(_event=f"{agg_func}(_event)", _asked="bool_or(_asked)")
        )
        .selectExpr(
            *keys,
            "_day",
            "_asked",
            f"{agg_func}(_event) OVER ({cross_day_window}) AS _event",
        )
        .filter("_asked AND _event IS NOT NULL")
        .drop("_asked")
    )
    intraday_window = f"PARTITION BY {keys_sql}, _day ORDER BY {time_col} {sort_order} NULLS FIRST ROWS UNBOUNDED PRECEDING"
    matches_df = (
        union_all(timeline_df, carryover_df)
        .selectExpr(
            *keys,
            time_col,
            "_asked",
            f"{agg_func}(_event) OVER ({intraday_window}) AS {output_col}",
        )
        .filter(f"_asked AND {output_col} IS NOT NULL")
        .drop("_asked")
    )
    return lookup(df, matches_df, [*keys, time_col])
