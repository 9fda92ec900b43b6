"""Reports by arrival date: daily data quality, source file quality and point-in-time metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import labels, schemas
from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import count_lines_where, summarize
from tillbook.functions.money import (
    cast_decimals_to_double,
    cents,
    difference,
    zero_if_null,
    percent,
)
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.metrics import unpivot_metrics
from tillbook.operators.portions import aggregate_partitioned, build_partitioned_report
from tillbook.plans.cleaning import (
    LINE_FLAGS,
    classify,
    read_clean_lines,
    read_raw_lines,
    standardize,
)
from tillbook.sources.tables import read_table

BASELINE_DAYS = 28
ALERT_MIN_ISSUES = 5
ALERT_FACTOR = 2

_FIELDS = ", ".join(schemas.LINE_COLUMNS)

# Leading sort key: resolves nearly every comparison on one number instead of eight fields.
_SORT_HASH = f"xxhash64({_FIELDS})"

# Daily increments to the running totals used to compute disputed metrics.
DAILY_INCREMENTS = {
    "lines": m.LINE_COUNT,
    "sales": m.COMPLETED_SALES,
    "cancelled": m.CANCELLED_AMOUNT,
    "missing_customers": count_lines_where("is_missing_customer_id"),
    "bad_prices": count_lines_where("is_zero_or_negative_unit_price"),
    "duplicates": "sum(newly_flagged)",
    "issue_records": f"{m.raised_flags(*LINE_FLAGS)} + sum(newly_flagged)",
}


def _standardize_with_received_date(raw: DataFrame) -> DataFrame:
    return standardize(derive(raw, received_date="CAST(received_at AS date)"))


def _aggregate_daily_arrivals(days: DataFrame) -> DataFrame:
    daily_counts = summarize(
        days, *schemas.LINE_COLUMNS, "received_date", line_count="count(*)"
    )
    window = f"PARTITION BY _hash, {_FIELDS} ORDER BY received_date"
    running_counts = derive(
        derive(daily_counts, _hash=_SORT_HASH),
        _arrived=f"sum(line_count) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        _more_to_come=f"lead(line_count) OVER ({window}) IS NOT NULL",
    )
    flagged = derive(
        running_counts,
        is_duplicate_row="_arrived > 1 OR _more_to_come",
        newly_flagged="if(_arrived = 1, 0, line_count + if(_arrived - line_count = 1, 1, 0))",
    )
    return flagged.drop("_hash", "_arrived", "_more_to_come")


def tally_arrivals(raw: DataFrame) -> DataFrame:
    """Compute ``tally_lines`` per ``received_date`` and count each day's new duplicates.

    ``newly_flagged`` includes a group's original line on the day its first duplicate arrives.
    The window processes one row per group and day, regardless of the number of duplicates.
    """
    return classify(
        aggregate_partitioned(
            raw,
            schemas.LINE_COLUMNS,
            _aggregate_daily_arrivals,
            _standardize_with_received_date,
        )
    )


def daily_issue_rates(arrivals: DataFrame) -> DataFrame:
    """Compute the rate, trailing four-week baseline and alert flag per day and issue type."""
    daily = summarize(
        arrivals,
        "received_date",
        line_count=m.LINE_COUNT,
        **{issue.type: count_lines_where(issue.flag) for issue in labels.ISSUES},
    )
    baseline_window = (
        "OVER (PARTITION BY metric ORDER BY unix_date(received_date) "
        f"RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    counts = unpivot_metrics(
        daily, "received_date", "line_count", value_type="bigint"
    ).selectExpr(
        "received_date",
        "metric AS issue_type",
        "line_count",
        "value AS issue_count",
        f"{zero_if_null(f'sum(line_count) {baseline_window}')} AS baseline_lines",
        f"{zero_if_null(f'sum(value) {baseline_window}')} AS baseline_issues",
    )
    # Compare rates by cross-multiplying. Use decimals because the products can exceed 2**63.
    is_spike = (
        "CAST(issue_count AS decimal(18,0)) * baseline_lines "
        f"> CAST({ALERT_FACTOR} * baseline_issues AS decimal(18,0)) * line_count"
    )
    return derive(
        counts,
        issue_rate_percent=percent("issue_count", "line_count"),
        baseline_rate_percent=percent("baseline_issues", "baseline_lines"),
        is_alert=f"issue_count >= {ALERT_MIN_ISSUES} AND {is_spike}",
    )


def summarize_delivery_quality(lines: DataFrame) -> DataFrame:
    """Count invalid lines, late lines, and within-file and cross-file duplicates per source file.

    A duplicate group's origin is the file containing its first line. Its other lines in that file
    count as repeated, and those in any other file as resent. This requires only aggregations and
    avoids joining individual lines back to their groups.
    """
    file_stats = summarize(
        lines,
        "source_file",
        line_count=m.LINE_COUNT,
        data_issue_rows=count_lines_where(m.IS_DATA_ISSUE),
        late_rows=count_lines_where(m.IS_LATE),
    )
    origin_counts = (
        lines.groupBy(*schemas.LINE_COLUMNS, "source_file")
        .agg(
            *to_aliased_columns(
                visit="struct(min(src_pos) AS first, source_file, count(*) AS lines)"
            )
        )
        .groupBy(*to_aliased_columns(_hash=_SORT_HASH), *schemas.LINE_COLUMNS)
        .agg(*to_aliased_columns(home="min(visit)"))
        .groupBy("home.source_file")
        .agg(*to_aliased_columns(originals="count(*)", at_home="sum(home.lines)"))
    )
    return derive(
        file_stats.join(origin_counts, "source_file", "left"),
        repeated_rows=zero_if_null("at_home - originals"),
        resent_rows=f"line_count - {zero_if_null('at_home')}",
    ).drop("originals", "at_home")


def _windowed_metrics(window: str) -> dict[str, str]:
    """Build SQL for the reconstructable metrics by summing ``DAILY_INCREMENTS`` over a window."""
    totals = {name: f"sum({name}) OVER ({window})" for name in DAILY_INCREMENTS}
    return {
        "net_sales_after_cancellations": cents(
            difference(totals["sales"], totals["cancelled"])
        ),
        "total_cancelled_amount": cents(totals["cancelled"]),
        "missing_customer_id_rate_percent": percent(
            totals["missing_customers"], totals["lines"]
        ),
        "duplicate_row_rate_percent": percent(totals["duplicates"], totals["lines"]),
        "zero_or_negative_unit_price_rows": cents(zero_if_null(totals["bad_prices"])),
        "data_quality_issue_records": cents(zero_if_null(totals["issue_records"])),
    }


def reconstruct_ticket_metrics(tickets: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute each ticket's disputed metric over lines received by its date and over all lines.

    ``daily`` holds ``DAILY_INCREMENTS`` per ``received_date``, so running sums are at daily grain.
    """
    as_of_metrics = _windowed_metrics("ORDER BY created_date")
    current_metrics = _windowed_metrics("")
    disputed = tickets.filter(f"linked_metric IN ({to_sql_literals(*as_of_metrics)})")
    days = union_all(
        daily.withColumnRenamed("received_date", "created_date"),
        disputed.selectExpr("created_date", "true AS asked").distinct(),
    )
    metric_structs = ", ".join(
        f"struct({to_sql_literals(name)} AS linked_metric, "
        f"if(created_date IS NULL, NULL, {as_of_metrics[name]}) AS value_then, {current_metrics[name]} AS value_now)"
        for name in as_of_metrics
    )
    history = (
        days.selectExpr("created_date", "asked", f"array({metric_structs}) AS figures")
        .filter("asked")
        .selectExpr("created_date", "inline(figures)")
    )
    join_keys = ["created_date", "linked_metric"]
    return lookup(disputed.select("ticket_id", *join_keys), history, join_keys)


def daily_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each issue type's daily rate with the previous four weeks and flag spikes."""
    raw = read_raw_lines(spark, data_dir)
    return cast_decimals_to_double(
        build_partitioned_report(raw, daily_issue_rates, tally_arrivals)
    )


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, resent and invalid lines per source file."""
    return summarize_delivery_quality(read_clean_lines(spark, data_dir))


def ticket_metric_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's linked metric as of its creation date, alongside the current value."""
    tickets = read_table(spark, data_dir, "support_tickets")
    daily = build_partitioned_report(
        read_raw_lines(spark, data_dir),
        lambda arrivals: summarize(arrivals, "received_date", **DAILY_INCREMENTS),
        tally_arrivals,
    )
    return cast_decimals_to_double(reconstruct_ticket_metrics(tickets, daily))
