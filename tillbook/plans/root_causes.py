"""Root cause analysis of how a disputed metric has changed since its ticket was created.

The gap is the metric's current value minus its value on the ticket date. It comes from the lines
received since, so it decomposes exactly, in the metric's own unit, by month, country, product and
the combination of quality issues on a line. Large dimension members dominate by volume alone, so
members are ranked by *excess*: their contribution beyond what their share of lines would predict.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook import labels
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import summarize
from tillbook.functions.money import (
    AMOUNT_TYPE,
    cast_decimals_to_double,
    cents,
    difference,
    zero_if_null,
)
from tillbook.functions.parsing import parse_decimal
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.portions import tune_scan_partitions, estimate_task_count
from tillbook.plans.arrivals import (
    DAILY_INCREMENTS,
    reconstruct_ticket_metrics,
    tally_arrivals,
)
from tillbook.plans.cleaning import read_raw_lines
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

CAUSES_PER_DIMENSION = 3
# A gap is explained if the excess of the top months, countries or products reaches this share of it.
EXPLAINED_SHARE_THRESHOLD = 0.5

# Each metric in terms of ``DAILY_INCREMENTS``. Rate metrics divide this by the total line count.
_METRIC_EXPRS = {
    "net_sales_after_cancellations": difference(
        zero_if_null("sales"), zero_if_null("cancelled")
    ),
    "total_cancelled_amount": zero_if_null("cancelled"),
    "missing_customer_id_rate_percent": "missing_customers",
    "duplicate_row_rate_percent": "duplicates",
    "zero_or_negative_unit_price_rows": "bad_prices",
    "data_quality_issue_records": "issue_records",
}

_FLAGGED_ISSUE_TYPES = ", ".join(
    f"if({issue.flag}, {to_sql_literals(issue.type)}, NULL)" for issue in labels.ISSUES
)
# Quality issues describe the lines behind a gap, but cannot explain a metric that counts them.
_ISSUES_DIMENSION = "quality_issues"
DIMENSIONS = {
    "month": "invoice_year_month",
    "country": "country",
    "product": "stock_code",
    _ISSUES_DIMENSION: f"concat_ws(' + ', {_FLAGGED_ISSUE_TYPES})",
}

# ``step`` numbers the ticket dates. Tickets with the same metric and step share one result.
_METRIC_STEP_KEY = ["linked_metric", "step"]
_MEMBER_KEY = ["dimension", "member"]
_SPAN_KEY = ["linked_metric", "dimension", "span"]
_CONTRIBUTION_THRESHOLD = "coalesce(bar, 0.005)"
# Number of largest members per dimension used to set the pruning threshold (``bar``).
# Affects performance only, never the result.
_PACEMAKERS = 500
# Members far below the threshold are pruned for a span of this many steps at once.
_STEPS_PER_SPAN = 32


def _aggregate_daily_increments(arrivals: DataFrame) -> DataFrame:
    """Aggregate ``DAILY_INCREMENTS`` by dimension, member and received date."""
    stack_args = ", ".join(
        f"{to_sql_literals(name)}, {sql}" for name, sql in DIMENSIONS.items()
    )
    unpivoted = arrivals.selectExpr(
        "*", f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, member)"
    )
    return summarize(
        unpivoted, "dimension", "member", "received_date", **DAILY_INCREMENTS
    )


def _build_step_calendar(asked: DataFrame, increments: DataFrame) -> DataFrame:
    """Count the ticket dates up to each day, inclusive (``step``) and exclusive (``before``)."""
    days = union_all(
        asked.selectExpr("created_date AS day", "1 AS asked"),
        increments.selectExpr("received_date AS day", "0 AS asked"),
    )
    flagged_days = days.groupBy("day").agg(*to_aliased_columns(asked="max(asked)"))
    numbered_days = derive(flagged_days, step="sum(asked) OVER (ORDER BY day)")
    return numbered_days.selectExpr("day", "step", "step - asked AS before")


def _compute_subsequent_totals(increments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each member's totals received after each step from ``first_step`` to ``before``.

    The window functions process at most one row per member and day.
    """
    with_steps = lookup(
        increments,
        calendar.selectExpr("day AS received_date", "before"),
        ["received_date"],
    )
    sum_exprs = {
        metric: f"sum(CAST({sql} AS decimal(37,7)))"
        for metric, sql in _METRIC_EXPRS.items()
    }
    num_partitions = estimate_task_count(increments.sparkSession, increments.count())
    by_member = with_steps.filter("before > 0").repartition(
        num_partitions, *_MEMBER_KEY
    )
    step_totals = summarize(
        by_member, *_MEMBER_KEY, "before", lines="sum(lines)", **sum_exprs
    )
    subsequent_window = "OVER (PARTITION BY dimension, member ORDER BY before DESC)"
    return derive(
        step_totals,
        first_step=f"coalesce(lead(before) {subsequent_window}, 0) + 1",
        **{
            name: f"double(sum({name}) {subsequent_window})"
            for name in ("lines", *_METRIC_EXPRS)
        },
    )


def _expand_totals_by_step(subsequent_totals: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the ``lines`` and ``amount`` received after each step, per metric and member.

    Members are pruned from any ``spans`` in which their excess cannot reach the threshold.
    """
    stack_args = ", ".join(
        f"{to_sql_literals(metric)}, {metric}" for metric in _METRIC_EXPRS
    )
    span_expr = f"explode(sequence(first_step div {_STEPS_PER_SPAN}, before div {_STEPS_PER_SPAN})) AS span"
    span_totals = subsequent_totals.selectExpr("*", span_expr).selectExpr(
        *(*_MEMBER_KEY, "first_step", "before", "span", "lines"),
        f"stack({len(_METRIC_EXPRS)}, {stack_args}) AS (linked_metric, amount)",
    )
    may_reach_threshold = "1.001 * (abs(amount) + highest_rate * lines) >= lowest_bar"
    candidates = lookup(span_totals, spans, _SPAN_KEY, "inner").filter(
        may_reach_threshold
    )
    step_bounds = f"greatest(first_step, span * {_STEPS_PER_SPAN}), least(before, (span + 1) * {_STEPS_PER_SPAN} - 1)"
    return candidates.selectExpr(
        *(*_MEMBER_KEY, "lines", "linked_metric", "amount"),
        f"explode(sequence({step_bounds})) AS step",
    )


def _summarize_metric_gaps(
    gaps: DataFrame, daily_totals: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add line counts and amounts to each gap, overall (``all_*``) and after its step (``new_*``)."""
    stack_args = ", ".join(
        f"{to_sql_literals(name)}, double({sql})" for name, sql in _METRIC_EXPRS.items()
    )
    daily_metrics = calendar.join(
        daily_totals.withColumnRenamed("received_date", "day"), "day", "left"
    ).selectExpr(
        "*", f"stack({len(_METRIC_EXPRS)}, {stack_args}) AS (linked_metric, amount)"
    )
    metric_window = "PARTITION BY linked_metric"
    subsequent_window = f"{metric_window} ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    totals = daily_metrics.selectExpr(
        *(*_METRIC_STEP_KEY, "before"),
        *(
            f"sum({name}) OVER ({metric_window}) AS all_{name}"
            for name in ("lines", "amount")
        ),
        *(
            f"sum({name}) OVER ({subsequent_window}) AS new_{name}"
            for name in ("lines", "amount")
        ),
    )
    return totals.filter("step > before").join(gaps, _METRIC_STEP_KEY)


def _select_top_members(
    subsequent_totals: DataFrame, ranking_groups: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` members per metric, step and dimension that meet the ``bar`` threshold."""
    is_rate = "endswith(linked_metric, '_percent')"
    baseline_rate = "(all_amount - new_amount) / (all_lines - new_lines)"
    scale_factor = f"if({is_rate}, 100 / all_lines, 1)"
    spans = summarize(
        derive(ranking_groups, span=f"step div {_STEPS_PER_SPAN}"),
        *_SPAN_KEY,
        highest_rate="max(abs(try_divide(new_amount, new_lines)))",
        lowest_bar=f"min({_CONTRIBUTION_THRESHOLD} / {scale_factor})",
    )
    members = _expand_totals_by_step(subsequent_totals, spans)
    scored = derive(
        lookup(members, ranking_groups, [*_METRIC_STEP_KEY, "dimension"], "inner"),
        contribution=f"(amount - if({is_rate}, {baseline_rate} * lines, 0)) * {scale_factor}",
        excess=f"(amount - new_amount * lines / new_lines) * {scale_factor}",
    )
    rank_window = f"PARTITION BY {', '.join(_METRIC_STEP_KEY)}, dimension ORDER BY abs(excess) DESC, member"
    candidates = scored.filter(f"excess * sign(gap_value) >= {_CONTRIBUTION_THRESHOLD}")
    return derive(candidates, rank=f"row_number() OVER ({rank_window})").filter(
        f"rank <= {top}"
    )


def _find_top_causes(
    subsequent_totals: DataFrame, metric_gaps: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` members per metric, step and dimension by excess in the gap's direction.

    Sorting every member for every gap is too expensive. A first pass ranks only the largest
    members and uses the excess at rank ``top`` as a threshold. Members below it cannot be top
    causes, so they are pruned before the final sort.
    """
    dimension_gaps = metric_gaps.selectExpr(
        "*", f"explode(array({to_sql_literals(*DIMENSIONS)})) AS dimension"
    )
    group_keys = [*_METRIC_STEP_KEY, "dimension"]
    size_rank = "row_number() OVER (PARTITION BY dimension ORDER BY lines DESC, member)"
    ranked_by_size = derive(subsequent_totals.filter("first_step = 1"), place=size_rank)
    largest_members = materialize(
        ranked_by_size.filter(f"place <= {_PACEMAKERS}").select(*_MEMBER_KEY)
    )
    largest_member_totals = lookup(
        subsequent_totals, largest_members, _MEMBER_KEY, "semi"
    )
    first_pass = _select_top_members(
        largest_member_totals, derive(dimension_gaps, bar="double(NULL)"), top
    )
    thresholds = first_pass.filter(f"rank = {top}").selectExpr(
        *group_keys, "abs(excess) AS bar"
    )
    # The row count is bounded by the calendar. As a single file, this is small enough to broadcast.
    ranking_groups = materialize(
        dimension_gaps.join(thresholds, group_keys, "left").repartition(1)
    )
    return _select_top_members(subsequent_totals, ranking_groups, top).selectExpr(
        *(*group_keys, "rank", "member"),
        *(f"{cents(name)} AS {name}" for name in ("contribution", "excess")),
    )


def _with_remainders(causes: DataFrame, gaps: DataFrame) -> DataFrame:
    """Add an unranked remainder row per gap and dimension, and the ``outcome`` column."""
    partition_keys = ", ".join(_METRIC_STEP_KEY)
    remainders = gaps.selectExpr(
        "*", f"explode(array({to_sql_literals(*DIMENSIONS)})) AS dimension"
    )
    dimension_window = f"OVER (PARTITION BY {partition_keys}, dimension)"
    attributed_total = f"sum(contribution) {dimension_window}"
    breakdown = derive(
        union_all(causes, remainders),
        contribution=cents(
            f"coalesce(contribution, gap_value - {zero_if_null(attributed_total)})"
        ),
        excess=cents(f"coalesce(excess, -sum(excess) {dimension_window}, 0)"),
    )
    explains_gap = f"dimension != '{_ISSUES_DIMENSION}' AND abs(excess) >= {EXPLAINED_SHARE_THRESHOLD} * abs(gap_value)"
    outcome = f"if(bool_or({explains_gap}) OVER (PARTITION BY {partition_keys}), 'explained', 'widespread')"
    return derive(breakdown, outcome=outcome).drop("gap_value")


def _parse_reported_number(text: str) -> str:
    """Build SQL to parse a number from text like ``about 1,218``; null unless it has exactly one."""
    digits = rf"regexp_extract({text}, r'^[^\d-]*+(-?\d[\d,]*+(?:\.\d++)?)\D*+\z')"
    return parse_decimal(f"replace({digits}, ',', '')", AMOUNT_TYPE)


def rank_causes(
    tickets: DataFrame, arrivals: DataFrame, top: int = CAUSES_PER_DIMENSION
) -> DataFrame:
    """Return the ``top`` causes and a remainder per ticket and dimension, summing to ``gap_value``.

    The outcome is ``explained`` if the top months, countries or products account for enough of the
    gap, and ``widespread`` otherwise. A ticket gets a single row without causes if its metric is
    unchanged (``no_gap``), had no value on the ticket date (``no_figure``) or cannot be
    reconstructed (``unknown_metric``). ``reported_gap`` is the expected minus the observed value
    entered by the reporter, if available.
    """
    increments = materialize(_aggregate_daily_increments(arrivals))
    sum_exprs = {name: f"sum({name})" for name in DAILY_INCREMENTS}
    daily_totals = materialize(
        summarize(
            increments.filter("dimension = 'month'"), "received_date", **sum_exprs
        )
    )
    ticket_metrics = derive(
        reconstruct_ticket_metrics(tickets, daily_totals),
        gap_value=cents("value_now - value_then"),
    )
    ticket_metrics = materialize(ticket_metrics)
    calendar = materialize(
        _build_step_calendar(ticket_metrics.filter("gap_value != 0"), daily_totals)
    )
    ticket_steps = lookup(
        ticket_metrics,
        calendar.selectExpr("day AS created_date", "step"),
        ["created_date"],
    )
    gaps = (
        ticket_steps.filter("gap_value != 0")
        .select(*_METRIC_STEP_KEY, "gap_value")
        .distinct()
    )
    metric_gaps = materialize(_summarize_metric_gaps(gaps, daily_totals, calendar))
    causes = _find_top_causes(
        materialize(_compute_subsequent_totals(increments, calendar)), metric_gaps, top
    )
    breakdown = _with_remainders(causes, metric_gaps.select(gaps.columns))
    ticket_causes = lookup(ticket_steps, breakdown, _METRIC_STEP_KEY).drop(
        "created_date", "linked_metric"
    )
    outcome = f"""coalesce(outcome, CASE
        WHEN gap_value = 0 THEN 'no_gap'
        WHEN linked_metric IN ({to_sql_literals(*_METRIC_EXPRS)}) THEN 'no_figure'
        ELSE 'unknown_metric'
    END)"""
    reported_gap = f"{_parse_reported_number('expected_value')} - {_parse_reported_number('observed_value')}"
    with_reported_gap = derive(tickets, reported_gap=reported_gap)
    return with_reported_gap.join(ticket_causes, "ticket_id", "left").selectExpr(
        *("ticket_id", "created_date", "linked_metric", f"{outcome} AS outcome"),
        *("reported_gap", "value_then", "value_now", "gap_value"),
        *("dimension", "rank", "member", "contribution", "excess"),
    )


def ticket_root_cause_analysis(
    spark: SparkSession, data_dir: str, top: int = CAUSES_PER_DIMENSION
) -> DataFrame:
    """Attribute each ticket's metric change to months, countries, products and quality issues."""
    tickets = read_table(spark, data_dir, "support_tickets")
    raw = read_raw_lines(spark, data_dir)
    with tune_scan_partitions(raw):
        return cast_decimals_to_double(rank_causes(tickets, tally_arrivals(raw), top))
