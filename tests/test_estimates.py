"""Tests that sketches and quantile estimates stay within their stated error bounds."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.helpers import expected, generated, to_tuples
from tillbook.jobs.reports import approx_distinct_kpis
from tillbook.plans.estimates import approx_order_value_quantiles, estimate_range


@pytest.fixture(params=["odd", "generated"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else generated("sf0.01")


def assert_close_counts(estimate: tuple, lines: list[dict]) -> None:
    distinct_sets = (
        {
            line["invoice_no"]
            for line in lines
            if line["transaction_status"] == "Completed"
        },
        {line["stock_code"] for line in lines},
        {line["customer_id"] for line in lines} - {"UNKNOWN"},
    )
    assert estimate[1] == len(lines)
    assert list(estimate[2:]) == pytest.approx(
        [len(s - {None}) for s in distinct_sets], rel=0.03
    )


def test_distinct_counts_per_month_overall_and_for_a_range(spark, data_dir):
    lines = expected(data_dir, "cleaned_lines").to_pylist()
    lines_by_period = defaultdict(list, all=lines)
    for line in lines:
        lines_by_period[line["invoice_year_month"] or "undated"].append(line)
    estimates = to_tuples(approx_distinct_kpis(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(lines_by_period)
    for estimate in estimates:
        assert_close_counts(estimate, lines_by_period[estimate[0]])
    [range_estimate] = to_tuples(
        estimate_range(spark.table("monthly_sketches"), "2024-03", "2024-04")
    )
    assert_close_counts(
        range_estimate, lines_by_period["2024-03"] + lines_by_period["2024-04"]
    )


def test_order_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    orders_by_month = defaultdict(lambda: defaultdict(Decimal))
    for line in expected(data_dir, "completed_lines").to_pylist():
        if line["invoice_no"] is not None:
            orders_by_month[line["invoice_year_month"]][line["invoice_no"]] += (
                line["line_revenue"] or 0
            )
    report = to_tuples(approx_order_value_quantiles(spark, data_dir))
    assert len(report) == len(orders_by_month)
    for month, count, *estimates, max_value in report:
        totals = orders_by_month[month].values()
        values = sorted(
            float(total.quantize(Decimal("0.01"), ROUND_HALF_UP)) for total in totals
        )
        assert (count, max_value) == (len(values), values[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((q - 0.005) * count)
            max_rank = math.ceil((q + 0.005) * count)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]
