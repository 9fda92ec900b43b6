"""Tests for reports, using hand-computed results on small inputs and exact boundary values."""

from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, lines, make_raw_df, to_tuples, write_tables
from tillbook.commands import get_commands
from tillbook.plans import arrivals, demand, products, sales
from tillbook.plans.cleaning import clean_lines

MARCH, APRIL = "2024-03", "2024-04"
KNOWN = "Known Customer ID"
MISSING = "Missing Customer ID"
FOREIGN_SALE = {"invoicedate": "2024-04-02", "country": "Ilvane", "customerid": None}

# March: duplicate sales of 6 each. April: sales of 3 and 20, a return of 9, a data issue of -2.
SAMPLE_LINES = lines(
    {},
    {},
    {"invoiceno": "2", "invoicedate": "2024-04-01", "quantity": "1"},
    {
        "invoiceno": "3",
        "stockcode": "B2",
        "description": "MUG",
        "unitprice": "10",
        **FOREIGN_SALE,
    },
    {"invoiceno": "C4", "quantity": "3", **FOREIGN_SALE},
    {"invoiceno": "5", "invoicedate": "2024-04-03", "unitprice": "-1"},
)

EXPECTED_REPORTS = {
    "transaction_status_summary": [
        ("Completed", 4, 35, 0),
        ("Cancelled/Return", 1, 0, 9),
        ("Data Issue", 1, 0, 0),
    ],
    "monthly_sales_trend": [(MARCH, 2, 12, 6), (APRIL, 2, 23, 11.5)],
    "top_countries_by_sales": [("Ilvane", 1, 20), ("Aldermark", 3, 15)],
    "top_products_by_sales": [("B2", "MUG", 1, 2, 20), ("A1", "TEA TRAY", 3, 5, 15)],
    "monthly_cancellations": [(APRIL, 1, 9)],
    "data_issue_revenue_impact": [("Data Issue", 1, -2)],
    "customer_id_coverage": [(KNOWN, 4, 15), (MISSING, 2, 20)],
    "data_quality_issue_summary": [
        ("Duplicate Row", 2),
        (MISSING, 2),
        ("Cancelled Invoice", 1),
        ("Zero or Negative Unit Price", 1),
    ],
    "missing_customer_by_country": [("Ilvane", 2)],
    "completed_sales_by_customer_id_status": [(MISSING, 1, 20), (KNOWN, 3, 15)],
    "duplicate_row_summary": [(False, 4, 23), (True, 2, 12)],
    "cancelled_returns_by_country": [("Ilvane", 1, 9)],
    "unit_price_issue_summary": [(False, 5, 44), (True, 1, -2)],
    "monthly_data_issues": [(APRIL, 1)],
    "top_issue_invoices": [("1001", 2), ("C4", 2), ("3", 1), ("5", 1)],
    "monthly_kpi_summary": [
        (MARCH, 2, 2, 1, 12, 0, 12, 12, 0),
        (APRIL, 4, 2, 2, 23, 9, 14, 11.5, 1),
    ],
    "cohort_retention": [(MARCH, 0, 1, 1, 100, 12), (MARCH, 1, 1, 1, 100, 3)],
    "net_sales_bridge": [(MARCH, 12, 0, 0, 12, 0, 12), (APRIL, 30, -2, 18, 23, 9, 14)],
    "kpi_cube": [
        ("month_country", MARCH, "Aldermark", 2, 0, 1, 1, 12, 0, 12, 12),
        ("month_country", APRIL, "Aldermark", 2, 0, 1, 1, 3, 0, 3, 3),
        ("month_country", APRIL, "Ilvane", 2, 2, 1, 0, 20, 9, 11, 20),
        ("month", MARCH, None, 2, 0, 1, 1, 12, 0, 12, 12),
        ("month", APRIL, None, 4, 2, 2, 1, 23, 9, 14, 11.5),
        ("country", None, "Aldermark", 4, 0, 2, 1, 15, 0, 15, 7.5),
        ("country", None, "Ilvane", 2, 2, 1, 0, 20, 9, 11, 20),
        ("total", None, None, 6, 2, 3, 1, 35, 9, 26, 11.67),
    ],
}


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("book"), invoice_lines=SAMPLE_LINES)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, book_dir, name):
    assert_same_rows(get_commands()[name](spark, book_dir), EXPECTED_REPORTS[name])


def test_top_ten_countries_break_ties_by_name_ascending(spark):
    raw_df = make_raw_df(
        spark, *({"country": name} for name in [None, "a", *"JIHGFEDCBA"])
    )
    assert (
        "".join(row[0] for row in to_tuples(sales.best_countries(clean_lines(raw_df))))
        == "ABCDEFGHIJ"
    )


@pytest.mark.parametrize("anonymous, is_alert", [(6, False), (7, True)])
def test_alert_requires_more_than_twice_the_baseline(spark, anonymous, is_alert):
    overrides = [
        {
            "received_at": datetime(2024, 3, day),
            "customerid": None if i < missing_count else "1",
        }
        for day, missing_count in ((8, 3), (9, anonymous))
        for i in range(10)
    ]
    rates_df = arrivals.daily_issue_rates(
        arrivals.tally_arrivals(make_raw_df(spark, *overrides))
    )
    assert rates_df.filter("is_alert").count() == is_alert


def test_price_ratio_of_exactly_ten_is_not_an_outlier(spark):
    prices = ["0.2999", "0.3", "3", "30", "30.0001"]
    raw_df = make_raw_df(spark, *({"unitprice": price} for price in prices))
    outliers_df = products.find_price_outliers(clean_lines(raw_df))
    assert_same_rows(
        outliers_df.select("src_pos", "direction"), [(0, "low"), (4, "high")]
    )


def test_delay_of_exactly_48_hours_is_not_late(spark):
    raw_df = make_raw_df(
        spark, *({"received_at": datetime(2024, 3, 9, 9, 5, s)} for s in (0, 1))
    )
    assert to_tuples(
        arrivals.summarize_delivery_quality(clean_lines(raw_df)).select("late_rows")
    ) == [(1,)]


def test_sales_change_decomposes_into_volume_price_and_range_effects(spark):
    last_year = {"invoicedate": "2023-03-30"}
    raw_df = make_raw_df(
        spark,
        {"unitprice": "0.005", **last_year},
        {"quantity": "1", "unitprice": "4"},
        {"stockcode": None, **last_year},
        {"invoicedate": "2024-04-01"},
    )
    effect_columns = ("volume_effect", "price_effect", "range_effect")
    effects_df = demand.compare_year_over_year(clean_lines(raw_df)).selectExpr(
        "stock_code", *(f"100 * {column}" for column in effect_columns)
    )
    assert_same_rows(effects_df, [("A1", -1, 400, 0), (None, 0, 0, -600)])


def test_largest_basket_is_counted_without_generating_its_pairs(spark, monkeypatch):
    codes = [f"{n:03}" for n in range(300)]
    baskets = {
        "huge": codes + ["x"],
        "large": codes[:260],
        "small": codes[298:],
        "lone": ["x"],
    }
    rows = (
        {"invoiceno": inv, "stockcode": sku}
        for inv, skus in baskets.items()
        for sku in skus
    )
    calls, count_pairs = [], demand._count_pairs
    monkeypatch.setattr(
        demand, "_count_pairs", lambda df: calls.append(df) or count_pairs(df)
    )
    pairs = to_tuples(
        demand.find_product_pairs(clean_lines(make_raw_df(spark, *rows)), 2)
    )
    assert (
        len(pairs) == 260 * 259 // 2 + 1 and ("298", "299", 2, 2, 2, 1, 1, 2) in pairs
    )
    assert calls[0].filter("invoice_no = 'huge'").isEmpty()
