"""Tests for cleaning, master tables and KPIs, using a few manually verified invoice lines."""

from decimal import Decimal

from tests.helpers import (
    DEFAULT_LINE,
    assert_same_rows,
    to_dicts,
    make_raw_df,
    to_tuples,
)
from tillbook import schemas
from tillbook.functions.money import cast_decimals_to_double
from tillbook.plans import kpis, masters
from tillbook.plans.cleaning import build_transactions, clean_lines, tally_lines
from tillbook.plans.quality import build_issue_log

# Each case: DEFAULT_LINE overrides, then the expected status, sales, cancelled amount and issues.
CASES = [
    ({}, "Completed", 6, 0, []),
    ({"invoiceno": "\tC1"}, "Cancelled/Return", 0, 6, ["Cancelled Invoice"]),
    ({"invoiceno": "c1"}, "Completed", 6, 0, []),
    ({"invoiceno": None}, "Completed", 6, 0, []),
    (
        {"quantity": "-2", "unitprice": "0"},
        *("Cancelled/Return", 0, 0),
        ["Negative Quantity", "Zero or Negative Unit Price"],
    ),
    ({"quantity": "0"}, "Data Issue", 0, 0, ["Zero Quantity"]),
    ({"quantity": "bad"}, "Completed", None, 0, []),
    ({"unitprice": None}, "Data Issue", 0, 0, ["Zero or Negative Unit Price"]),
    ({"unitprice": "0.001"}, "Completed", Decimal("0.002"), 0, []),
    (
        {"description": " ", "customerid": None},
        *("Completed", 6, 0),
        ["Missing Customer ID", "Missing Description"],
    ),
    (
        {"invoicedate": "bad"},
        "Data Issue",
        0,
        0,
        ["Duplicate Row", "Invalid Invoice Date"],
    ),
    (
        {"invoicedate": None, "customerid": " 42.0", "quantity": "+2.0"},
        *("Data Issue", 0, 0),
        ["Duplicate Row", "Invalid Invoice Date"],
    ),
]


def test_derives_status_amounts_and_issues_for_each_line_type(spark):
    transactions_df = build_transactions(
        make_raw_df(spark, *(case[0] for case in CASES))
    )
    assert dict(transactions_df.dtypes) == schemas.TRANSACTIONS
    columns = (
        "raw_row_id",
        "transaction_status",
        "completed_sales_amount",
        "cancelled_amount",
    )
    numbered = list(enumerate(CASES, start=1))
    assert_same_rows(
        transactions_df.select(*columns), [(n, *case[1:4]) for n, case in numbered]
    )
    assert_same_rows(
        build_issue_log(transactions_df).select("raw_row_id", "issue_type"),
        [(n, issue) for n, case in numbered for issue in case[4]],
    )


def test_accepts_mixed_case_headers_and_non_string_columns(spark):
    row = {header: DEFAULT_LINE[header.lower()] for header in schemas.HEADERS}
    raw_df = spark.createDataFrame(
        [row | {"Quantity": 2, "CustomerID": 17850.0, "Till": 7}]
    )
    cleaned_df = clean_lines(raw_df).select("customer_id", "line_revenue", "Till")
    assert to_tuples(cleaned_df) == [("17850", 6, 7)]


def test_mode_counts_duplicates_and_breaks_ties_by_lowest_value(spark):
    raw_df = make_raw_df(
        spark,
        {"stockcode": "TIE", "description": "B", "customerid": "1", "country": "Z"},
        {"stockcode": "TIE", "description": "A", "customerid": "1", "country": "Y"},
        *[{"description": None, "customerid": "2", "country": " "}] * 2,
        {"description": "A", "customerid": "2", "country": None},
    )
    for lines_df in (clean_lines(raw_df), tally_lines(raw_df)):
        products_df = masters.build_products(lines_df).select(
            "stock_code", "product_description"
        )
        customers_df = masters.build_customers(lines_df).select(
            "customer_id", "country"
        )
        assert_same_rows(products_df, [("TIE", "A"), ("A1", "UNKNOWN_DESCRIPTION")])
        assert_same_rows(customers_df, [("1", "Y"), ("2", "UNKNOWN_DESCRIPTION")])


def test_core_kpis_need_six_columns_and_accept_numeric_flags(spark):
    lines_df = spark.sql("""
        VALUES ('7', 'Completed', 40.0, 0.0, 'ann', 0), ('7', 'Completed', 20.5, 0.0, 'ann', 1),
               ('8', 'Completed', 60.0, 0.0, 'UNKNOWN', 1), ('9', 'Data Issue', 0.0, 0.0, 'bo', 0),
               ('C3', 'Cancelled/Return', 0.0, 10.0, 'bo', 0), (NULL, 'Completed', NULL, 0, '', 0)
        AS lines(invoice_no, transaction_status, completed_sales_amount, cancelled_amount,
                 customer_id, is_duplicate_row)
    """)
    expected = (6, 4, 1, 1, 2, 120.5, 10, 110.5, 60.25, 7.66, 1, 16.67, 2, 33.33)
    assert to_tuples(cast_decimals_to_double(kpis.core_kpis(lines_df))) == [expected]
    single_column_df = lines_df.select("cancelled_amount")
    assert to_tuples(kpis.core_kpis(single_column_df, "total_cancelled_amount")) == [
        (10,)
    ]


def test_net_sales_is_rounded_once_in_executive_kpis_and_twice_in_core_kpis(spark):
    raw_df = make_raw_df(
        spark,
        {"quantity": "1", "unitprice": "1.004"},
        {"quantity": "-1", "unitprice": "0.006"},
    )
    lines_df = tally_lines(raw_df)
    metric = "net_sales_after_cancellations"
    assert to_dicts(kpis.executive_kpis(lines_df, metric)) == [
        {metric: Decimal("1.00")}
    ]
    assert to_dicts(kpis.core_kpis(lines_df, metric)) == [{metric: Decimal("0.99")}]
