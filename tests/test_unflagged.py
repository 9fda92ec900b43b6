"""Tests for data quality issues that no flag covers, using deliberately corrupt synthetic rows."""

from tests.helpers import assert_same_rows, make_raw_df
from tillbook.plans.cleaning import clean_lines, tally_lines
from tillbook.plans.unflagged import find_header_conflicts, profile_unparseable_values


def test_profile_groups_unparseable_values_by_pattern_and_ignores_missing_values(spark):
    raw_df = make_raw_df(
        spark,
        {"quantity": None, "unitprice": " ", "invoicedate": ""},
        {"unitprice": "\t3,10 ", "quantity": "tbc", "source_file": "night_2"},
        {"unitprice": "2,55", "quantity": "NaN"},
        {"unitprice": "12,55", "invoicedate": "2024-02-30"},
        {"unitprice": "1.25E+00", "quantity": " +3", "invoicedate": "3/7/2024 9:05"},
    )
    expected_rows = [
        ("quantity", "a", 2, 1, "night_2", "tbc"),
        ("unit_price", "9,99", 2, 1, "night_2", "3,10"),
        ("unit_price", "99,99", 1, 3, "night_1", "12,55"),
        ("invoice_date", "9999-99-99", 1, 3, "night_1", "2024-02-30"),
    ]
    assert_same_rows(profile_unparseable_values(raw_df), expected_rows)


def test_header_conflict_requires_distinct_non_null_values_on_same_invoice(spark):
    conflicting_header = {
        "customerid": "43",
        "country": "Ilvane",
        "invoicedate": "2024-03-08",
    }
    raw_df = make_raw_df(
        spark,
        *({}, {}, conflicting_header),
        {"invoiceno": "2"},
        {
            "invoiceno": "2",
            "customerid": "0042.0",
            "invoicedate": "2024-03-07 23:59:59",
        },
        {"invoiceno": "2", "customerid": None, "country": " ", "invoicedate": "soon"},
        *({"invoiceno": None}, {"invoiceno": None, **conflicting_header}),
    )
    expected_rows = [
        ("1001", "customer_id", "42", "43", 3, 18),
        ("1001", "country", "Aldermark", "Ilvane", 3, 18),
        ("1001", "invoice_day", "2024-03-07", "2024-03-08", 3, 18),
    ]
    assert_same_rows(find_header_conflicts(clean_lines(raw_df)), expected_rows)
    assert_same_rows(find_header_conflicts(tally_lines(raw_df)), expected_rows)
