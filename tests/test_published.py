"""Tests for reports and investigations that read published tables instead of raw lines."""

from decimal import Decimal

import pytest

from tests.helpers import to_dicts, expected, read_csv_export, to_tuples, write_tables
from tillbook.errors import InputError
from tillbook.jobs.cleaning import publish_derived_tables
from tillbook.jobs.reports import materialize_reports_job, stored_reports_job
from tillbook.jobs.support import investigate_tickets_job
from tillbook.plans.cleaning import build_transactions
from tillbook.plans.tickets import INVESTIGATIONS
from tillbook.sources.tables import read_tables
from tillbook.sources.warehouse import open_warehouse


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("published"))
    raw_df, tickets_df = read_tables(spark, odd_dir, "invoice_lines", "support_tickets")
    warehouse = open_warehouse(spark, location)
    warehouse.publish("transactions", build_transactions(raw_df))
    warehouse.publish("support_tickets", tickets_df)
    publish_derived_tables(warehouse, raw_df)
    materialize_reports_job(spark, location, location)
    return location


def test_materialize_reports_requires_published_transactions_without_rewriting_them(
    spark, odd_dir, published, tmp_path
):
    with pytest.raises(InputError, match="Not published.*transactions"):
        materialize_reports_job(spark, odd_dir, tmp_path)
    assert (open_warehouse(spark, published).root / "transactions").names() == [
        "v000001"
    ]


def test_reports_use_stored_values_even_when_incorrect(spark, tmp_path):
    line = {
        "stock_code": "A",
        "transaction_status": "Completed",
        "customer_id": "UNKNOWN",
    }
    line |= {"completed_sales_amount": Decimal(5), "is_missing_customer_id": "False"}
    misflagged_line = {"is_missing_customer_id": "1", "is_duplicate_row": "yes"}
    data_dir = write_tables(
        tmp_path,
        archive_transactions=[line, line, misflagged_line],
        archive_products=[
            {"stock_code": "A", "product_description": d} for d in ("b", "B", None)
        ],
        archive_issues=[{}] * 7,
    )
    metrics = {
        row[:3]: row[3:] for row in to_tuples(stored_reports_job(spark, data_dir))
    }
    assert metrics["top_products_by_sales", "A", "total_completed_sales"] == (10, "B")
    assert metrics["monthly_sales_trend", None, "avg_completed_line_value"] == (5, None)
    assert (
        metrics["customer_id_coverage", "Missing Customer ID", "transaction_lines"][0]
        == 2
    )
    assert metrics["duplicate_row_summary", "false", "row_count"][0] == 3
    assert metrics["data_quality_issue_summary", None, "issue_count"][0] == 7
    assert (
        metrics["data_quality_kpi_summary", "all", "data_quality_issue_records"][0] == 7
    )


def test_jobs_require_only_their_input_tables_and_reflect_edits(
    spark, odd_dir, tmp_path
):
    prices_sql = (
        "SELECT true is_zero_or_negative_unit_price, 77L row_count, 0D raw_line_revenue"
    )
    open_warehouse(spark, tmp_path).publish(
        "unit_price_issue_summary", spark.sql(prices_sql)
    )
    with pytest.raises(InputError, match="products, transactions$"):
        stored_reports_job(spark, tmp_path, reports=["top_products_by_sales"])
    with pytest.raises(
        InputError, match="executive_kpi_summary.*transaction_status_summary$"
    ):
        investigate_tickets_job(spark, odd_dir, published=tmp_path)
    df = investigate_tickets_job(
        spark, odd_dir, tmp_path, tmp_path, ["ticket_pricing_impact"]
    )
    assert {row["value"] for row in to_dicts(df)} == {77, 0, None}
    ticket_ids = [
        row["ticket_id"] for row in read_csv_export(tmp_path, "ticket_recommendations")
    ]
    assert (
        ticket_ids
        == expected(odd_dir, "ticket_recommendations")["ticket_id"].to_pylist()
    )
