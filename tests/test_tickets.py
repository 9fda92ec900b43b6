"""Tests for ticket findings and root cause analysis. All tickets and their text are synthetic."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from tests.helpers import (
    to_dicts,
    expected,
    read_csv_export,
    lines,
    to_tuples,
    write_tables,
)
from tillbook.errors import InputError
from tillbook.jobs.support import support_summary_job
from tillbook.plans import tickets
from tillbook.plans.root_causes import ticket_root_cause_analysis

NET_SALES_METRIC = "net_sales_after_cancellations"
MISSING_CUSTOMER_METRIC = "missing_customer_id_rate_percent"
DUPLICATE_RATE_METRIC = "duplicate_row_rate_percent"

TICKETS = [
    {
        "ticket_id": metric,
        "linked_metric": metric,
        "priority": "High",
        "category": "Totals",
    }
    for metric in (
        NET_SALES_METRIC,
        MISSING_CUSTOMER_METRIC,
        DUPLICATE_RATE_METRIC,
        "basket_margin",
    )
]
PLAYBOOK = [
    {
        "linked_metric": NET_SALES_METRIC,
        "evidence_template": "Left {recalculated_net_sales} of {total_completed_sales_amount}",
        "recommended_action": "Explain net sales.",
    },
    {
        "linked_metric": MISSING_CUSTOMER_METRIC,
        "evidence_template": "{missing_customer_id_rows}: {transaction_lines}",
    },
]


def get_findings_by_ticket(spark, path, *overrides: dict) -> dict[str, dict]:
    data_dir = write_tables(
        path,
        invoice_lines=lines(*overrides),
        support_tickets=TICKETS,
        ticket_playbook=PLAYBOOK,
    )
    return {
        row["ticket_id"]: row
        for row in to_dicts(support_summary_job(spark, data_dir, path))
    }


def test_findings_include_evidence_and_recommended_action(spark, tmp_path):
    anonymous = {"quantity": "500", "customerid": None}
    findings = get_findings_by_ticket(
        spark, tmp_path, anonymous, anonymous, {"invoiceno": "C1"}
    )
    columns = ("issue_type", "key_metric", "evidence", "recommended_action")
    assert {
        metric: tuple(row[name] for name in columns) for metric, row in findings.items()
    } == {
        NET_SALES_METRIC: (
            "Revenue mismatch",
            NET_SALES_METRIC,
            "Left 2,994.00 of 3,000.00",
            "Explain net sales.",
        ),
        MISSING_CUSTOMER_METRIC: (
            "Missing customer IDs",
            MISSING_CUSTOMER_METRIC,
            "2: 2",
            tickets.MANUAL_REVIEW,
        ),
        DUPLICATE_RATE_METRIC: (
            "Duplicate row risk",
            "duplicate_row_summary",
            None,
            tickets.MANUAL_REVIEW,
        ),
    }
    assert findings[NET_SALES_METRIC]["investigation_result"] == tickets.NET_SALES_MATCH
    for summary in ("ticket_priority_summary", "ticket_category_summary"):
        assert [row["ticket_count"] for row in read_csv_export(tmp_path, summary)] == [
            "4"
        ]


def test_rounding_difference_is_mismatch_and_empty_segments_keep_placeholders(
    spark, tmp_path
):
    sale = {"quantity": "1", "unitprice": "1.004"}
    credit = {"quantity": "-1", "unitprice": "0.006"}
    findings = get_findings_by_ticket(spark, tmp_path, sale, credit)
    assert findings.keys() == {NET_SALES_METRIC, MISSING_CUSTOMER_METRIC}
    assert (
        findings[NET_SALES_METRIC]["investigation_result"] == tickets.NET_SALES_MISMATCH
    )
    assert findings[MISSING_CUSTOMER_METRIC]["evidence"] == "0: {transaction_lines}"


def test_input_error_lists_all_missing_reports(spark):
    with pytest.raises(
        InputError, match="executive_kpi_summary, data_quality_kpi_summary"
    ):
        tickets.fill_tickets(spark.range(0), spark.range(0), {})


def test_injected_anomaly_outranks_largest_country_and_product(spark, tmp_path):
    def make_sales(day: int, count: int, **overrides) -> list[dict]:
        defaults = {"stockcode": "SHIP", "received_at": datetime(2024, 3, day)}
        customers = ({"customerid": "1" if n % 5 else None} for n in range(count))
        invoice_lines = (
            line | {"invoiceno": f"{day}-{n}"} for n, line in enumerate(customers)
        )
        return [defaults | line | overrides for line in invoice_lines]

    anomalous_sales = make_sales(
        21, 30, country="Ilvane", stockcode="RARE", customerid=None
    )
    ticket_cases = {
        "rate": (MISSING_CUSTOMER_METRIC, date(2024, 3, 10)),
        "growth": (NET_SALES_METRIC, date(2024, 3, 10)),
        "steady": (DUPLICATE_RATE_METRIC, date(2024, 3, 10)),
        "too early": (NET_SALES_METRIC, date(2024, 1, 1)),
        "other": ("basket_margin", None),
    }
    reported_values = {"expected_value": "about 1,218", "observed_value": "18.5"}
    data_dir = write_tables(
        tmp_path,
        invoice_lines=lines(*make_sales(8, 70), *make_sales(20, 300), *anomalous_sales),
        support_tickets=[
            {
                "ticket_id": name,
                "linked_metric": metric,
                "created_date": day,
                **reported_values,
            }
            for name, (metric, day) in ticket_cases.items()
        ],
    )
    causes = to_dicts(ticket_root_cause_analysis(spark, data_dir))
    assert {(row["ticket_id"], row["outcome"], row["gap_value"]) for row in causes} == {
        ("rate", "explained", 6),
        ("growth", "widespread", 1980),
        ("steady", "no_gap", 0),
        ("too early", "no_figure", None),
        ("other", "unknown_metric", None),
    }
    top_causes = {
        row["dimension"]: (row["member"], row["contribution"])
        for row in causes
        if (row["ticket_id"], row["rank"]) == ("rate", 1)
    }
    assert (top_causes["country"], top_causes["product"]) == (
        ("Ilvane", 6),
        ("RARE", 6),
    )
    assert {row["reported_gap"] for row in causes} == {1199.5}


def test_contributions_sum_to_gap_and_match_reference_ranking(spark, odd_dir):
    cleaned_lines = expected(odd_dir, "cleaned_lines").to_pylist()
    ticket_metrics = {
        row[0]: row[1:] for row in to_tuples(expected(odd_dir, "ticket_metric_as_of"))
    }
    grouped_causes = defaultdict(list)
    for row in (
        ticket_root_cause_analysis(spark, odd_dir).toArrow().sort_by("rank").to_pylist()
    ):
        if row["dimension"]:
            grouped_causes[row["ticket_id"], row["dimension"]].append(row)
    assert len(grouped_causes) > 100
    for (ticket_id, dimension), rows in grouped_causes.items():
        as_of_date, metric, baseline, current = ticket_metrics[ticket_id]
        assert sum(row["contribution"] for row in rows) == pytest.approx(
            current - baseline
        )
        if (metric, dimension) == ("total_cancelled_amount", "product"):
            new_lines = [
                line
                for line in cleaned_lines
                if line["received_at"].date() > as_of_date
            ]
            excess = defaultdict(float)
            for line in new_lines:
                amount = float(line["cancelled_amount"] or 0)
                excess[line["stock_code"]] += amount - (current - baseline) / len(
                    new_lines
                )
            top_excess = sorted(
                (value for value in excess.values() if value > 0), reverse=True
            )[:3]
            assert [row["excess"] for row in rows[:-1]] == pytest.approx(
                top_excess, abs=0.02
            )
