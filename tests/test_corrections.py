"""Tests for previewing the financial impact of a correction log before it is merged."""

from datetime import datetime

import pytest

from tests.helpers import (
    DEFAULT_LINE,
    assert_same_rows,
    to_dicts,
    expected,
    lines,
    write_tables,
)
from tillbook.plans.corrections import correction_impact


def change(src_pos: int, day: int, is_void: bool = False, **overrides: str) -> dict:
    metadata = {
        "correction_id": 10 * src_pos + day,
        "corrected_at": datetime(2024, 4, day),
    }
    return {
        **DEFAULT_LINE,
        **overrides,
        **metadata,
        "src_pos": src_pos,
        "is_void": is_void,
    }


def test_impact_uses_only_latest_correction_per_line(spark, tmp_path):
    corrections = [
        *(
            change(0, 1, is_void=True),
            change(0, 2, quantity="5"),
            change(0, 2, quantity="5"),
        ),
        change(1, 1, quantity="-1"),
        change(2, 1),
        change(3, 1, is_void=True),
        *(change(8, 1), change(9, 1, is_void=True)),
    ]
    invoice_lines = lines({}, {}, {"unitprice": "tbc"}, {}, {})
    data_dir = write_tables(
        tmp_path, invoice_lines=invoice_lines, line_corrections=corrections
    )
    expected_rows = [
        ("Completed", "Completed", 1, 9, 0, 9),
        ("Completed", "Cancelled/Return", 1, -6, 3, -9),
        ("Data Issue", "Completed", 1, 6, 0, 6),
        ("Completed", None, 1, -6, 0, -6),
        (None, "Completed", 1, 6, 0, 6),
    ]
    assert_same_rows(correction_impact(spark, data_dir), expected_rows)


def test_impact_reconciles_with_executive_report_delta(spark, odd_dir, tmp_path):
    merged_dir = write_tables(
        tmp_path, invoice_lines=expected(odd_dir, "corrected_lines").to_pylist()
    )
    [old], [new] = (
        expected(d, "executive_kpi_summary").to_pylist() for d in (odd_dir, merged_dir)
    )
    impacts = to_dicts(correction_impact(spark, odd_dir))
    delta = new["net_sales_after_cancellations"] - old["net_sales_after_cancellations"]
    rounding_tolerance = 0.005 * (len(impacts) + 2)
    assert abs(delta) > 1
    assert sum(row["net_sales_change"] for row in impacts) == pytest.approx(
        delta, abs=rounding_tolerance
    )


def test_impact_is_empty_without_corrections(spark, empty_dir):
    assert correction_impact(spark, empty_dir).isEmpty()
