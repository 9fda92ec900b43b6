"""Tests for the physical plan properties that queries need to scale to large tables."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import assert_same_rows, expected, generated
from tillbook.commands import get_commands
from tillbook.plans.cleaning import build_transactions, clean_lines, tally_lines
from tillbook.plans.quality import duplicate_totals
from tillbook.plans.sales import best_countries
from tillbook.sources import tables
from tillbook.sources.tables import read_table
from tillbook.statements import has_statement

QUERIES = {
    name: query
    for name, query in get_commands().items()
    if "output" not in inspect.signature(query).parameters
}
JOBS = (
    "merge_line_corrections",
    "restate_monthly_kpis",
    "customer_master_upsert",
    "materialize_reports_job",
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(unaided):
    return read_table(unaided, generated("sf0.001"), "invoice_lines")


@pytest.mark.parametrize("name", [*QUERIES, *JOBS])
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    unaided, monkeypatch, name
):
    stage_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        stage_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(tables, "_SMALLEST_SPLIT_BYTES", 0)
    data_dir = generated("sf0.001")
    result_df = get_commands()[name](unaided, data_dir)
    plans = "\n".join([*stage_plans, get_physical_plan(result_df)])
    # Only a lookup's hot-key list may be broadcast, since the partition count bounds its size.
    assert not re.search(r"Broadcast\w*Join(?!.*_hot_key)|Cartesian|Python", plans)
    assert not re.search(
        r"MapInArrow (?!decode\()", plans
    ), "only workbooks need Python"
    if stage_plans and has_statement(name):
        assert_same_rows(result_df, expected(data_dir, name))


@pytest.mark.parametrize(
    "name", ["executive_kpi_summary", "duplicate_flag", "stream_monthly_kpis"]
)
def test_large_table_read_path_returns_same_rows(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(tables, "_SMALLEST_SPLIT_BYTES", 0)
    assert_same_rows(get_commands()[name](spark, odd_dir), expected(odd_dir, name))


def test_report_prunes_columns_and_parses_each_once(raw):
    plan = get_physical_plan(best_countries(clean_lines(raw)))
    columns = re.findall(r"(\w+):string", re.search(r"ReadSchema: (\S+)", plan)[1])
    assert columns == ["invoiceno", "quantity", "invoicedate", "unitprice", "country"]
    assert plan.count("as timestamp_ntz") == plan.count("Exchange") == 1


def test_build_transactions_shuffles_full_rows_twice(raw):
    plan = get_physical_plan(build_transactions(raw))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert [key for key in shuffle_keys if key not in ("_block", "_span")] == [
        "_hash",
        "_lane",
    ]


def test_duplicate_reports_use_no_window_or_join(raw):
    assert not re.search(
        "Window|Join", get_physical_plan(duplicate_totals(tally_lines(raw)))
    )
