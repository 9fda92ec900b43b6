"""Streams end in the batch result, however lines are batched and wherever a run stops."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    expected,
    lines,
    read_stored_rows,
    write_tables,
)
from tillbook import schemas
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.lines import stream_clean_lines, stream_duplicate_groups
from tillbook.streaming.running import Pace
from tillbook.streaming.totals import (
    stream_customer_master,
    stream_hourly_monitor,
    stream_monthly_kpis,
)

UPSERT_STREAMS = [
    stream_monthly_kpis,
    stream_duplicate_groups,
    stream_hourly_monitor,
    stream_customer_master,
]


@pytest.fixture
def deliver(odd_dir, tmp_path):
    """Adds a random third of the odd lines to the landing folder with each call."""
    rows = read_stored_rows(odd_dir, "invoice_lines")
    random.Random(1).shuffle(rows)
    landing = tmp_path / "invoice_lines.parquet"
    landing.mkdir()

    def add(part: int) -> None:
        table = make_arrow_table(rows[part::3], schemas.INVOICE_LINES)
        pyarrow.parquet.write_table(table, tmp_path / "upload")
        (tmp_path / "upload").rename(landing / f"{part}.parquet")

    return add


def test_cleaned_lines_are_appended_once_across_restarts(
    spark, odd_dir, tmp_path, deliver
):
    output = tmp_path / "out"
    assert stream_clean_lines(spark, tmp_path, output).count() == 0
    deliver(0)
    stream_clean_lines(spark, tmp_path, output)
    deliver(1)
    deliver(2)
    final = stream_clean_lines(spark, tmp_path, output, Pace(files_per_batch=1))
    assert_same_rows(final, expected(odd_dir, "streamed_lines"))
    assert (output / "streamed_lines" / "invoice_year_month=2024-05").is_dir()


@pytest.mark.parametrize("stream", UPSERT_STREAMS)
def test_a_batch_that_was_written_but_not_committed_counts_once(
    spark, odd_dir, tmp_path, deliver, monkeypatch, stream
):
    upsert = Warehouse.upsert
    output = tmp_path / "out"

    def upsert_then_stop(*arguments):
        upsert(*arguments)
        raise RuntimeError("stopped")

    deliver(0)
    stream(spark, tmp_path, output)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Warehouse, "upsert", upsert_then_stop)
        stream(spark, tmp_path, output)
    deliver(2)
    assert_same_rows(
        stream(spark, tmp_path, output), expected(odd_dir, stream.__name__)
    )


def test_with_an_interval_a_stream_keeps_taking_deliveries(
    spark, odd_dir, tmp_path, deliver
):
    output = tmp_path / "out"
    pace = Pace(interval="1 second")
    deliver(0)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(stream_duplicate_groups, spark, tmp_path, output, pace=pace)
        while not (job.done() or spark.streams.active):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            deliver(1)
            deliver(2)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(job.result(), expected(odd_dir, "duplicate_groups"))
    assert any((output / "progress").rglob("*.changelog"))


def test_a_batch_without_copies_writes_nothing_and_state_holds_no_description(
    spark, tmp_path
):
    landing = tmp_path / "invoice_lines.parquet"
    output = tmp_path / "out"
    landing.mkdir()
    rows = lines({}, {}, {"invoiceno": "other"})
    for part, arrived in enumerate((rows[:2], rows[2:])):
        table = make_arrow_table(arrived, schemas.INVOICE_LINES)
        pyarrow.parquet.write_table(table, landing / f"{part}.parquet")
        assert stream_duplicate_groups(spark, tmp_path, output).count() == 1
    assert [path.name for path in output.glob("tables/*/v*")] == ["v000001"]
    state = spark.read.load(
        str(output / "progress/live_duplicate_groups"), "statestore"
    )
    assert "description" not in state.schema.simpleString()


def test_undated_lines_are_set_aside_as_delivered(spark, tmp_path):
    data = write_tables(
        tmp_path / "in", invoice_lines=lines({}, {"invoicedate": " soon"})
    )
    assert stream_hourly_monitor(spark, data, tmp_path).count() == 1
    set_aside = spark.read.parquet(str(tmp_path / "undated_lines"))
    assert_same_rows(set_aside.select("src_pos", "invoicedate"), [(1, " soon")])
