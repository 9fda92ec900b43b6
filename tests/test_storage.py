"""Tests for CSV import and export, published tables, scratch storage and input validation."""

import itertools
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import duckdb
import pytest

from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    read_csv_export,
    make_df,
    to_tuples,
)
from tillbook import schemas
from tillbook.errors import InputError
from tillbook.jobs.cleaning import partitioned_layout
from tillbook.sources.exchange import export_csv, read_csv
from tillbook.sources.foreign_csv import read_external_csv
from tillbook.sources.layout import filter_by_date_range, publish_transactions
from tillbook.sources.scratch import materialize, create_scratch_folder
from tillbook.sources.tables import read_tables
from tillbook.sources.warehouse import Warehouse

# Synthetic strings covering every short combination of CSV special characters.
TEXTS = [
    "".join(chars)
    for size in range(5)
    for chars in itertools.product('a,"\\\r\n #', repeat=size)
] + [
    "NA",
    "null",
    "\\N",
    "\x00",
    "a\x00b",
    "\ufeffx",
    "\uffff",
    "é\U0001f381",
    "x" * 100_000,
]


def test_csv_round_trip_preserves_strings_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    rows = [{"first": text, "last": text} for text in [*TEXTS, None]]
    df = make_df(spark, rows, {"first": "string", "last": "string"})
    assert_same_rows(export_csv(df, tmp_path, "texts"), df)
    csv_rows = [tuple(record.values()) for record in read_csv_export(tmp_path, "texts")]
    assert_same_rows(csv_rows, [(text, text) for text in [*TEXTS, ""]])


def test_csv_round_trip_preserves_timestamps_and_decimals(spark, tmp_path):
    timestamps = [
        datetime(1, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(9999, 12, 31),
    ]
    amounts = [Decimal("1e-7"), Decimal(0), Decimal("-" + "9" * 22 + "." + "9" * 7)]
    rows = [{"at": ts, "amount": amount} for ts, amount in zip(timestamps, amounts)]
    df = make_df(spark, rows, {"at": "timestamp_ntz", "amount": schemas.AMOUNT_TYPE})
    assert_same_rows(export_csv(df, tmp_path, "values"), df)


def test_export_replaces_previous_version_only_on_success(spark, tmp_path):
    export_dir = tmp_path / "ids"
    schema = {"id": "bigint"}
    export_csv(spark.range(9), tmp_path, "ids")
    (export_dir / "notes.txt").write_text("keep")
    with pytest.raises(Exception, match="stopped"):
        export_csv(
            spark.range(99).filter("id < 98 OR raise_error('stopped')"), tmp_path, "ids"
        )
    assert read_csv(spark, export_dir, schema).count() == 9
    export_csv(spark.range(0), tmp_path, "ids")
    assert read_csv(spark, export_dir, schema).count() == 0
    assert [part.read_text() for part in export_dir.glob("v000003/part-*")] == ["id\n"]
    assert (export_dir / "notes.txt").exists()


def test_read_csv_fails_on_schema_mismatch(spark, tmp_path):
    path = tmp_path / "figures.csv"
    path.write_bytes(b"value,metric\r\n541909.0,rows\r\n")
    assert to_tuples(read_external_csv(spark, path, schemas.METRICS)) == [
        ("rows", 541909, [])
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, path, schemas.METRICS).collect()


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish(
            "numbers", spark.range(99).filter("id < 98 OR raise_error('stopped')")
        )
    assert Warehouse(spark, tmp_path).table("numbers").count() == 3
    Warehouse(spark, tmp_path).publish("numbers", spark.range(5))
    assert spark.sql("SELECT count(*) FROM numbers").first()[0] == 5


def test_snapshot_stays_readable_after_repeated_publishes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    latest_df = first_df = warehouse.publish("numbers", spark.range(1))
    for _ in range(4):
        latest_df = warehouse.publish("numbers", latest_df.union(latest_df))
    assert (first_df.count(), latest_df.count()) == (1, 16)


def test_catalog_table_stays_readable_when_any_publish_step_fails(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path, database="steady")
    original_sql = spark.sql
    warehouse.publish("numbers", spark.range(3))
    row_counts = []
    for step in ("SHOW TABLES", "ALTER VIEW", "DROP TABLE"):

        def fail_at_step(statement: str, step: str = step):
            return 1 / 0 if statement.startswith(step) else original_sql(statement)

        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(spark, "sql", fail_at_step)
            warehouse.publish("numbers", spark.range(5))
        row_counts.append(spark.table("steady.numbers").count())
    assert row_counts == [3, 3, 5]
    warehouse.register("numbers")
    assert spark.sql("SHOW TABLES IN steady").filter("NOT isTemporary").count() == 2


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, database="live")
    batches = {"old": spark.range(9), "none": spark.range(0), "new": spark.range(4, 5)}
    for value, batch_df in batches.items():
        warehouse.upsert(
            "rows", batch_df.selectExpr("id", f"'{value}' AS value"), ["id"], "id % 3"
        )
    partition_dirs = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("rows/*/*=*")
    )
    assert (
        len(partition_dirs) == 4 and partition_dirs[-1] == "rows/v000002/table_part=1"
    )
    for df in (warehouse.table("rows"), spark.table("live.rows")):
        assert_same_rows(df, [(n, "new" if n == 4 else "old") for n in range(9)])


def test_publish_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, database="owned")
    spark.range(2).write.saveAsTable("owned.numbers")
    with pytest.raises(FileExistsError):
        warehouse.publish("numbers", spark.range(5))
    assert spark.table("owned.numbers").count() == 2


def test_catalog_table_queries_prune_month_partitions(spark, odd_dir, tmp_path):
    for _ in range(2):
        partition_stats = to_tuples(
            partitioned_layout(spark, odd_dir, tmp_path, "shop")
        )
    counts_by_month = dict(row[:2] for row in partition_stats)
    assert set(spark.table("shop.transactions").columns) == set(schemas.TRANSACTIONS)
    assert spark.table("shop.transactions").count() == sum(counts_by_month.values())
    undated_df = spark.sql(
        "SELECT * FROM shop.transactions WHERE invoice_year_month IS NULL"
    )
    assert undated_df.count() == counts_by_month[None]
    may_df = spark.sql(
        "SELECT * FROM shop.transactions "
        "WHERE invoice_year_month = '2024-05' AND stock_code = 'SHIP'"
    )
    plan = get_executed_plan(may_df)
    assert "PartitionFilters: [isnotnull(invoice_year_month" in plan
    assert "EqualTo(stock_code,SHIP)" in plan

    df = spark.table("shop.transactions")
    range_df = filter_by_date_range(df, date(2024, 4, 20), date(2024, 5, 10))
    assert "PartitionFilters: [isnotnull(invoice_year_month" in get_executed_plan(
        range_df
    )
    assert_same_rows(
        range_df, df.filter("date(invoice_date) BETWEEN '2024-04-20' AND '2024-05-10'")
    )


def test_high_cardinality_keys_get_bloom_filters(unaided, tmp_path):
    transactions_df = unaided.range(20_000).selectExpr(
        "id AS raw_row_id",
        "TIMESTAMP_NTZ '2024-03-07 09:05:00' AS invoice_date",
        "'2024-03' AS invoice_year_month",
        "'Completed' AS transaction_status",
        "'Ilvane' AS country",
        *(
            f"string(id) AS {key}"
            for key in ("invoice_no", "stock_code", "customer_id")
        ),
    )
    files = publish_transactions(
        transactions_df, Warehouse(unaided, tmp_path)
    ).inputFiles()
    assert len(files) > 1, "one heavy moment must still be written by several tasks"
    bloom_columns = duckdb.sql(
        f"SELECT DISTINCT path_in_schema FROM parquet_metadata('{tmp_path}/**/*.parquet') "
        "WHERE bloom_filter_offset IS NOT NULL"
    )
    assert_same_rows(
        bloom_columns.fetchall(), [("invoice_no",), ("stock_code",), ("customer_id",)]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(base_dir.removeprefix("file:") in path for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_input_errors_list_all_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="invoice_lines.*ticket_playbook"):
        read_tables(spark, tmp_path, "invoice_lines", "ticket_playbook")
    incomplete_df = spark.sql("SELECT 1L AS src_pos, '' AS InvoiceNo")
    incomplete_df.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    with pytest.raises(InputError, match="lacks columns: stockcode, .*country"):
        read_tables(spark, tmp_path, "invoice_lines")
    with pytest.raises(InputError, match="products, customers"):
        Warehouse(spark, tmp_path).tables("products", "customers")
