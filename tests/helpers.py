"""Helpers for building small test tables and comparing results."""

import csv
import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.statements import build_statement

TABLE_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "line_corrections": schemas.LINE_CORRECTIONS,
    "support_tickets": schemas.SUPPORT_TICKETS,
    "ticket_playbook": schemas.TICKET_PLAYBOOK,
    "archive_transactions": schemas.DELIVERED_TRANSACTIONS,
    "archive_issues": schemas.ISSUE_LOG,
    "archive_products": schemas.PRODUCTS,
    "archive_customers": schemas.CUSTOMERS,
    "archive_metrics": schemas.ANNOUNCED_METRICS,
}

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    schemas.QUANTITY_TYPE: pyarrow.decimal128(14, 3),
    schemas.PRICE_TYPE: pyarrow.decimal128(14, 4),
    schemas.AMOUNT_TYPE: pyarrow.decimal128(29, 7),
    schemas.MONEY_TYPE: pyarrow.decimal128(20, 2),
}

# Synthetic test data: a valid, completed invoice line totalling 6.00.
DEFAULT_LINE = {
    "invoiceno": "1001",
    "stockcode": "A1",
    "description": "TEA TRAY",
    "quantity": "2",
    "invoicedate": "2024-03-07 09:05:00",
    "unitprice": "3",
    "customerid": "42",
    "country": "Aldermark",
    "source_file": "night_1",
    "received_at": datetime(2024, 3, 8, 2),
}


def generated(scale_factor: str) -> str:
    """Return the directory of the generated dataset for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def lines(*overrides: dict) -> list[dict]:
    """Build one raw line per dict of ``DEFAULT_LINE`` overrides, with sequential ``src_pos``."""
    return [
        {"src_pos": pos, **DEFAULT_LINE, **override}
        for pos, override in enumerate(overrides)
    ]


def make_arrow_table(rows: list[dict], schema: schemas.Schema) -> pyarrow.Table:
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pyarrow.Table.from_pylist(rows, pyarrow.schema(fields))


def make_df(spark: SparkSession, rows: list[dict], schema: schemas.Schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def make_raw_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(spark, lines(*overrides), schemas.INVOICE_LINES)


def read_stored_rows(data_dir, table_name: str) -> list[dict]:
    return pyarrow.parquet.read_table(
        Path(data_dir) / f"{table_name}.parquet"
    ).to_pylist()


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        pyarrow.parquet.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def expected(data_dir, query_name: str) -> pyarrow.Table:
    """Run the named SQL query in DuckDB on the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                conn.register(table_name, pyarrow.parquet.read_table(path))
        return pyarrow.table(conn.sql(build_statement(query_name)))


def to_tuples(table: DataFrame | pyarrow.Table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual_rows, expected_rows) -> None:
    """Assert that two DataFrames, Arrow tables or tuple lists are equal, ignoring row order."""
    actual_counts, expected_counts = (
        Counter(rows if isinstance(rows, list) else to_tuples(rows))
        for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def read_csv_export(output_dir, name: str) -> list[dict]:
    """Read the latest completed CSV export in file order, as a downstream consumer would."""
    records = []
    latest_version_dir = max((Path(output_dir) / name).glob("v*/_FINISHED")).parent
    for part_file in sorted(latest_version_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, including any AQE changes."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]
