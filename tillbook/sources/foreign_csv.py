"""Read CSV from external systems into typed tables. Parse errors are reported rather than raised.

Columns are resolved by name from each file's header, and extra columns are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.parsing import (
    FALSE_VALUES,
    TRUE_VALUES,
    parse_external_value,
    parse_flag,
)
from tillbook.functions.text import trim_whitespace
from tillbook.schemas import Schema
from tillbook.sources.csv_records import (
    build_unquote_expr,
    build_split_fields_expr,
    read_records,
)
from tillbook.sources.files import Location
from tillbook.sources.scratch import materialize
from tillbook.sources.versions import resolve_current_version

# Column that lists a row's unparseable cells as ``(column_name, file_name, text)``.
UNREADABLE_CELLS_COLUMN = "unreadable_cells"
# Placeholder column name for a malformed record that cannot be split into its header's fields.
WHOLE_RECORD_LABEL = "(record)"


def _build_parse_expr(raw_column: str, sql_type: str) -> str:
    if sql_type == "string":
        return raw_column
    if sql_type == "boolean":
        return parse_flag(raw_column, StringType())
    return parse_external_value(f"_bare{raw_column}", sql_type)


def _build_unreadable_cell_expr(
    is_unreadable: str, column_name: str, text_expr: str
) -> str:
    cell_expr = f"struct({to_sql_literals(column_name)} AS column_name, file_name, {text_expr} AS text)"
    return f"if({is_unreadable}, {cell_expr}, NULL)"


def read_external_csv(
    spark: SparkSession, path: str, schema: Schema, keep_empty: bool = True
) -> DataFrame:
    """Parse a file, folder or export once, returning one row per record with ``unreadable_cells``.

    Only schema columns present in every file are returned. Unparseable numbers and timestamps
    become null and unparseable flags become false; the same applies to every cell of a malformed
    record. Empty fields are null, but ``keep_empty`` preserves quoted ones as empty strings.
    """
    records_df, headers, _ = read_records(
        spark, resolve_current_version(Location(spark, path)).path
    )
    common_schema = {
        name: sql_type
        for name, sql_type in schema.items()
        if headers and all(name in h for h in headers)
    }

    def build_header_lookup_expr(values) -> str:
        return f"array({', '.join(map(str, values)) or 0})[header]"

    def build_cell_expr(name: str) -> str:
        return build_unquote_expr(
            f"fields[{build_header_lookup_expr(h.index(name) for h in headers)}]",
            keep_empty,
        )

    def build_error_expr(name: str) -> str:
        flag_literals = to_sql_literals(*TRUE_VALUES, *FALSE_VALUES)
        parse_failed = (
            f"_{name} NOT IN ({flag_literals})"
            if common_schema[name] == "boolean"
            else f"{name} IS NULL"
        )
        return _build_unreadable_cell_expr(
            f"_{name} != '' AND {parse_failed}", name, f"_{name}"
        )

    split_df = derive(records_df, fields=build_split_fields_expr("record"))
    field_count_expr = build_header_lookup_expr(map(len, headers))
    validated_df = derive(
        split_df, fields=f"if(size(fields) = {field_count_expr}, fields, NULL)"
    )
    raw_df = validated_df.select(
        "*",
        *to_aliased_columns(
            **{f"_{name}": build_cell_expr(name) for name in common_schema}
        ),
    )
    parsed_columns = [
        name for name in sorted(common_schema) if common_schema[name] != "string"
    ]
    trimmed_df = raw_df.select(
        "*",
        *to_aliased_columns(
            **{f"_bare_{name}": trim_whitespace(f"_{name}") for name in parsed_columns}
        ),
    )
    typed_df = trimmed_df.select(
        "*",
        *to_aliased_columns(
            **{
                n: _build_parse_expr(f"_{n}", sql_type)
                for n, sql_type in common_schema.items()
            }
        ),
    )
    error_exprs = [
        _build_unreadable_cell_expr("fields IS NULL", WHOLE_RECORD_LABEL, "record"),
        *map(build_error_expr, parsed_columns),
    ]
    error_array_expr = (
        f"array_compact(array({', '.join(error_exprs)})) AS {UNREADABLE_CELLS_COLUMN}"
    )
    return materialize(typed_df.selectExpr(*common_schema, error_array_expr))


def unreadable_cells(df: DataFrame) -> DataFrame:
    """Return ``(file_name, column_name, text)`` for each cell ``read_external_csv`` could not parse."""
    return df.selectExpr(f"inline({UNREADABLE_CELLS_COLUMN})").select(
        "file_name", "column_name", "text"
    )
