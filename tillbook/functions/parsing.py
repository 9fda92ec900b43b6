"""Parse trimmed strings into typed values. Invalid input yields null and never fails a job.

Spark's casts accept formats that point-of-sale systems do not produce (full-width digits, partial
dates, time zone offsets), so values are validated against a regex before casting.
"""

from pyspark.sql.types import BooleanType, DataType, NumericType

from tillbook.functions.columns import to_sql_literals

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"^{_DIGITS}\z"
_SCIENTIFIC_NUMBER = rf"^{_DIGITS}[eE][+-]?\d++\z"
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_EXTERNAL_TIME = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d\.\d{1,9})?\z"
_MONTH_FIRST_TIME = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d)\z"

# Accepted string representations of booleans in imported and exported files.
TRUE_VALUES = ("True", "true", "1")
FALSE_VALUES = ("False", "false", "0")


def parse_decimal(expr: str, decimal_type: str) -> str:
    """Parse plain or scientific notation as ``decimal_type``, rounding half-up; null on overflow.

    Near-zero values such as ``1e-999999999`` are set to 0 directly, because rescaling them
    exactly would stall the task.
    """
    number = f"""CASE
        WHEN {expr} RLIKE r'{_PLAIN_NUMBER}' THEN {expr}
        WHEN {expr} RLIKE r'{_SCIENTIFIC_NUMBER}'
        THEN if(abs(try_cast({expr} AS double)) < 1e-39, '0', {expr})
    END"""
    return f"try_cast({number} AS {decimal_type})"


def parse_timestamp(expr: str) -> str:
    """Parse ``yyyy-MM-dd`` with optional ``HH:mm:ss``, or ``M/d/yyyy H:mm``, as timestamp_ntz."""
    iso_string = f"""CASE
        WHEN {expr} RLIKE r'{_ISO_TIME}' THEN {expr}
        WHEN {expr} RLIKE r'{_MONTH_FIRST_TIME}'
        THEN regexp_replace({expr}, r'{_MONTH_FIRST_TIME}', '$3-$1-$2 $4:00')
    END"""
    return f"try_cast({iso_string} AS timestamp_ntz)"


def parse_whole_number(expr: str, integer_type: str) -> str:
    """Parse an integer, including forms like ``7.0`` or ``7e3``; null for fractions or overflow."""
    integer_part = rf"try_cast(substring_index({expr}, '.', 1) AS {integer_type})"
    decimal_value = parse_decimal(expr, "decimal(38,18)")
    return rf"""CASE
        WHEN {expr} RLIKE r'^[+-]?\d++(?:\.0*+)?\z' THEN {integer_part}
        WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS {integer_type})
    END"""


def parse_external_value(expr: str, sql_type: str) -> str:
    """Parse a number or timestamp from an external system. Seconds may be fractional or omitted."""
    if sql_type.startswith("decimal"):
        return parse_decimal(expr, sql_type)
    if sql_type in ("int", "bigint"):
        return parse_whole_number(expr, sql_type)
    direct_cast = f"try_cast({expr} AS timestamp_ntz)"
    timestamp = (
        f"if({expr} RLIKE r'{_EXTERNAL_TIME}', {direct_cast}, {parse_timestamp(expr)})"
    )
    return f"CAST({timestamp} AS {sql_type})"


def parse_flag(flag: str, data_type: DataType) -> str:
    """Convert a boolean, numeric or string flag to a non-null boolean."""
    if isinstance(data_type, BooleanType):
        return f"({flag} <=> true)"
    if isinstance(data_type, NumericType):
        return f"({flag} <=> 1)"
    return f"coalesce({flag} IN ({to_sql_literals(*TRUE_VALUES)}), false)"
