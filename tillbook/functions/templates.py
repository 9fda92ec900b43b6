"""Render text templates with numeric column values."""

from pyspark.sql.types import IntegralType, NumericType, StructType


def fill_template(template: str, schema: StructType) -> str:
    """Replace each ``{name}`` placeholder with the formatted value of that numeric column.

    Integers are formatted as ``12,345`` and other numbers as ``1,234.50``. A placeholder is left
    unchanged if it matches no numeric column or the value is null, so missing values stay visible.
    """
    for field in schema:
        if isinstance(field.dataType, NumericType):
            decimal_places = 0 if isinstance(field.dataType, IntegralType) else 2
            placeholder = f"'{{{field.name}}}'"
            formatted = f"coalesce(format_number({field.name}, {decimal_places}), {placeholder})"
            template = f"replace({template}, {placeholder}, {formatted})"
    return template
