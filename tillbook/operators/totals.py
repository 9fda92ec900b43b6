"""Figures over a whole table, some of which count distinct values."""

from pyspark.sql import DataFrame

from tillbook.functions import measures as m
from tillbook.functions.columns import to_aliased_columns
from tillbook.operators.joins import is_file_backed, union_all
from tillbook.operators.portions import is_small

_DISTINCT_COUNTS = (
    m.INVOICE_COUNT,
    m.COMPLETED_INVOICE_COUNT,
    m.KNOWN_CUSTOMER_COUNT,
    m.PRODUCT_COUNT,
    m.COUNTRY_COUNT,
)


def grand_totals(lines: DataFrame, /, **measures: str) -> DataFrame:
    """``summarize`` in a single row.

    An aggregate repeats every row once for each of its distinct counts. A large stored table is
    read by column, so there each count is taken from its own columns beforehand.
    """
    counts = [
        count
        for count in _DISTINCT_COUNTS
        if any(count in sql for sql in measures.values())
    ]
    if len(counts) > 1 and is_file_backed(lines) and not is_small(lines):
        scans = (
            lines.agg(*to_aliased_columns(place=str(n), size=count))
            for n, count in enumerate(counts)
        )
        for place, size in union_all(*scans).collect():
            count = counts[place]
            measures = {
                name: sql.replace(count, f"{size}L") for name, sql in measures.items()
            }
    return m.summarize(lines, **measures)
