"""A small, deterministic sample of the cleaned transactions."""

from pyspark.sql import DataFrame

from tillbook import labels, schemas
from tillbook.functions.columns import to_aliased_columns
from tillbook.operators.joins import lookup, null_safe_join
from tillbook.operators.sampling import stratified_sample
from tillbook.plans.cleaning import clean_lines, add_raw_row_id
from tillbook.sources.scratch import materialize

SAMPLE_SIZE = 1000


def sample_transactions(raw: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample ``size`` rows of the transactions table, stratified proportionally by status.

    Row IDs and duplicate flags are added after sampling to avoid building the full table. Only
    the source positions and the duplicates of sampled lines are shuffled.
    """
    lines = clean_lines(raw)
    line_columns = schemas.LINE_COLUMNS
    sampled = materialize(
        stratified_sample(lines, "transaction_status", labels.STATUSES, "src_pos", size)
    )
    matching_lines = lookup(lines, sampled.select(*line_columns), line_columns, "semi")
    duplicate_flags = matching_lines.groupBy(*line_columns).agg(
        *to_aliased_columns(is_duplicate_row="count(*) > 1")
    )
    with_row_ids = add_raw_row_id(raw.select("src_pos")).join(sampled, "src_pos")
    return null_safe_join(with_row_ids, duplicate_flags, line_columns, "inner").select(
        *schemas.TRANSACTIONS
    )
