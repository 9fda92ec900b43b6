"""Deterministic stratified sampling with an exact sample size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillbook.functions.columns import derive, to_sql_literals


def apportion(sizes: dict[str, int], sample_size: int) -> dict[str, int]:
    """Allocate ``sample_size`` in proportion to ``sizes`` using the largest remainder method."""
    total = sum(sizes.values())
    if total <= sample_size:
        return dict(sizes)
    quotas = {name: size * sample_size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sizes[name] * sample_size % total), name)
    )
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def _hash_threshold(quota: int, stratum_size: int) -> int:
    """Return a 64-bit hash threshold that at least ``quota`` of ``stratum_size`` rows fall below.

    By the Chernoff bound, the failure probability is below e**-100. See Meng, "Scalable Simple
    Random Sampling and Stratified Sampling" (2013).
    """
    expected_rows = quota + 100 + math.sqrt(200 * quota + 100**2)
    return min(int(expected_rows / max(stratum_size, 1) * 2**64) - 2**63, 2**63 - 1)


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    strata: tuple[str, ...],
    id_col: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` rows proportionally across ``strata``, or all if there are fewer.

    Each stratum contributes the rows with the lowest hash of the unique ``id_col``, so the sample
    does not depend on the storage layout. Prefiltering on the hash leaves only a few rows to sort.
    """
    counts = df.agg(*(count_if(col(stratum_col) == name) for name in strata)).first()
    sizes = dict(zip(strata, counts))
    quotas = apportion(sizes, sample_size)
    thresholds = {
        name: _hash_threshold(quota, sizes[name]) for name, quota in quotas.items()
    }

    def build_case_expr(values_by_stratum: dict[str, int]) -> str:
        cases = " ".join(
            f"WHEN {to_sql_literals(name)} THEN {value}L"
            for name, value in values_by_stratum.items()
        )
        return f"CASE {stratum_col} {cases} END"

    row_hash = f"xxhash64({seed}, {id_col})"
    rank_expr = (
        f"row_number() OVER (PARTITION BY {stratum_col} ORDER BY {row_hash}, {id_col})"
    )
    # The first predicate is redundant, but can be evaluated before a row's stratum is computed.
    candidates_df = df.filter(
        f"{row_hash} <= {max(thresholds.values())}L AND {row_hash} <= {build_case_expr(thresholds)}"
    )
    return (
        derive(candidates_df, _place=rank_expr)
        .filter(f"_place <= {build_case_expr(quotas)}")
        .drop("_place")
    )
