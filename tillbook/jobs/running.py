"""Shared job helpers for resolving output locations and running independent writes concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.exchange import export_csv
from tillbook.sources.scratch import create_scratch_folder

_CONCURRENT_WRITES = 6

Frames = Mapping[str, DataFrame]


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the output location if given, otherwise create a scratch folder for a trial run."""
    return str(output) if output else create_scratch_folder(spark)


def write_concurrently(
    dataframes: Frames, write_fn: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Call ``write_fn(name, df)`` on all DataFrames concurrently, so small writes use idle cores."""
    spark = next(iter(dataframes.values())).sparkSession
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_fn), name, df)
            for name, df in dataframes.items()
        }
    return {name: future.result() for name, future in futures.items()}


def export_all(dataframes: Frames, output: str) -> dict[str, DataFrame]:
    """Export each DataFrame as CSV under its name and return DataFrames that read the exports."""
    return write_concurrently(dataframes, lambda name, df: export_csv(df, output, name))
