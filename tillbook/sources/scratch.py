"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import Location, OwnFolder

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BYTES_PER_FILE = 32 << 20


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> OwnFolder:
    folder = Location(spark, _get_checkpoint_root(spark)).new_folder(
        f"tillbook-{uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_temp_folder(spark).path


def _materialize(df: DataFrame, folder: OwnFolder, max_bytes: int | None) -> DataFrame:
    spark = df.sparkSession
    path = (folder / "rows").path
    if max_bytes is not None:
        num_files = max(
            max_bytes // _BYTES_PER_FILE, spark.sparkContext.defaultParallelism
        )
        df = df.coalesce(min(num_files, 1 << 30))
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY) != "true"
    if cleanup_was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, True)
    try:
        df.write.parquet(path)
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, False)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Unlike caching, this truncates the lineage, survives executor loss, supports column pruning
    and gives the planner accurate size statistics. Upstream shuffle files are freed immediately.
    For an aggregate, pass an estimated ``max_bytes`` to avoid writing a tiny file per partition.
    """
    return _materialize(df, _create_temp_folder(df.sparkSession), max_bytes)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self):
        self._folder: OwnFolder | None = None

    def materialize(self, df: DataFrame, max_bytes: int | None = None) -> DataFrame:
        """Write a new checkpoint and delete the previous one, which can no longer be read."""
        previous_folder, self._folder = self._folder, _create_temp_folder(
            df.sparkSession
        )
        checkpoint_df = _materialize(df, self._folder, max_bytes)
        if previous_folder:
            previous_folder.remove()
        return checkpoint_df
