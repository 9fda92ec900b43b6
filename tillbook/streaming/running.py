"""The source, trigger configuration and table sink shared by the streaming jobs."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillbook import schemas
from tillbook.jobs.running import resolve_output_folder
from tillbook.session import where_unset
from tillbook.sources.tables import (
    repartition_raw_lines,
    underutilizes_cores,
    require_paths,
    table_path,
)
from tillbook.sources.warehouse import open_warehouse

# Partitions a live table by invoice month. A micro-batch usually affects only recent months.
MONTH_PARTITION_EXPR = "replace(invoice_year_month, '-')"

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"

# State grows with the data, so store it off-heap and use changelog checkpointing.
_STATE_STORE_CONF = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available data and then stops.

    With an ``interval`` such as ``"5 minutes"`` it keeps polling for new files.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def build_update_writer(
    aggregate_df: DataFrame, apply_updates: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's updated aggregate rows to ``apply_updates``."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Cache the batch, because each additional action would rerun the stateful operators.
        try:
            batch_df.persist().count()
            apply_updates(batch_df)
        finally:
            batch_df.unpersist()

    return aggregate_df.writeStream.outputMode("update").foreachBatch(process_batch)


class StreamJob:
    """A single run of a streaming job. ``raw`` streams the files added to ``invoice_lines``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        pace: Pace,
        database: str | None = None,
    ):
        path = table_path(data_dir, "invoice_lines")
        schema = schemas.to_ddl(schemas.INVOICE_LINES)
        require_paths(spark, {"invoice_lines": path})
        self.spark, self.pace = spark, pace
        self.output = resolve_output_folder(spark, output)
        self.warehouse = open_warehouse(spark, self.output, database)
        self._settings = dict(_STATE_STORE_CONF)

        reader = spark.readStream.schema(schema)
        if pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
        # The file source requires a folder or a glob; a glob also supports single-file tables.
        self.raw = reader.parquet(f"{path.removesuffix('parquet')}{{parquet}}")
        if underutilizes_cores(spark.read.schema(schema).parquet(path)):
            self.raw = repartition_raw_lines(self.raw)
            if not output:
                # The checkpoint fixes the state partition count, so lower it only for trial runs.
                num_cores = spark.sparkContext.defaultParallelism
                self._settings["spark.sql.shuffle.partitions"] = str(num_cores)

    def run(self, writers: dict[str, DataStreamWriter]) -> None:
        """Run the named streaming queries concurrently until all terminate or one fails."""
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with ExitStack() as stack:
            queries = []
            with where_unset(self.spark, self._settings):
                for name, writer in writers.items():
                    checkpoint_path = f"{self.output}/progress/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
                    stack.callback(queries[-1].stop)
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]

    def upserting(
        self,
        table_name: str,
        aggregate_df: DataFrame,
        keys: Sequence[str],
        partition_expr: str,
    ) -> DataStreamWriter:
        """Build a writer that upserts a streaming aggregate into a published, partitioned table."""
        return build_update_writer(
            aggregate_df,
            lambda updates_df: self.warehouse.upsert(
                table_name, updates_df, keys, partition_expr
            ),
        )

    def final_table(self, table_name: str, template_df: DataFrame) -> DataFrame:
        """Return an output table, publishing an empty one if no micro-batch has run yet."""
        if table_name in self.warehouse:
            return self.warehouse.register(table_name)
        return self.warehouse.publish(
            table_name, self.spark.createDataFrame([], template_df.schema)
        )
