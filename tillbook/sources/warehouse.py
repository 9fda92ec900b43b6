"""Published Parquet tables with atomic updates."""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.errors import InputError
from tillbook.functions.columns import derive, to_sql_literals
from tillbook.operators.joins import null_safe_join, union_all
from tillbook.schemas import to_ddl
from tillbook.sources.files import Location
from tillbook.sources.versions import VersionStore

SCHEMA_FILE = "_schema.json"
# Manifest of an upserted table, mapping each partition to the version folder that stores it.
PARTS_FILE = "_parts.json"
_SOURCE_FILE = "_source"

_PART_COLUMN = "table_part"
_VIEW_COMMENT = "Published by tillbook"


def write_version(
    store: VersionStore,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    notes: Callable[[Location], Mapping[str, str]] = lambda _: {},
    **options: str,
) -> Location:
    """Write a new Parquet version along with its schema, which an empty table would otherwise lose.

    ``notes`` returns extra metadata files for the version folder, as a map of name to contents.
    """

    def write_files(version: Location) -> None:
        df.write.options(**options).parquet(version.path, "append", list(partition_by))
        for name, text in {SCHEMA_FILE: df.schema.json(), **notes(version)}.items():
            (version / name).create(text)

    return store.add(write_files)


def _read_part_versions(version: Location | None) -> dict[str, str]:
    """Map each partition to the name of the version storing it; empty if there is no manifest."""
    has_manifest = version is not None and (version / PARTS_FILE).exists()
    return json.loads((version / PARTS_FILE).read_text()) if has_manifest else {}


def _get_part_paths(version: Location) -> dict[int, str]:
    table_uri = version.parent.uri
    return {
        int(partition): f"{table_uri}/{version_name}/{_PART_COLUMN}={partition}"
        for partition, version_name in _read_part_versions(version).items()
    }


def read_version(
    version: Location, partitions: Collection[int] | None = None
) -> DataFrame:
    """Read a Parquet version, restoring the original column order.

    If the table has a partition manifest, only the given ``partitions`` are read.
    """
    schema = StructType.fromJson(json.loads((version / SCHEMA_FILE).read_text()))
    partition_paths = _get_part_paths(version)
    selected_paths = [
        path
        for partition, path in partition_paths.items()
        if partitions is None or partition in partitions
    ]
    df = version.spark.read.schema(schema).parquet(
        *(selected_paths if partition_paths else [version.path])
    )
    return df.select(*schema.names)


class Warehouse:
    """The published tables under one folder, each also queryable by name in SQL.

    With a ``database``, each name is a catalog view over an external table; otherwise it is a
    temporary view. Versions are never deleted, so active readers do not lose their files.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = Location(spark, root)
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def _latest(self, name: str) -> Location | None:
        return VersionStore(self.root / name).latest()

    def __contains__(self, name: str) -> bool:
        return self._latest(name) is not None

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables, or raise ``InputError`` listing any that are not published."""
        versions = {name: self._latest(name) for name in names}
        if missing := [name for name, version in versions.items() if version is None]:
            raise InputError(f"Not published in {self.root.path}: {', '.join(missing)}")
        return {name: read_version(version) for name, version in versions.items()}

    def table(self, name: str) -> DataFrame:
        return self.tables(name)[name]

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Replace the table with ``df``, which may read from it, and return the published table."""
        write_version(VersionStore(self.root / name), df, partition_by, **options)
        return self.register(name)

    def refresh(
        self,
        name: str,
        source_fingerprint: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the table, rebuilding it unless ``source_fingerprint`` matches the stored one."""
        latest_version = self._latest(name)
        fingerprint_file = latest_version and latest_version / _SOURCE_FILE
        if (
            fingerprint_file
            and fingerprint_file.exists()
            and fingerprint_file.read_text() == source_fingerprint
        ):
            return self.register(name)
        return self.publish(
            name,
            build_fn(),
            partition_by,
            notes=lambda _: {_SOURCE_FILE: source_fingerprint},
        )

    def upsert(
        self, name: str, updates_df: DataFrame, keys: Sequence[str], partition_expr: str
    ) -> DataFrame:
        """Idempotently upsert rows by key and return all rows of the affected partitions.

        ``partition_expr`` is a low-cardinality integer expression determined by the key. Only the
        affected partitions are read and rewritten; the new version references the rest in place.
        """
        partition_expr = f"CAST(coalesce({partition_expr}, -1) AS int)"
        affected_partitions = {
            row[0] for row in updates_df.selectExpr(partition_expr).distinct().collect()
        }
        if not affected_partitions:
            return updates_df
        merged_df, latest_version = updates_df, self._latest(name)
        if latest_version:
            existing_df = read_version(latest_version, affected_partitions)
            merged_df = union_all(
                null_safe_join(existing_df, updates_df.select(*keys), keys, "anti"),
                updates_df,
            )

        def build_metadata(version: Location) -> dict[str, str]:
            written_partitions = (
                folder.partition("=")[2]
                for folder in version.names(f"{_PART_COLUMN}=*")
            )
            manifest = _read_part_versions(latest_version) | dict.fromkeys(
                written_partitions, version.name
            )
            return {
                PARTS_FILE: json.dumps(manifest),
                SCHEMA_FILE: merged_df.schema.json(),
            }

        partitioned_df = derive(merged_df, **{_PART_COLUMN: partition_expr}).hint(
            "rebalance", _PART_COLUMN
        )
        version = write_version(
            VersionStore(self.root / name),
            partitioned_df,
            [_PART_COLUMN],
            build_metadata,
        )
        self.register(name)
        return read_version(version, affected_partitions)

    def _declare(self, qualified_name: str, version: Location, df: DataFrame) -> None:
        """Create an external table over one version."""
        catalog = self.spark.catalog
        partition_paths = _get_part_paths(version)
        if not partition_paths:
            catalog.createTable(qualified_name, version.uri, "parquet", df.schema)
            if any(
                column.isPartition for column in catalog.listColumns(qualified_name)
            ):
                catalog.recoverPartitions(qualified_name)
            return
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({to_ddl(dict(df.dtypes))}, {_PART_COLUMN} int) USING parquet "
            f"PARTITIONED BY ({_PART_COLUMN}) LOCATION {to_sql_literals(version.uri)}"
        )
        partition_specs = (
            f"PARTITION ({_PART_COLUMN} = {partition}) LOCATION {to_sql_literals(path)}"
            for partition, path in partition_paths.items()
        )
        self.spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(partition_specs)}")

    def register(self, name: str) -> DataFrame:
        """Point the table's SQL view at its latest version and return that version.

        The version is fully registered under a unique table name before the view switches to it,
        so the view stays readable if any step is interrupted.
        """
        df = self.table(name)
        if not self.database:
            df.createOrReplaceTempView(name)
            return df
        catalog = self.spark.catalog
        database = f"`{self.database}`"
        view = f"{database}.`{name}`"
        version_table = f"{database}.`{name}__version_{uuid4().hex}`"
        view_exists = catalog.tableExists(view)
        if view_exists and catalog.getTable(view).description != _VIEW_COMMENT:
            raise FileExistsError(f"{view} exists and is not a published table.")
        stale_tables = self.spark.sql(
            f"SHOW TABLES IN {database} LIKE '{name}__version_*'"
        ).collect()
        self._declare(version_table, self._latest(name), df)
        columns = ", ".join(f"`{column}`" for column in df.columns)
        create_ddl = f"CREATE VIEW {view} COMMENT '{_VIEW_COMMENT}'"
        view_ddl = f"ALTER VIEW {view}" if view_exists else create_ddl
        self.spark.sql(f"{view_ddl} AS SELECT {columns} FROM {version_table}")
        for stale_table in (f"{database}.`{row.tableName}`" for row in stale_tables):
            if catalog.getTable(stale_table).tableType == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {stale_table}")
        return df


def open_warehouse(
    spark: SparkSession, output: str, database: str | None = None
) -> Warehouse:
    """Open the warehouse of published tables under an output location."""
    return Warehouse(spark, f"{output}/tables", database)
