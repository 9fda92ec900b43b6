"""Resumable full refresh that builds validated reports and ticket findings from raw lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.columns import derive
from tillbook.jobs import support
from tillbook.jobs.cleaning import DERIVED_TABLES, publish_derived_tables
from tillbook.jobs.reports import REPORTS, publish_reports
from tillbook.jobs.running import Frames, resolve_output_folder, write_concurrently
from tillbook.jobs.validation import count_failures, validate_tables
from tillbook.plans.cleaning import build_transactions
from tillbook.plans.insights import profile_tables
from tillbook.plans.tickets import FINDING_REPORTS, build_findings, fill_tickets
from tillbook.plans.validation import DATA_SETS
from tillbook.sources.files import Location
from tillbook.sources.layout import keep_date_ranges, publish_transactions
from tillbook.sources.tables import read_table, read_tables, table_path
from tillbook.sources.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)

_TICKET_TABLES = {
    "support_tickets": fill_tickets,
    "support_investigation_findings": build_findings,
}

# Stages in execution order, mapped to the tables they publish.
STAGES = {
    "clean": ("transactions",),
    "derive": DERIVED_TABLES,
    "report": REPORTS,
    "investigate": tuple(_TICKET_TABLES),
    "validate": ("validation_results",),
}


def _resume_or_start_run(runs_dir: Location, input_signature: str) -> Location:
    """Return the folder that holds this run's stage completion markers.

    Reuses the last run's folder if it is incomplete and the inputs are unchanged; otherwise
    creates a new one.
    """
    run_ids = [int(name) for name in runs_dir.names() if name.isdigit()]
    if run_ids:
        last_run = runs_dir / str(max(run_ids))
        is_incomplete = not all((last_run / stage).exists() for stage in STAGES)
        if (
            is_incomplete
            and (last_run / "inputs").exists()
            and (last_run / "inputs").read_text() == input_signature
        ):
            return last_run
    run_dir = runs_dir.new_folder(str(max(run_ids, default=0) + 1))
    (run_dir / "inputs").create(input_signature)
    return run_dir


def _run_stage(stage: str, data_dir: str, warehouse: Warehouse, output: str) -> None:
    spark = warehouse.spark
    log.info("Running stage: %s", stage)
    match stage:
        case "clean":
            raw_lines = read_table(spark, data_dir, "invoice_lines")
            publish_transactions(
                build_transactions(raw_lines, by_date=True), warehouse, keep_date_ranges
            )
        case "derive":
            publish_derived_tables(
                warehouse, read_table(spark, data_dir, "invoice_lines")
            )
        case "report":
            publish_reports(warehouse)
        case "investigate":
            ticket_inputs = read_tables(
                spark, data_dir, "support_tickets", "ticket_playbook"
            )
            reports = warehouse.tables(*FINDING_REPORTS)
            tables = {
                name: build(*ticket_inputs, reports)
                for name, build in _TICKET_TABLES.items()
            }
            write_concurrently(tables, warehouse.publish)
        case "validate":
            results = validate_tables(spark, warehouse.tables(*DATA_SETS), output)
            warehouse.publish("validation_results", results.drop("scope"))
        case _:
            raise ValueError(
                f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}."
            )


def _summarize_published(published: Frames) -> DataFrame:
    """Return row counts per table, plus the failed check count if validation results are present."""
    row_counts = profile_tables(published, label="dataset").drop("column_count")
    if "validation_results" not in published:
        return row_counts
    return derive(
        row_counts, failed_checks=f"{count_failures(published['validation_results'])}L"
    )


def refresh_stage(
    spark: SparkSession,
    data_dir: str,
    output: str,
    stage: str,
    database: str | None = None,
) -> DataFrame:
    """Run one refresh stage on the published tables. Raises an error listing any missing tables."""
    warehouse = open_warehouse(spark, output, database)
    _run_stage(stage, data_dir, warehouse, output)
    return _summarize_published(warehouse.tables(*STAGES[stage]))


def full_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish all 26 datasets and return their row counts and the number of failed checks.

    A stage is marked complete only after all its tables are published. A resumed run skips
    completed stages and reruns the incomplete one; after a complete run, everything is refreshed.
    """
    read_tables(spark, data_dir, *support.INPUTS)
    signatures = (
        Location(spark, table_path(data_dir, name)).signature()
        for name in support.INPUTS
    )
    output = resolve_output_folder(spark, output)
    warehouse = open_warehouse(spark, output, database)
    run_dir = _resume_or_start_run(
        Location(spark, output) / "runs", "\n".join(signatures)
    )
    for stage, table_names in STAGES.items():
        if (run_dir / stage).exists():
            log.info("Skipping finished stage: %s", stage)
            for name in table_names:
                warehouse.register(name)
        else:
            _run_stage(stage, data_dir, warehouse, output)
            (run_dir / stage).create("\n".join(table_names))
    return _summarize_published(
        warehouse.tables(
            *(name for table_names in STAGES.values() for name in table_names)
        )
    )
