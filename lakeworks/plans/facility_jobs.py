"""Resumable pipeline that runs the six facility jobs from raw tables to output tables."""

from __future__ import annotations

import functools
import hashlib
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakeworks.governance.lineage import compute_file_metadata_digest
from lakeworks.operators.columns import union_batches
from lakeworks.plans import energy, maintenance, telemetry, work_orders
from lakeworks.sinks.tables import LINEAGE_MARKER_PREFIX, write_table
from lakeworks.sources.paths import exists, make_folder
from lakeworks.sources.tables import SCHEMAS, read_checked_table, table_path
from lakeworks.workspace import new_temp_path

logger = logging.getLogger(__name__)


class Job(NamedTuple):
    """A pipeline job definition. Each input names a raw table or an upstream job's output.

    If ``quarantines`` is set, ``compute`` also receives a quarantine path after its inputs.
    """

    name: str
    inputs: Sequence[str]
    compute: Callable[..., DataFrame]
    quarantines: bool = False


class JobsFailed(ExceptionGroup):
    """Raised when jobs fail or are blocked. The outputs of successful jobs are still written."""


def _predict(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    return energy.predict_costs(labelled, unlabelled).select(
        "row_id", "predicted_cost_usd"
    )


CLEANING_JOBS = (
    Job(
        "clean_maintenance_logs",
        ["maintenance_logs_raw"],
        lambda raw_df: maintenance.clean_logs(raw_df).orderBy("log_id"),
    ),
    Job(
        "flatten_work_orders",
        ["work_order_payloads"],
        work_orders.validate_and_flatten,
        quarantines=True,
    ),
)
FACILITY_JOBS = (
    *CLEANING_JOBS,
    Job(
        "facility_summary",
        ["clean_maintenance_logs", "assets"],
        maintenance.summarize_facilities,
    ),
    Job("top_power_consumers", ["power_readings", "assets"], telemetry.rank_consumers),
    Job("telemetry_gaps", ["power_readings"], telemetry.count_gaps),
    Job("predict_energy_cost", ["energy_train", "energy_test_features"], _predict),
)


def run_jobs(
    spark: SparkSession, data_dir: str, output: str, jobs: Sequence[Job] = FACILITY_JOBS
) -> list[str]:
    """Write each job's result to a subdirectory of ``output`` and return the executed job names.

    Each result gets a lineage marker with a digest of its source file metadata. Up-to-date jobs
    are skipped; partial or stale results are recomputed. A failure blocks downstream jobs, but
    independent jobs still run before :class:`JobsFailed` is raised.
    """
    inputs_by_job = {job.name: job.inputs for job in (*FACILITY_JOBS, *jobs)}

    @functools.cache
    def compute_lineage_digest(name: str) -> str:
        if name in SCHEMAS:
            return compute_file_metadata_digest(spark, table_path(data_dir, name))
        return hashlib.sha256(
            " ".join(map(compute_lineage_digest, inputs_by_job[name])).encode()
        ).hexdigest()

    def get_marker_path(name: str) -> str:
        return f"{output}/{name}/{LINEAGE_MARKER_PREFIX}{compute_lineage_digest(name)}"

    def read_input(name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_checked_table(spark, data_dir, name)
        if not exists(spark, get_marker_path(name)):
            raise RuntimeError(f"blocked, because {name} has not finished")
        return spark.read.parquet(f"{output}/{name}")

    executed_jobs, failures = [], {}
    for job in jobs:
        try:
            if not exists(spark, get_marker_path(job.name)):
                quarantine_args = (
                    [f"{output}/quarantine/{job.name}"] if job.quarantines else []
                )
                result = job.compute(*map(read_input, job.inputs), *quarantine_args)
                write_table(result, f"{output}/{job.name}")
                make_folder(spark, get_marker_path(job.name))
                executed_jobs.append(job.name)
        except Exception as error:
            logger.error("%s failed: %s", job.name, error)
            failures[job.name] = error
    if failures:
        raise JobsFailed(
            f"unfinished jobs: {', '.join(failures)}", list(failures.values())
        )
    return executed_jobs


def run_facility_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the facility jobs and return the row count of each output table.

    The pipeline stops after writing the cleaned tables, then resumes to build the reports.
    """
    output = output or new_temp_path(spark, "facility_results")
    run_jobs(spark, data_dir, output, CLEANING_JOBS)
    run_jobs(spark, data_dir, output)
    return union_batches(
        spark.read.parquet(f"{output}/{job.name}").agg(
            lit(job.name).alias("job_name"), count("*").alias("row_count")
        )
        for job in FACILITY_JOBS
    )


RUN_FACILITY_JOBS_SQL = f"""
SELECT 'clean_maintenance_logs' AS job_name, count(*) AS row_count
FROM ({maintenance.CLEAN_LOGS_SQL})
UNION ALL SELECT 'flatten_work_orders', count(*) FROM ({work_orders.FLAT_WORK_ORDERS_SQL})
UNION ALL SELECT 'facility_summary', count(*) FROM ({maintenance.FACILITY_SUMMARY_SQL})
UNION ALL SELECT 'top_power_consumers', count(*) FROM ({telemetry.TOP_POWER_CONSUMERS_SQL})
UNION ALL SELECT 'telemetry_gaps', count(*) FROM ({telemetry.TELEMETRY_GAPS_SQL})
UNION ALL SELECT 'predict_energy_cost', count(*) FROM energy_test_features
"""
