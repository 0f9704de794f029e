"""Jobs and reports built on the raw tables.

A report takes ``(spark, data_dir)`` and returns a DataFrame. Reports that write tables also take an
``output`` directory, which defaults to a new one in the shared workspace.

Each ``..._SQL`` constant is a minimal reference implementation of the adjacent code, written in
DuckDB SQL over the raw tables. The tests compare the two results.
"""

from datetime import datetime

# Extraction timestamp of the raw tables. Jobs never read the wall clock.
EXTRACT_TIME = datetime(2026, 1, 15)


def format_run_name(run_time: datetime) -> str:
    """Return the run name used in output paths. A rerun overwrites the same files."""
    return f"{run_time:%Y%m%dT%H%M%S}"
