"""Alerting and quality metric tracking across loads."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col

from lakeworks.sinks.tables import overwrite_table

logger = logging.getLogger(__name__)

# Increases up to this size are treated as floating-point noise rather than a rising rate.
MIN_RATE_INCREASE = 1e-9


def record_alerts(alerts: DataFrame, message: Column, path: str) -> int:
    """Write alerts with a human-readable ``message``, log a warning if any, and return the count.

    ``path`` is specific to one check in one run and is overwritten, so reruns are idempotent.
    """
    count = overwrite_table(alerts.withColumn("message", message), path).count()
    if count:
        logger.warning("%d alert(s) recorded in %s", count, path)
    return count


def with_trend(
    history: DataFrame,
    date_col: str,
    rate_col: str,
    threshold: float,
    baseline_loads: int = 7,
) -> DataFrame:
    """Add ``baseline_rate``, ``breached`` and ``rising`` to a history with one row per day.

    The baseline is the unweighted moving average of the previous ``baseline_loads`` loads. A rate
    at or above ``threshold`` is a breach.
    """
    baseline = avg(rate_col).over(
        Window.orderBy(date_col).rowsBetween(-baseline_loads, -1)
    )
    is_rising = col(rate_col) - col("baseline_rate") > MIN_RATE_INCREASE
    return history.withColumn("baseline_rate", baseline).withColumns(
        {"breached": col(rate_col) >= threshold, "rising": is_rising.eqNullSafe(True)}
    )
