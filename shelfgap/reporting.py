"""Store a job's metrics alongside its outputs and log them."""

import logging

from pyspark.sql import DataFrame

from shelfgap.sources.stored import StoredTable

log = logging.getLogger("shelfgap")

# Truncate logged output to keep it readable; the stored report contains every row.
MAX_LOG_LINES = 50


def write_report(heading: str, metrics: DataFrame, location: str) -> None:
    """Overwrite the report at ``location`` and log it."""
    log_rows(
        heading, StoredTable(metrics.sparkSession, location).replace(metrics).read()
    )


def log_rows(heading: str, df: DataFrame, level: int = logging.INFO) -> None:
    """Log one line per row of a small summary, up to ``MAX_LOG_LINES`` rows."""
    if not log.isEnabledFor(level):
        return
    rows = df.take(MAX_LOG_LINES + 1)
    for row in rows[:MAX_LOG_LINES]:
        log.log(
            level,
            "%s: %s",
            heading,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    if len(rows) > MAX_LOG_LINES:
        log.log(level, "%s: and more", heading)


def check_convergence(model_name: str, iterations: int, max_iterations: int) -> None:
    """Log a warning if model fitting reached the iteration limit."""
    if iterations >= max_iterations:
        log.warning("The %s had not converged after %d passes", model_name, iterations)
