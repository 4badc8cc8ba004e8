"""Logging helpers for job reports.

All messages go to the `filinglake` logger. Reports are part of a job's output, so they fall back
to standard error until the application configures logging itself.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from filinglake.workspace import unique_folder_path

MAX_LOGGED_ROWS = 50

_fallback_handler = logging.StreamHandler()
_fallback_handler.addFilter(lambda _: not logging.root.handlers)
log = logging.getLogger("filinglake")
log.addHandler(_fallback_handler)
log.setLevel(logging.INFO)


def format_log_line(values: Mapping[str, object]) -> str:
    """Format a mapping as comma-separated `name=value` pairs."""
    return ", ".join(f"{name}={value}" for name, value in values.items())


def log_rows(title: str, df: DataFrame, level: int = logging.INFO) -> list[Row]:
    """Log up to `MAX_LOGGED_ROWS` rows, if there are any, and return the logged rows.

    A result that exceeds the limit is written in full to the shared folder as JSON Lines.
    """
    head = df.take(MAX_LOGGED_ROWS + 1)
    logged_rows = head[:MAX_LOGGED_ROWS]
    lines = [format_log_line(row.asDict()) for row in logged_rows]
    if len(head) > len(logged_rows):
        report_path = unique_folder_path(df.sparkSession, "report")
        df.write.json(report_path)
        lines.append(f"and more, all listed in {report_path}")
    if lines:
        log.log(level, "%s: %s", title, "; ".join(lines))
    return logged_rows


def warn_rows(title: str, df: DataFrame) -> list[Row]:
    """Call `log_rows` at WARNING level for rows that need investigation."""
    return log_rows(title, df, logging.WARNING)
