"""Result type and output writer for batch jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame

from citygrain.sources.files import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """A job's output path, a lazy DataFrame over the written data, and the job's metrics."""

    path: str
    table: DataFrame
    report: dict[str, Any] = field(default_factory=dict)

    def reporting(self, report: dict[str, Any]) -> Output:
        """Log ``report`` and return a copy of this output with the report attached."""
        log.info(
            "%s: %s",
            self.path,
            ", ".join(f"{name}={value}" for name, value in report.items()),
        )
        return replace(self, report=report)


def publish(
    df: DataFrame,
    path: str,
    default_format: str = "parquet",
    file_format: str | None = None,
) -> Output:
    """Overwrite ``path`` with ``df``."""
    output = Output(path, write_table(df, path, default_format, file_format))
    log.info("Wrote %s", path)
    return output
