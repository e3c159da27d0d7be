"""Registry of jobs by name. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout import (
    anomalies,
    history,
    learning,
    matching,
    plans,
    quality,
    reports,
    risk,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        plans,
        reports,
        matching,
        anomalies,
        quality,
        risk,
        history,
        streaming,
        learning,
    )
    for name in package.__all__
}
