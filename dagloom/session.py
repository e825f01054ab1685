"""SparkSession builder with the recommended configuration for this library.

The CLI uses this session, but the operators work with any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot key (a table or task) rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single graph job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``DEFAULT_SETTINGS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName("dagloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
