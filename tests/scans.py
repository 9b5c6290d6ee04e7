"""What the scan of a query read."""

from __future__ import annotations


def scan_figure(df, name: str) -> int:
    """Run ``df`` and return a figure of its first scan, such as ``numFiles``
    or ``numOutputRows`` (rows of the row groups that were not skipped)."""
    settings = df.sparkSession.conf
    adaptive = settings.get("spark.sql.adaptive.enabled")
    settings.set("spark.sql.adaptive.enabled", "false")
    try:
        fresh = df.select("*")
        fresh.collect()
        return fresh._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply(name).value()
    finally:
        settings.set("spark.sql.adaptive.enabled", adaptive)
