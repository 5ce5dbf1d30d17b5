"""Session settings shared by every job.

Jobs rely on UTC for every timestamp-to-date conversion and on adaptive query
execution for join strategy and skew handling, so ``configure`` pins both on
whatever session the caller hands in.  ``build_session`` is a convenience for
local runs and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job needs; they are all runtime (SQL) settings, so they can be
# applied to an existing session.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",  # of a key given twice in a JSON object, the last counts
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    app_name: str = "carelake",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session for local runs, with the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RUNTIME_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
