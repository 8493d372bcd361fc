"""Spark session creation and configuration.

Library functions use the caller's session and never stop it or modify its configuration.
`build_session` is only a convenience for entry points.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed partitions in writes and joins at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default open cost adds 4 MB per file. With many small partitions, most tasks then get
    # very little data, while all files of a skewed partition end up in a single task.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tarnhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_JOB_SETTINGS, **(settings or {})}).getOrCreate()


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return settings that point `s3a://` URIs at an S3-compatible store.

    Credentials come from Hadoop's default provider chain (environment, then instance role), so
    they never appear in a job's configuration.
    """
    ssl_enabled = not endpoint.startswith("http://")
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl_enabled).lower(),
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_isolated_session(
    spark: SparkSession,
    settings: Mapping[str, str] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> SparkSession:
    """Clone `spark` with `settings` applied and its DataFrames in `views` exposed as temp views.

    Other threads may be planning queries in `spark`, so its own configuration must not change.
    """
    temp_view_names = {name: f"carried_{uuid.uuid4().hex}" for name in views or {}}
    for name, temp_name in temp_view_names.items():
        views[name].createTempView(temp_name)
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in (settings or {}).items():
        cloned_session.conf.set(key, value)
    for name, temp_name in temp_view_names.items():
        cloned_session.table(temp_name).createOrReplaceTempView(name)
        spark.catalog.dropTempView(temp_name)
    return cloned_session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to an isolated session configured with `settings`."""
    return create_isolated_session(df.sparkSession, settings, {"rows": df}).table(
        "rows"
    )
