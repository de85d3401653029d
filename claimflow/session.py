"""Session settings and the shared work folder.

Every job in the package assumes a session clock of UTC (timestamps in the tables are UTC instants)
and ANSI arithmetic, so that a decimal overflow fails instead of turning into a null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "claimflow", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session: a UTC clock and ANSI
    arithmetic (writers pass their partition-overwrite mode themselves)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        if spark.conf.get(key, None) != SESSION_DEFAULTS[key]:
            spark.conf.set(key, SESSION_DEFAULTS[key])


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; staged tables and job output go below it.

    It is read from the session (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``);
    the jobs never fall back to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for staged tables")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job, below the shared work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
