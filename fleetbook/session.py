"""Session helpers: settings the engine relies on and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from fleetbook.sources.store import mark_own

# Settings for building a session for batch inventory jobs. Adaptive execution
# re-plans joins at run time and splits skewed shuffle partitions (a single
# group can hold a tenth of all memberships, a single address a tenth of all
# lookups). Duplicate JSON object keys are legal input; the last one wins.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetbook",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the engine's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Apply the run-time SQL settings the JSON operators depend on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is set.

    On a cluster the folder comes from ``spark.checkpoint.dir`` and must be on
    shared storage. Only a local-mode session without that setting gets a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetbook-ckpt-"))
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a shared folder before running "
                     "jobs that cut lineage or write work tables")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return mark_own(f"{base}/fleetbook-{purpose}-{uuid.uuid4().hex}")
