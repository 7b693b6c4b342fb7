"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on.  Timestamps are UTC instants, so the session
#: zone must be UTC for ``to_date`` to give the UTC calendar day.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

#: Settings recommended for large runs; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Listing a table with thousands of date partitions: a few hundred
    # listing tasks instead of one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.ui.enabled": "false",
}


#: Target bytes per shuffle partition and per file split: large enough to keep
#: task overhead small, small enough to sort and aggregate without spilling
#: on a typical executor core.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(shuffled_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a run that shuffles about ``shuffled_bytes`` on ``cores``
    executor cores: enough shuffle partitions for about 256 MB each (at least
    two waves of tasks), adaptive execution to coalesce small ones and split
    skewed joins, and 256 MB file splits.  For example 40 TB of shuffled
    events on 8,000 cores gives 163,840 partitions."""
    partitions = max(2 * cores, -(-shuffled_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "shoplens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Pin the settings results depend on (idempotent)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Written intermediate tables, stream state and job outputs without an
    explicit target go below it.  When the setting is absent on a local
    session (as in tests), a private folder is created and registered as the
    checkpoint folder; on a cluster the setting is required, because a folder
    local to the driver machine is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="shoplens-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/shoplens/{label}-{uuid.uuid4().hex[:12]}"
