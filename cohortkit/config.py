"""Session helpers: recommended settings and the shared work folder.

Jobs that store hand-off tables (audience, enriched orders, cohort ids, ...)
write them below the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on a shared file system (HDFS, S3, ...), so that the
tables and reliable checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry.  AQE re-plans joins at run time:
# it turns a join into a broadcast only when the measured side is below the
# threshold, coalesces small shuffle partitions, and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortkit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_base(spark: SparkSession) -> str | None:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode (tests, a laptop),
    a fresh local folder is created and registered as the checkpoint folder.
    On a cluster an unset setting is an error, because a machine-local folder
    would not survive the loss of the machine.
    """
    base = _checkpoint_base(spark)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running cohortkit jobs on a cluster")
    base = tempfile.mkdtemp(prefix="cohortkit-")
    spark.sparkContext.setCheckpointDir(base)
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable ``DataFrame.checkpoint()`` has a folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/cohortkit/{job}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """The folder that ``job`` stores its tables in: ``out``, where the tables
    of an earlier run are replaced, or a new one for each run."""
    return out.rstrip("/") if out else run_dir(spark, job)
