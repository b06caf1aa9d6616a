"""Session settings and the shared work folder.

Jobs that write tables (landing, clean snapshots, stream sinks) put them under
the folder named by ``spark.checkpoint.dir``.  On a cluster that folder is a
shared file system path; the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Lets the JIT compile large generated methods.  Whole-stage code generation
# fuses the Avro decode into one method beyond the JVM's default 8 KB JIT
# limit; without the flag that method runs interpreted, several times slower.
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"

# Settings every kestrel session should carry.  Times without an offset are
# read as UTC, and adaptive execution re-plans joins, coalesces small shuffle
# partitions and splits skewed ones at runtime.
SESSION_DEFAULTS = {
    "spark.driver.extraJavaOptions": JIT_OPTIONS,
    "spark.executor.extraJavaOptions": JIT_OPTIONS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing; set
    # spark.sql.shuffle.partitions to about (largest shuffle / this size) so
    # the biggest stages start with enough partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with :data:`SESSION_DEFAULTS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing job output to a folder that
    only one machine can see would lose it when that executor goes away.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError(
            "kestrel jobs write their tables under spark.checkpoint.dir; "
            "set it to a folder every executor can reach")
    return base.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under :func:`work_root`."""
    return f"{work_root(spark)}/kestrel/{name}-{uuid.uuid4().hex[:12]}"
