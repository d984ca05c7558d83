"""Session settings and output locations.

Jobs that write (sinks, stream checkpoints, published shards) put their output
under the shared folder the cluster names in ``spark.checkpoint.dir``.  That
setting is read from the session; only when it is unset (a laptop or a test)
does ``work_location`` create a local folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the jobs rely on.  Duplicate keys in a JSON object keep the last
# value, as Python's json module does; adaptive execution re-plans joins and
# splits skewed partitions at run time.
JOB_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Inferring constraints from the large CASE expressions of the decoders
    # costs minutes of planning and adds nothing: the jobs filter explicitly.
    "spark.sql.constraintPropagation.enabled": "false",
    # Rows that reach a Python worker at once; texts and pages can be long.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # Partitions that a task writes to at once; beyond these it sorts its rows,
    # whole records included, by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs need to an existing session."""
    for key, value in JOB_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "escrutinio", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings; ``conf`` adds more."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false", **JOB_SQL_CONF, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set up when missing."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not folder:
        folder = tempfile.mkdtemp(prefix="escrutinio-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused location for one run of job ``name`` in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
