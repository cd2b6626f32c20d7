"""Session construction and shared storage locations."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of the library wants: AQE for runtime re-planning
# (partition coalescing and skew-join splitting), UTC as the session zone so
# that dates derived from timestamps do not depend on the machine, and Arrow
# for the few pandas exchanges.
RUN_NAME = "spark.sentimill.run"
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "sentimill",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the library defaults.

    ``master`` is left to ``spark-submit`` when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and stored tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    directory set at run time). When neither is set, a local-mode session
    gets a fresh temporary folder; any other session raises, because a
    machine-local folder would break on a multi-node cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder configured: set spark.checkpoint.dir "
                "(for example with --conf spark.checkpoint.dir=<shared uri>)."
            )
        # Local mode runs on one machine, so a local folder is shared by
        # every task; it becomes the session's checkpoint folder too.
        root = tempfile.mkdtemp(prefix="sentimill-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` usable: point the SparkContext at the
    shared root when only the configuration names it."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, *parts: str, unique: bool = False) -> str:
    """A folder under the shared root for one job's stored output.

    The folder is keyed by the job name, a digest of ``parts`` (usually the
    input location) and the Spark application, so a rerun on the same input
    in the same application replaces its own output, and two applications
    running at once never write into each other's folders. With
    ``spark.sentimill.run`` set, its value stands for the application: a job
    restarted under the same name goes on with its tables and checkpoints. ``unique=True``
    adds a fresh suffix for outputs that must not be shared between calls.
    """
    owner = spark.conf.get(RUN_NAME, None) or spark.sparkContext.applicationId
    key = "\x00".join((owner, *parts))
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    path = f"{shared_root(spark)}/sentimill/{job}/{digest}"
    if unique:
        path = f"{path}/{uuid.uuid4().hex[:12]}"
        _UNIQUE_FOLDERS.add(path)
    return path


# Folders named by ``work_dir(unique=True)`` in this process.
_UNIQUE_FOLDERS: set[str] = set()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``work_dir(unique=True)`` named in this process,
    on whatever file system it lies. Any other path is an error."""
    _UNIQUE_FOLDERS.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
