"""Session and working-folder helpers.

Jobs that save artifacts (fitted stages, models, keyed tables, stream checkpoints)
write them under the session's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting, so that every executor and a restarted driver can
reach them. A folder is only created locally when the session names none, which is
the case in tests and on a laptop.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CHECKPOINT_FILES_SETTING = "spark.sql.streaming.checkpointFileManagerClass"


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None, **settings: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, adaptive execution, no UI.

    Master and shuffle partitions are left to the cluster or the submit command unless given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for artifacts: the session's checkpoint folder.

    It is read from the running context, then from the ``spark.checkpoint.dir``
    setting. Only when neither is set, and Spark runs in local mode, is a local folder
    made and registered, as in tests; a cluster session without the setting is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder every executor can reach; a "
                "folder on this machine would not be shared with the cluster")
        configured = tempfile.mkdtemp(prefix="marquee-")
    spark.sparkContext.setCheckpointDir(configured)
    return (spark.sparkContext.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def quick_local_checkpoints(spark: SparkSession, folder: str) -> Iterator[None]:
    """Streams that start and end within this block write their checkpoints faster, if ``folder``
    is on a local or mounted disk.

    There, Spark's default runs several shell commands for each checkpoint file, which takes longer
    than a small micro-batch. Its other way, through Hadoop's ``FileSystem``, renames finished files
    into place just the same. Other storage, and a session that has chosen a way, stay as they are.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    scheme = path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme()
    streaming = spark._jvm.org.apache.spark.sql.execution.streaming
    manager = streaming.checkpointing.FileSystemBasedCheckpointFileManager
    if (scheme != "file" or spark.conf.get(CHECKPOINT_FILES_SETTING, None)
            or not isinstance(manager, JavaClass)):
        yield
        return
    spark.conf.set(CHECKPOINT_FILES_SETTING, manager._fqn)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_FILES_SETTING)
