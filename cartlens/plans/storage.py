"""Where jobs put the tables they write for reuse or to cut lineage.

Jobs write only under the shared folder the cluster names in
``spark.checkpoint.dir`` (a location every executor can reach, such as HDFS
or object storage), or under a path the caller passes.  Each run takes a new,
uniquely named sub-folder, so concurrent or repeated runs never collide and
nothing written earlier is touched.

Only in local mode, and only when no checkpoint folder is configured, a
private scratch folder is created; on a cluster a missing setting is an error,
because a machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        # getCheckpointDir returns a per-application sub-folder; its parent is
        # the configured shared folder.
        return configured.rstrip("/").rsplit("/", 1)[0]
    root = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if root:
        sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"{_CONF} is not set: jobs need a shared folder reachable from every executor"
        )
    root = tempfile.mkdtemp(prefix="cartlens-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    checkpoint_root(spark)


def materialize(df):
    """Write ``df`` once as a reliable checkpoint and return the written copy.

    Used where one intermediate feeds both a global figure and the per-row
    result: without it Spark would compute the intermediate (and scan its
    source) once for each.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared root for one job run."""
    return f"{checkpoint_root(spark)}/cartlens/{name}-{uuid.uuid4().hex}"


def _status(spark: SparkSession, path: str):
    """File system and path object of ``path``, wherever it lies (local, HDFS, object store)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    files, p = _status(spark, path)
    return files.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    files, p = _status(spark, path)
    return files.exists(p) and files.getFileStatus(p).isDirectory()
