"""Session conventions the jobs rely on.

The library takes the caller's session and never sets a master.  Two settings
matter to its results and its fault tolerance:

* the session time zone: stored timestamps are zoneless UTC wall time, so the
  jobs read and write them with the session zone at UTC;
* ``spark.checkpoint.dir``: the shared folder where jobs write intermediate
  tables and streaming checkpoints, so that a lost executor costs a re-read of
  a written table instead of a recomputation of a long lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Keep the session zone at UTC, the zone of every stored timestamp."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from ``spark.checkpoint.dir`` (or the checkpoint folder the
    SparkContext already has).  Only a local-mode session with neither gets a
    fresh folder of its own, since on a cluster a folder local to the driver
    is invisible to the executors.  Session settings are not changed.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on a shared file system; "
            "jobs write intermediate tables and streaming progress there"
        )
    root = tempfile.mkdtemp(prefix="tillhouse-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to a new folder under the checkpoint root as
    compressed columns.  Readers take only the columns they need, and the files are a
    fraction of what ``checkpoint()`` writes for the same rows."""
    path = scratch_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the file system where Spark would look for it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
