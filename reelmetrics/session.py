"""Session defaults and the shared work folder for jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for run dates and timestamps, and
# adaptive execution so shuffle partition counts and skewed joins adapt at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # JSON objects may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Run dates are text everywhere; partition folders must not turn them into dates.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reelmetrics",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above and the UI off."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the session-level settings on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a cluster the deployment must set it to a folder that every executor sees; without one
    this raises an error. Only a local session (a laptop or a test) gets a new local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmetrics-"))
        current = sc.getCheckpointDir()
    return current


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/reelmetrics/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_workspace(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for tables that only this run reads; it is removed at the end."""
    path = new_workspace(spark, name)
    try:
        yield path
    finally:
        remove_workspace(spark, path)


def remove_workspace(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run got from `new_workspace`."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
