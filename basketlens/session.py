"""Session settings and shared storage locations.

Jobs that write files (saved tables, stream checkpoints, quarantines) need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the helpers here read it from the session. Only a
session that runs on one machine may do without it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are tuned for. AQE re-plans joins and coalesces
#: partitions at run time; the skew-join rule splits a hot address's shuffle
#: partition when a range join has to shuffle.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming aggregates keep their state in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Settings for very many small files. By default Spark opens about 30 of them
#: in a task and lists them in up to 10,000 tasks; starting these takes longer
#: than their work.
SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Apply SMALL_FILES_CONF to what runs inside. A stream takes it over some time after its start."""
    before = {key: spark.conf.get(key, None) for key in SMALL_FILES_CONF}
    try:
        for key, value in SMALL_FILES_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "basketlens",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a session on a single machine gets a new temporary
    folder; on a cluster that would not be shared, so this raises.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/basketlens/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back.

    The rows are computed once however often they are used, and survive the
    loss of executors. The folder is removed when the Spark application ends.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table or database name."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
