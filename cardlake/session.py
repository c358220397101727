"""Session settings and the shared folder jobs write their state into.

Jobs never choose a machine-local scratch folder on a cluster: lake state,
checkpoints and stream checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting
(tests, a laptop) gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for zone-less timestamps,
# adaptive execution for runtime join selection, skew splitting and
# coalescing shuffle partitions to the advisory size (so lake files and
# reducer inputs come out near 128 MB whatever the input size), files packed
# with zstd, since ids are random text that Spark's default hardly shortens, and a
# RocksDB state store for streams whose state grows with the number of
# cards or transaction ids. ``spark.sql.shuffle.partitions`` is left to the
# cluster: set it high enough that the largest shuffle's partitions fit in
# executor memory before coalescing (for example 4000+ for tens of TB).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cardlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst",
                "spark.sql.parquet.compression.codec",
                "spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set(key, SESSION_CONF[key])


@contextmanager
def all_cores(spark: SparkSession) -> Iterator[None]:
    """Deal shuffled rows to all cores, from 1 MB each on, while this lasts.

    Card numbers take few bytes, so millions of them fit one partition of the
    usual size. Steps that compute much for each row would then keep one core
    busy and leave the others idle."""
    key = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder) and
    makes sure ``DataFrame.checkpoint`` writes there too. A local-mode
    session without one gets a fresh private folder; any other session must
    name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardlake-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
