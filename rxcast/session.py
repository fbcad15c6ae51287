"""Session-level helpers: table paths and the shared work folder.

Jobs that must write intermediate tables (layers, stream checkpoints, published
files) put them under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the delivered Parquet tables under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a folder shared by all executors")
        # A single-machine session has no shared storage to name; use a fresh local folder.
        root = tempfile.mkdtemp(prefix="rxcast-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes under the session's shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rxcast/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any storage that the session can read."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def ship_code_to_workers() -> None:
    """Pickle this package's functions by value, so Python workers need no install of it.

    Grouped-map and stateful functions defined here reach executors inside the task
    closure; on a cluster where the package is installed this changes nothing.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffle partitions are set so that each holds about ``partition_bytes`` before
    adaptive execution coalesces small ones and splits skewed join partitions; scans
    are split at the same size.
    """
    partitions = max(1, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str], override: bool = False) -> None:
    """Set each setting the session has not set yet (all of them with ``override``)."""
    for key, value in settings.items():
        if override or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Temporarily change one session setting (restored on exit)."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def start_stateful(spark: SparkSession, writer, state_partitions: int | None = None, path: str | None = None):
    """Start a stateful streaming query with its own state partition count.

    A stream copies the session's settings when it starts, and its first batch fixes
    the number of state partitions in the checkpoint; the session default (often 200)
    would give that many state stores per micro-batch however small the stream. The
    default here is twice the cluster's default parallelism.
    """
    n = state_partitions or max(spark.sparkContext.defaultParallelism * 2, 1)
    with session_setting(spark, "spark.sql.shuffle.partitions", str(n)):
        return writer.start(path) if path else writer.start()
