"""Session helpers: building a local session and finding the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Scratch folders of this process that still exist.
_made: set[str] = set()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "meteora") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster the session comes from ``spark-submit`` instead; nothing in the
    library depends on the settings made here except the checkpoint folder,
    which is only set when the cluster has not named one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder that the session names.

    Clusters name a shared, fault-tolerant folder in ``spark.checkpoint.dir``.
    A session in one process may go without: it gets a private temporary
    folder.  A cluster without one is an error, because executors could not
    see a folder on the driver's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="meteora-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared checkpoint folder for intermediate tables."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def drop_scratch(spark: SparkSession, *paths: str) -> None:
    """Delete folders that ``scratch_path`` named in this process; other paths are an error."""
    for path in paths:
        if path not in _made:
            raise ValueError(f"not a scratch folder of this run: {path}")
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        _made.discard(path)


def store(df: DataFrame, purpose: str, compression: str = "snappy") -> tuple[DataFrame, str]:
    """Write a DataFrame to a scratch table and return the reread table with its path.

    This cuts the lineage once for all readers: a lost executor costs only the
    tasks that it ran, and Spark knows the table's size when it plans joins.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path), path
