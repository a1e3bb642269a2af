"""Session helpers: table loading and the shared working folder.

Jobs that write intermediate tables, models, stream checkpoints or archives
put them under the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting names shared storage; it is only filled in here for local sessions
where it was left unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of this session.

    Reads ``spark.checkpoint.dir``.  A local session without the setting gets a
    fresh folder of its own; a cluster session without it is an error, because
    a machine-local folder is not visible to executors on other hosts.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage "
                "(for example an HDFS or object-store folder)"
            )
        base = tempfile.mkdtemp(prefix="cinder-")
        spark.conf.set(CHECKPOINT_CONF, base)
    spark.sparkContext.setCheckpointDir(f"{base.rstrip('/')}/rdd-checkpoints")
    return base.rstrip("/")


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that stays the same across runs
    (model stores, experiment tables, archives that resume)."""
    return "/".join([shared_dir(spark), *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that is new for every call."""
    return "/".join([shared_dir(spark), "runs", uuid.uuid4().hex, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return a
    DataFrame that reads from it, so iterative jobs keep a short plan and
    survive executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
