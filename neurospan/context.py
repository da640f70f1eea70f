"""Where tables are read from and where jobs keep the tables they write.

Jobs read their inputs from a folder of Parquet tables (``<data_dir>/<name>.parquet``).
Tables that jobs write (curated rows, quarantine, logs, the model registry) go to a
warehouse folder. The warehouse root is the session setting
``neurospan.warehouse.dir`` when given, else a folder inside the shared checkpoint
folder that the cluster names in ``spark.checkpoint.dir``. Each input folder gets
its own namespace below the root so that jobs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "neurospan.warehouse.dir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``). In local mode,
    where every task runs on this machine, a fresh folder is made when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="neurospan-ckpt-"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/neurospan-warehouse"


def warehouse_dir(spark: SparkSession, data_dir: str) -> str:
    """Warehouse namespace of one input folder."""
    key = os.path.abspath(data_dir).rstrip("/")
    tag = os.path.basename(key) or "root"
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{tag}-{digest}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{warehouse_dir(spark, data_dir)}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A written Parquet table: its folder holds a commit marker or data files."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(fs.listStatus(jpath)) > 0
