"""Session-level helpers: time zone, tables and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Dates derived from timestamps (request dates, flight months) and zone-less
    timestamp text are defined in UTC, so every job runs with a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the folder every executor can reach for checkpoints and bundles.

    It is ``spark.checkpoint.dir`` as the cluster sets it. Only a local-mode
    session without that setting gets a fresh folder of its own, so a cluster
    job never writes to a machine-local folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/aeroframe/{kind}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism when it has fewer partitions.

    Iterative work (the forest makes many passes) runs one task per
    partition, so a few large input files would otherwise leave most cores
    idle. Inputs that already have enough partitions are left as they are.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed write, which leaves a success marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``."""
    place, files = file_system(spark, pattern)
    return [found.getPath().toString() for found in files.globStatus(place) or []]


_MADE: set[str] = set()


def made_here(path: str) -> str:
    """Note that this process wrote the folder ``path``, which lets it remove it later."""
    _MADE.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove the folder ``path`` if this process wrote it; leave any other alone."""
    if path not in _MADE:
        return False
    place, files = file_system(spark, path)
    files.delete(place, True)
    _MADE.discard(path)
    return True
