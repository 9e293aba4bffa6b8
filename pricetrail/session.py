"""Session settings and the shared work folder the jobs write to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Row count below which a lookup side is broadcast instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    The package folder is zipped once per SparkContext and added with
    `addPyFile`, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    name = os.path.basename(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix=f"{name}-pyfiles-")
    zpath = os.path.join(out_dir, f"{name}.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on (UTC session time, adaptive execution),
    make sure a checkpoint folder is registered, and ship the package to the executors."""
    ship_package(spark)
    shared_root(spark)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, taken from the session.

    When a local session names none, a private folder is created and registered as
    the checkpoint directory. On a cluster this raises ValueError: executors would
    each write to their own disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="pricetrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root, never one that is being read."""
    return f"{shared_root(spark)}/pricetrail/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
