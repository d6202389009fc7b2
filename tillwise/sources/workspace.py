"""Where jobs write their tables.

Jobs that store tables (warehouse loads, curated tables, stream sinks and
checkpoints) write below one shared root: the folder the session names in
``spark.checkpoint.dir``. When the session names none, a folder inside the
session's warehouse directory (``spark.sql.warehouse.dir``, shared storage on
a cluster) is used and registered as the checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's job output (also its checkpoint directory)."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillwise-work"
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored as a table in the checkpoint directory, lineage cut.

    Used where a multi-pass step reads the same intermediate several times:
    later passes read the stored rows instead of recomputing (and re-planning)
    everything upstream, and a lost executor costs a re-read, not a recompute.
    Writing a parquet table is a single job (an eager RDD checkpoint computes
    its input twice) and gives later stages real file sizes to plan with.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: ``<root>/<job>/<utc time>-<random>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The parquet table at ``path``, or ``None`` when nothing is stored there yet."""
    if not path_exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
