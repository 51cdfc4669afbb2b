"""Spark session and shared-storage helpers."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def build_session(master: str | None = None, app_name: str = "cohortlab",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators rely on.

    Timestamps are UTC, adaptive execution is on (partition coalescing and skew
    splitting at run time) and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without one
    gets a fresh local folder, as other machines could not see it.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        path = tempfile.mkdtemp(prefix="cohortlab-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def dataset_dir(spark: SparkSession, base_dir: str) -> str:
    """Sub-folder of the shared folder for what belongs to one landed data set: its models, history and quarantine."""
    return f"{shared_dir(spark)}/data-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def compile_wide_steps(spark: SparkSession) -> None:
    """Let steps with very many columns run as compiled code, unless the session has its own limit.

    Java never compiles a method of more than 8000 bytes; Spark then has to split the step into smaller ones.
    The preparation of the models is such a step and takes ten times as long without this.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "65535":
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def start_stream(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream whose shuffles and state have two partitions for each core, if not fewer are set.

    Every partition of the state is opened and committed in each batch, which takes longer than its rows do
    when there are hundreds.  A stream keeps the settings that it started with, so the session gets its own back.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def saved(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write an intermediate table to the shared folder and read it again, so that lost executors cost no rework."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)
