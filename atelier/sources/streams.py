"""Streaming sources and versioned tables for incremental marts.

Without a transactional table format, a mart maintained by a stream is a
folder of versions ``v=<batch id>``: each micro-batch reads the newest
version written by an earlier batch, merges its rows and writes its own
version. A replayed batch (after a restart) rewrites the same version, so a
batch is never applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from atelier.session import ensure_checkpoint_dir
from atelier.sources.tables import SCHEMAS, table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one raw table. A table stored as a folder is streamed as is; a
    table stored as a single file is picked out of its folder by name."""
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's sinks and checkpoints inside the shared
    checkpoint location named by the session."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/atelier-runs/{name}-{uuid.uuid4().hex[:12]}"


VERSION_PREFIX = "v="


def version_name(batch_id: int) -> str:
    return f"{VERSION_PREFIX}{batch_id:012d}"


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    names = [n for n in list_subdirs(spark, path) if n.startswith(VERSION_PREFIX)]
    if before is not None:
        names = [n for n in names if n < version_name(before)]
    return f"{path}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    v = latest_version(spark, path, before)
    return spark.read.schema(schema).parquet(v) if v else spark.createDataFrame([], schema)


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{version_name(batch_id)}")
