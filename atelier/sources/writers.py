"""Dataset sinks: versioned parquet folders, partitioned tables and readers of
the newest version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from atelier.sources.streams import list_subdirs, workspace

VERSION_KEY = "version"


def new_version() -> str:
    """Sortable version label of a dataset build (UTC time to microseconds)."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def write_versioned(df: DataFrame, path: str, version: str | None = None) -> str:
    """Write ``df`` into ``<path>/version=<label>``; earlier versions stay readable."""
    version = version or new_version()
    target = f"{path.rstrip('/')}/{VERSION_KEY}={version}"
    df.write.mode("overwrite").parquet(target)
    return target


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest ``version=`` folder of a versioned dataset (labels sort as text)."""
    names = sorted(n for n in list_subdirs(spark, path) if n.startswith(f"{VERSION_KEY}="))
    if not names:
        raise FileNotFoundError(f"no versions under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{names[-1]}")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a table; a rerun over the same input replaces rather than appends."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def output_folder(spark: SparkSession, out: str | None = None) -> str:
    """``out``, or a fresh folder inside the session's shared one for a run that names none."""
    return (out or workspace(spark, "tables")).rstrip("/")


def stored(df: DataFrame, name: str, out: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table ``name`` below the output folder and return it as read back."""
    path = f"{output_folder(df.sparkSession, out)}/{name}"
    replace_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
