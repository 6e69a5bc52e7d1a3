"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atelier.sources.streams import workspace


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str, zstd_level: int = 3) -> DataFrame:
    """Write an intermediate table to the cluster's shared checkpoint folder and
    read it back, so that later steps neither repeat its work nor depend on the
    executors that made it."""
    spark = df.sparkSession
    path = workspace(spark, name)
    (df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", str(zstd_level))
     .parquet(path))
    return spark.read.schema(df.schema).parquet(path)
