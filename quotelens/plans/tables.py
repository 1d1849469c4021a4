"""Loading the named tables of a dataset folder.

A dataset folder holds one Parquet table per name (``quote_records``,
``quote_lines``, ...).  Only the columns a job selects are read: the scan
prunes the rest and takes pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    A Parquet file with a single row group is read by a single task, and
    tokenizing is the expensive step, so a small unsplittable input is
    spread before it.  Large inputs already have many splits and pass
    through untouched, with no extra shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the scan as it is.
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df
