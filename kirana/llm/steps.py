"""Intermediate tables of operators that work in several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kirana.session import scratch_dir


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Like a checkpoint this survives lost executors, but it is compressed, later
    steps read only the columns they use, and Spark knows its size when it
    chooses joins.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
