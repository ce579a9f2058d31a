"""Tables between the steps of a job, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratescope.runtime import work_dir

#: Whether Spark deletes what a query has shuffled as soon as the query ends, not when its plan is garbage-collected.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once and read it back, so that later steps, and tasks that run again after an executor
    is lost, start from the table instead of repeating the work behind it. The table also replaces what was
    shuffled for it, which would otherwise fill the disks during a job of many steps."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, True)
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
