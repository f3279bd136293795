"""Appends that skip rows already written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def path_exists(spark, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_new_rows(spark, df: DataFrame, path: str, key: list[str], partition_col: str) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Only the partitions that ``df`` touches are read back (their values, one
    per day, are listed first so the scan is pruned statically), so a rerun or
    a resumed run adds nothing twice and costs a pruned scan, not a full one.
    The first run writes straight through; if it was stopped before any row was
    written, the next one finds an empty table.
    """
    if not path_exists(spark, path):
        df.write.partitionBy(partition_col).parquet(path)
        return
    cached = df.persist()
    try:
        touched = [r[0] for r in cached.select(partition_col).distinct().collect()]
        existing = spark.read.schema(df.schema).parquet(path).filter(F.col(partition_col).isin(touched))
        new_rows = cached.join(existing.select(*key), key, "left_anti")
        new_rows.write.mode("append").partitionBy(partition_col).parquet(path)
    finally:
        cached.unpersist()
