"""Reading tables as streams of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import SCHEMAS


def watermark_delay(lateness: str) -> str:
    """The watermark delay that keeps rows up to and including ``lateness`` behind
    the latest time seen; Spark drops a row that lies exactly on the watermark."""
    return f"{lateness} 1 second"


def read_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    By default the table is ``<name>.parquet`` in the folder, which may be one
    file or a folder of part files; pass ``file_glob`` (for example
    ``"*.parquet"``) for part files that land directly in ``folder``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # A file source takes a single file only where a pattern names it.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
