"""File-based streaming sources with explicit schemas."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_files(source_dir: str, table: str) -> str:
    """A pattern for a table's data, be it one Parquet file or a folder of part files."""
    return f"{source_dir}/{table}.parque[t]"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: Optional[str] = None,
                max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
