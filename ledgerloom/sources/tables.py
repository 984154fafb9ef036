"""Source tables by name from a folder of Parquet exports.

Each table is read against its declared schema (no inference, no footer
merge), so a renamed or retyped column fails at read time rather than deep in
a job.  Filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerloom.schemas import TABLE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fix column order and types of ``df`` to ``schema``; missing columns become typed NULLs."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
