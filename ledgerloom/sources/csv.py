"""CSV exports as they arrive from the source systems.

Columns bind by position against an explicit schema, whatever the header line
says; nothing is inferred.  Values come back as they were written: quoted fields keep
commas, doubled quotes, backslashes, line breaks and surrounding spaces, and an
empty field (NULL) stays apart from a quoted empty one (empty text).  A record with a
wrong number of fields, or with an unreadable date or number, fails the read instead of
turning into NULLs.

Since a quoted field may hold line breaks, a file can't be split: each is
read by one task, record by record.  Large exports should arrive in several files, as
``write_csv`` makes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

#: What the parser gives for an empty unquoted field; no export holds it as text.
_NO_VALUE = "\x00NULL\x00"
#: Records that ``write_csv`` puts in a file at most: some tens of MB, for one task to read.
RECORDS_PER_FILE = 200_000


def read_csv(spark: SparkSession, path: str, schema: T.StructType, date_format: str = "yyyy-MM-dd", line_end: str = "\n") -> DataFrame:
    """A file or folder of CSV files with a header line each.  Select all columns: those left out aren't checked."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("mode", "FAILFAST")
            .option("quote", '"').option("escape", '"').option("multiLine", True).option("lineSep", line_end)
            .option("nullValue", _NO_VALUE).option("emptyValue", "").option("dateFormat", date_format)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files that ``read_csv`` reads back unchanged, none larger than one task should read."""
    (df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("header", True).option("escape", '"').option("dateFormat", "yyyy-MM-dd").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
