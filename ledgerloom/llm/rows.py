"""Applying a per-text function inside Spark tasks, a slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Rows turned into Python objects at once; Arrow batches can hold many more.
SLICE_ROWS = 256


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def fields_of(ddl: str) -> list[T.StructField]:
    return T.StructType.fromDDL(ddl).fields


def settled(rows: DataFrame) -> DataFrame:
    """The rows in the checkpoint folder; Spark removes the shuffle files that they were made from at once."""
    conf, name = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        conf.set(name, before)


def map_texts(docs: DataFrame, start: Callable[[], Callable[[str | None], tuple]], fields: str,
              keep: tuple[str, ...] = ("doc_id",), many: bool = False) -> DataFrame:
    """The columns ``keep`` and, from each text, the ``fields`` (a DDL list).

    ``start`` runs once in each task and returns the function that maps one
    text (or None) to a tuple of field values; with ``many``, a list of texts to
    a list of tuples.  A text that is kept is sent to the tasks' Python once.
    """
    made = fields_of(fields)
    schema = T.StructType([*docs.select(*keep).schema, *made])
    docs = docs.select(*dict.fromkeys((*keep, "text")))
    kinds = [to_arrow_type(f.dataType) for f in made]

    def run(batches):
        read = start()
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            values = zip(*(read(texts) if many else map(read, texts)))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:len(keep)], *(pa.array(v, k) for v, k in zip(values, kinds))], names=schema.names)

    return docs.mapInArrow(run, schema)
