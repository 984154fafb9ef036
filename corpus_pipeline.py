"""From raw documents to packed training sequences.

STAGES lists the steps in order.  Each takes (spark, docs, folder) and returns
a DataFrame; ``run`` writes it as Parquet and gives it to the next.  All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.decontaminate import benchmark_hits
from ledgerloom.llm.packing import pack
from ledgerloom.llm.repeated_passages import without_repeats
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.llm.toxicity import toxicity
from ledgerloom.sources.store import work_root


def _apart(docs: DataFrame) -> DataFrame:
    """Each row's other columns as one, so that no added column can clash with them, beside its id and text."""
    return docs.select(F.struct("*").dropFields("text").alias("row"), "doc_id", "text")


def _together(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that ``_apart`` took apart, some of them changed."""
    changed = {"text": F.col("text"), **changed}
    return found.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the toxicity model rejects."""
    scored = toxicity(_apart(docs), queries.toxicity_model(spark, folder), ("row", "text"))
    return _together(scored.where("predicted = 0"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: that with the smallest id."""
    key = F.xxhash64("text")
    found = near_duplicates(docs.select("doc_id", "text", key.alias("text_key")), keep=("doc_id", "text_key"))
    first = found.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("first"))
    stay = first.select(F.struct("first.doc_id", "first.text_key").alias("_key"))
    keyed = docs.select(F.struct("*").alias("row"), F.struct("doc_id", key.alias("text_key")).alias("_key"))
    return keyed.join(stay, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes passages that an earlier document has out of the later ones; documents with nothing else go.

    The rest of a text stays as it is, line breaks included.  Null and empty texts stay.
    """
    found = without_repeats(_apart(docs), keep=("row",), as_written=True).where("n_removed = 0 or n_removed < n_words")
    changed = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return _together(found, docs.columns, **changed)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item."""
    found = benchmark_hits(_apart(docs), queries.read(spark, folder, "benchmark"), keep=("row", "text"))
    return _together(found.where("n_hit = 0"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all that is left, in training sequences."""
    return pack(docs, queries.byte_bpe(), queries.CONTEXT, queries.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark overlap", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each one's result is written below the session's shared work folder."""
    docs, root = queries.read(spark, folder, "documents"), f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{root}/{number}")
        docs = spark.read.parquet(path)
    return docs
