"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import language_id, toxicity
from ledgerloom.llm.decontaminate import benchmark_hits
from ledgerloom.llm.filter_audit import copies_of_earlier, filter_audit
from ledgerloom.llm.katz import katz_scores
from ledgerloom.llm.packing import pack
from ledgerloom.llm.repeated_bytes import without_repeated_bytes
from ledgerloom.llm.repeated_passages import without_repeats
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.llm.token_counts import token_counts

#: Ids per training sequence, and the id that ends a document.
CONTEXT, END_ID = 2048, 1


def byte_bpe() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents").withColumn("held_out", F.coalesce(fold(5) == 0, F.lit(False)))
    return language_id.identify(docs, language_id.fit(docs.where("not held_out")), ("doc_id", "held_out"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model | None:
    """Learnt from the labelled documents, without every fifth."""
    labels = read(spark, folder, "labels").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs = read(spark, folder, "documents").select("doc_id", "text").where(fold(5) != 0)
    return toxicity.fit(docs.join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read(spark, folder, "documents").withColumn("held_out", F.coalesce(fold(5) == 0, F.lit(False)))
    return toxicity.toxicity(docs, toxicity_model(spark, folder), ("doc_id", "held_out"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 13 or more words that an earlier one has."""
    found = without_repeats(read(spark, folder, "documents"), width=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and how much of each fits 1024 tokens."""
    return token_counts(read(spark, folder, "documents"), byte_bpe(), limit=1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences; each piece's ids as a checksum."""
    pieces = pack(read(spark, folder, "documents"), byte_bpe(), CONTEXT, END_ID)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def corpus_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of six sevenths of them."""
    held_out = fold(7) == 2
    docs = read(spark, folder, "documents")
    return (katz_scores(docs, ~held_out).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of four-word shingles, and groups linked at four or fewer differing bits."""
    found = near_duplicates(read(spark, folder, "documents"), width=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and of which items."""
    found = benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"), width=10)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.encode(items, "UTF-8"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five common quality filters remove in each language, in every order that they can run in."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.char_length("text") - F.char_length(F.regexp_replace("text", "[A-Z]", ""))
    measured = read(spark, folder, "documents").select("doc_id", "lang", text.alias("text")).select(
        "doc_id", "lang", "text", F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
        (100 * capitals > 3 * F.char_length("text")).alias("shouting"), F.col("text").rlike("[#$%&*|]").alias("marked"))
    docs = copies_of_earlier(measured, ["doc_id", "lang", "n_words", "n_distinct", "shouting", "marked"], "copied")
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = {"A": F.col("n_words") < 200, "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
                "C": F.col("shouting"), "D": F.col("marked"), "E": F.col("copied")}
    return filter_audit(docs.join(labels, "doc_id", "left"), failures, F.coalesce("lang", F.lit("")),
                        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without strings of 400 or more bytes that occur twice in the corpus."""
    found = without_repeated_bytes(read(spark, folder, "documents"), width=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
