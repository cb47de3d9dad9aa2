"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the session, the documents so far and the folder of the stored tables. Its
result is stored, and the next stage reads it from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import bpe, chunks, mixing, simhash, toxicity
from clicktrail.llm.queries import THRESHOLD, byte_bpe
from clicktrail.session import Scratch


def apart(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``step`` makes of ``docs``, with their own columns. Those that no step reads are renamed
    for it, so that none of them is taken for a result of the step."""
    names = {c: c if c in ("doc_id", "text", "source", "lang") else f"own_{i}" for i, c in enumerate(docs.columns)}
    done = step(docs.withColumnsRenamed(names))
    return done.select(*[F.col(own).alias(c) for c, own in names.items()])


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return apart(docs, lambda d: toxicity.score(d, model).where(F.col("score") < THRESHOLD))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return apart(docs, lambda d: simhash.without_near_duplicates(d, words=3, radius=2))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents that had nothing else; a
    column ``n_chars`` follows the text."""
    left = apart(docs, lambda d: chunks.without_repeats(d).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics count for more."""
    return apart(docs, lambda d: mixing.mixed(d, byte_bpe(spark)).where("kept"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    vocabulary = byte_bpe(spark)
    encoded = bpe.encode_documents(docs, vocabulary)
    same = bpe.decode(F.col("ids"), spark, vocabulary) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "source", "lang", "n_tokens", "ids", same.alias("round_trip"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed),
    ("token_ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; one row of token ids for each document kept."""
    scratch = Scratch(spark, "corpus")
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name)
        if before:
            scratch.drop(before)
        before = name
    return docs
