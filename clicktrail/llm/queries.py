"""The operators of this package applied to the stored tables.

Each function takes a session and the folder that holds the tables and returns a DataFrame.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (
    bpe, chunks, example_pages, html_text, lexical_search, mixing, neighbours, quality, simhash, token_files, toxicity, vector_links, warc_files, whitening,
)
from clicktrail.llm.labels import held_out
from clicktrail.session import scratch_path

THRESHOLD = 0.7
#: Folds by a checksum of the document's id, and the one kept from training.
TOXIC_FOLDS, QUALITY_FOLDS = (3, 1), (4, 2)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def byte_bpe(spark: SparkSession, folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.read_vocabulary(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), words=3, radius=2)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = chunks.without_repeats(table(spark, sf_dir, "documents"))
    return docs.select("doc_id", "text", "n_removed")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being toxic and its offending sentences."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    out = held_out(F.col("doc_id"), *TOXIC_FOLDS)
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs.where(~out), labels))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", out.alias("held_out"), "score", predicted, "offending")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class, its chance of being sampled, and whether it is."""
    docs = mixing.mixed(table(spark, sf_dir, "documents"), byte_bpe(spark))
    return docs.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of near-duplicates of every vector."""
    return vector_links.near_duplicates(table(spark, sf_dir, "embeddings"), least=0.95)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    field = html_text.fit(example_pages.pages())
    pages = html_text.main_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"), field)
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from token files."""
    folder = scratch_path(spark, "tokens")
    token_files.write(table(spark, sf_dir, "documents"), byte_bpe(spark), folder)
    return token_files.read(
        spark,
        folder,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        lambda doc_id, start, ids: (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = byte_bpe(spark)
    docs = bpe.encode_documents(table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary)
    return docs.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), spark, vocabulary), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being of good quality."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    out = held_out(F.col("doc_id"), *QUALITY_FOLDS)
    scored = quality.document_scores(docs, labels, ~out)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector, a row for each.

    ``deviation`` is null where it exceeds 64 bits.
    """
    found = whitening.whitened(table(spark, sf_dir, "embeddings"), components=32)
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return found.select("vec_id", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "identity_error", component).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record, read back from the archives that all pages were written to."""
    records = warc_files.read(warc_files.write(table(spark, sf_dir, "pages"), scratch_path(spark, "archives")), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file", "position", "problem")


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return lexical_search.search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=10)
