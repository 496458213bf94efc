"""Queries over the corpus tables: each takes ``(spark, folder)`` and applies one operator to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm import bpe
from driftline.llm.collocations import collocations
from driftline.llm.embedding_dedup import near_vectors
from driftline.llm.language_model import score_texts
from driftline.llm.lexical_search import search_documents
from driftline.llm.licences import scan_licences
from driftline.llm.main_text import main_text
from driftline.llm.minhash import Similarity, near_duplicates
from driftline.llm.mixing import mixed, word_count
from driftline.llm.quality import QualityModel, fit_quality, score_quality
from driftline.llm.storage import new_folder
from driftline.llm.vector_search import top_matches
from driftline.llm.warc import read_archives, write_archives
from driftline.llm.word_bpe import encode_words

#: Documents at or above this quality score count as good.
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_part(doc_id: Column, parts: int) -> Column:
    """Stable share of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents over two-word shingles at 80 %."""
    return near_duplicates(table(spark, folder, "documents"), like=Similarity(shingle_words=2, percent=80))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes of each document."""
    size = word_count(F.col("text"))
    rows = mixed(table(spark, folder, "documents")).withColumn("size", size)
    return rows.select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"), (F.col("size") * F.col("mix_copies")).alias("taken"), "source"
    )


def ranks_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes decoded from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, ranks_file(), kinds=("n_tokens", "ids_sha256", "decoded_sha256")).drop("text")


def learned_quality(spark: SparkSession, folder: str) -> QualityModel:
    """The quality model, learned from labelled documents outside the held-out quarter."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = table(spark, folder, "labels").where(id_part(F.col("doc_id"), 4) != 2)
    return fit_quality(docs, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    scored = score_quality(table(spark, folder, "documents").select("doc_id", "text"), learned_quality(spark, folder))
    held_out = F.coalesce(id_part(F.col("doc_id"), 4) == 2, F.lit(False))
    score = F.col("quality_score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= GOOD).cast("int").alias("predicted"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model of all but a fifth of them."""
    held_out = F.coalesce(id_part(F.col("doc_id"), 5) == 1, F.lit(False))
    scored = score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels."""
    return near_vectors(table(spark, folder, "embeddings"))


def vector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives in the shared folder and read back from them."""
    archives = new_folder(spark, "archives")
    manifest = write_archives(table(spark, folder, "pages"), archives)
    return read_archives(manifest, archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = scan_licences(table(spark, folder, "documents").select("doc_id", "text"))
    notices = F.transform("notices", lambda n: n["label"])
    score = F.when(F.size("notices") > 0, 1.0).when(F.size("places") > 0, 0.5).otherwise(0.0)
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("phrases", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat("phrases", notices))), ",").alias("labels"),
        score.alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text(table(spark, folder, "pages"))


def strong_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language of all documents."""
    return collocations(table(spark, folder, "documents"))


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Word-level tokens of all documents: their count, and digests of the ids and of the text decoded from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_words(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ("n_tokens", "ids_sha256", "decoded_sha256")).drop("text")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty best of all documents for every benchmark item, by weighted terms."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
