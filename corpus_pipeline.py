"""From raw documents to training tokens: quality filter, near-duplicate removal, source mix, encoding.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``.  Each stage is written
to the shared checkpoint folder and read again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm import bpe
from driftline.llm.minhash import Similarity, near_duplicates
from driftline.llm.mixing import mixed
from driftline.llm.quality import score_quality
from driftline.llm.queries import GOOD, learned_quality, ranks_file, table
from driftline.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learned from the labels in ``folder``, does not reject."""
    return score_quality(docs, learned_quality(spark, folder)).where(F.col("quality_score") >= GOOD).drop("quality_score")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group (five-word shingles, 80 %): the one with the smallest id.

    A document without an id can't be told from others and stays.  Rows that repeat both id and
    text become one.
    """
    dropped = near_duplicates(docs, like=Similarity()).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The 5:2:1 mix of the sources; a document taken for several epochs comes several times."""
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies")))
    return mixed(docs).where("mix_copies > 0").withColumn("mix_copy", copies).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in place of its text, with the size of the text decoded from them."""
    return bpe.encode_texts(docs, ranks_file(), kinds=("token_ids", "n_tokens", "n_bytes")).drop("text")


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_copies),
    ("source_mix", source_mix),
    ("encode", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the encoded corpus."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
