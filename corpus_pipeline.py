"""Turns raw documents into token ids for training, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the stage
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm import bpe, mixing, near_duplicates, personal_data
from shardline.llm.queries import judged_quality, mixed
from shardline.llm.tables import word_count, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Share of common five-word shingles from which only the first of two documents stays in the corpus.
LEAST_SIMILARITY = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike others of their language and source."""
    return judged_quality(docs, COLUMNS).filter("kept").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-copies."""
    groups = near_duplicates.linked_groups(docs, LEAST_SIMILARITY)
    dropped = written(groups.filter("component_id <> doc_id").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    text = personal_data.mask_texts(docs)
    return text.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until each source has its target size."""
    return mixing.repeated(mixed(docs.withColumn("size", word_count("text")))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode_texts(docs, "text", bpe.tokenizer_path(None, "word_bpe_49k.json"))
    return encoded.select("doc_id", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
