"""Jobs over the documents, pages and vectors of a folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm import bpe, main_text, mixing, near_duplicates, packing, personal_data, phrases, quality, repeated_passages, similar_vectors, token_counts, warc
from shardline.llm.tables import shared_folder, word_count, written

#: Records with a shorter payload are stored in full even where they repeat.
LEAST_REVISIT_BYTES = 100
#: Longest text, in tokens, that fits a training sample.
TOKEN_LIMIT = 512
#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048
#: Documents with fewer words, or a larger percentage of words in repeated runs, are unfit.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Distance from the core of its group, in medians, beyond which a document is an outlier.
MOST_DISTANCE = 50
#: Share of common five-word shingles from which two documents are near-copies.
LEAST_SIMILARITY = 0.85
#: Cosine from which two vectors are near-copies.
LEAST_COSINE = 0.9
#: The mix: weights dealt to the sources in turn, total size against the input, and the most repetition.
MIX_WEIGHTS, MIX_SHARE, MIX_MOST = (5, 2, 1), 1.5, 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page stored in web archives and read back: size, digest, and which page a repeated one refers to."""
    pages = table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    )
    path = shared_folder(spark)
    warc.write_archives(warc.first_copies(pages, LEAST_REVISIT_BYTES), path)
    records = warc.read_archives(spark, path, payloads=False).filter("kind = 'record'")
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens per document, and which documents exceed a training sample."""
    path = bpe.tokenizer_path(tokenizers, "byte_bpe_50k.json")
    counted = token_counts.count_tokens(table(spark, folder, "documents").select("doc_id", "text"), "text", path)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def judged_quality(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The named columns, statistics and verdict per document: too short, too repetitive, or an outlier of its language and source."""
    described = written(quality.text_statistics(docs, keep))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = quality.outlier_distance(described.withColumn("base_failed", failed), ["lang", "source"])
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MOST_DISTANCE))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training, with the statistics behind the verdict."""
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judged_quality(table(spark, folder, "documents"), ["doc_id", "lang", "source"]).select(base)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies each document belongs to; the first of each group is kept."""
    groups = near_duplicates.linked_groups(table(spark, folder, "documents"), LEAST_SIMILARITY)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages that an earlier document has, and a digest of the rest."""
    return repeated_passages.without_repeats(table(spark, folder, "documents")).drop("kept")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of the known formats, and all spans found."""
    found = personal_data.personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(personal_data.span_list(F.col("known")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix takes from each document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mixed(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with a size, and how often the mix takes each."""
    sizes = mixing.cyclic_weights(mixing.source_sizes(docs, "size", "source"), MIX_WEIGHTS)
    return mixing.repetitions(docs, mixing.source_targets(sizes, MIX_SHARE, MIX_MOST), "doc_id", "source")


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its tokens, and digests of the ids and of the decoded text."""
    path = bpe.tokenizer_path(tokenizers, "word_bpe_49k.json")
    encoded = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), "text", path)
    return bpe.decode_ids(encoded.drop("text"), "ids", path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many others each vector is close to, and the group that such links form; the first of each group is kept."""
    groups = similar_vectors.linked_vectors(table(spark, folder, "embeddings"), LEAST_COSINE)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts, notices and comments."""
    pages = main_text.extract_text(table(spark, folder, "pages"), "html")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to four words that hang together most, for each language."""
    return phrases.best_phrases(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document, cut if it is too long, lies in training sequences of equal length."""
    path = bpe.tokenizer_path(tokenizers, "byte_bpe_50k.json")
    pieces = packing.token_pieces(table(spark, folder, "documents").select("doc_id", "text"), "text", path, SEQUENCE_TOKENS, end=0)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(pieces, "length", SEQUENCE_TOKENS)
