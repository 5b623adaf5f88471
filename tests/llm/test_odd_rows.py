"""Null ids, repeated rows, repeated ids, very long texts and columns with clashing names, on rows made up for the test."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shardline.llm import bpe, main_text, mixing, near_duplicates, personal_data, quality, repeated_passages, similar_vectors, token_counts, warc
from shardline.llm.tables import word_count

#: Names that the operators use for columns of their own.
CLASHING = ["n_words", "n_tokens", "ids", "decoded", "learned", "known", "spans", "size", "source_size", "target", "copies", "weight",
            "component", "component_id", "bands", "paths", "group", "vector", "distance", "centre", "scale", "precision", "kept", "n", "first"]

LONG = " ".join(f"word{i}" for i in range(120_000))


@pytest.fixture(scope="module")
def odd(spark):
    text = " ".join(f"w{i}" for i in range(80)) + " mail to ann@example.org"
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (2, text, None, None), (3, None, None, None), (None, text, "en", "a"),
            (None, None, None, None), (4, "", "en", "b"), (5, "other text", "en", "b"), (5, text, "de", "b"), (6, LONG, "en", "a"), (7, LONG, "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({name: F.lit("clash") for name in CLASHING})


def ids(df, name="doc_id"):
    return Counter(r[0] for r in df.select(name).collect())


def test_every_row_gets_one_result(odd):
    want = ids(odd)
    path = bpe.tokenizer_path(None, "byte_bpe_50k.json")
    results = {
        "passages": repeated_passages.without_repeats(odd),
        "near copies": near_duplicates.linked_groups(odd, 0.85),
        "personal data": personal_data.personal_data(odd),
        "masked": personal_data.mask_texts(odd),
        "statistics": quality.outlier_distance(quality.text_statistics(odd, ["doc_id", "lang", "source"]), ["lang", "source"]),
        "token counts": token_counts.count_tokens(odd, "text", path),
        "token ids": bpe.decode_ids(bpe.encode_texts(odd, "text", path), "ids", path),
    }
    assert {name: ids(df) for name, df in results.items()} == dict.fromkeys(results, want)


def test_copies_and_long_texts(odd):
    groups = {(r.doc_id, r.n_shingles): r.component_id for r in near_duplicates.linked_groups(odd, 0.85).collect()}
    assert groups[2, 79] == 1 and groups[7, 119_996] == 6 and groups[4, 0] == 4 and groups[3, 0] == 3
    removed = {(r.doc_id, r.n_words): r.n_removed for r in repeated_passages.without_repeats(odd.where("doc_id <> 5")).collect()}
    assert removed == {(1, 83): 0, (2, 83): 83, (3, 0): 0, (4, 0): 0, (6, 120_000): 0, (7, 120_000): 120_000}


def test_mix_with_clashing_columns(odd):
    sized = odd.withColumn("size", word_count("text"))
    sizes = mixing.cyclic_weights(mixing.source_sizes(sized, "size", "source"), (5, 2, 1))
    mixed = mixing.repetitions(sized, mixing.source_targets(sizes, 1.5, 2), "doc_id", "source")
    assert ids(mixed) == ids(odd)
    assert all(0 <= r.copies <= 2 for r in mixed.select("copies").collect())


def test_vectors_with_repeated_and_null_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.1]), (None, [1.0, 0.0]), (None, None), (3, []), (4, [None, 1.0]), (5, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({c: F.lit("clash") for c in CLASHING})
    found = similar_vectors.linked_vectors(vectors, 0.9)
    assert ids(found, "vec_id") == ids(vectors, "vec_id")
    assert {r.vec_id: r.component_id for r in found.where("vec_id is not null").collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}


def test_pages_with_clashing_columns_and_archives_with_null_ids(spark, tmp_path):
    page = "<p>" + "Some words of a page, again and again. " * 9
    pages = spark.createDataFrame([(1, page), (1, page), (None, page), (2, None), (3, "")], "page_id long, html string")
    found = main_text.extract_text(pages.withColumn("text", F.lit("clash")), "html").select("page_id", "text").collect()
    assert Counter(r.page_id for r in found) == ids(pages, "page_id") and {r.text for r in found if r.page_id in (2, 3)} == {""}
    payloads = pages.select(F.col("page_id").alias("record_id"), F.lit(None).cast("string").alias("target_uri"),
                            F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    warc.write_archives(warc.first_copies(payloads, 100), str(tmp_path / "a"))
    read = warc.read_archives(spark, str(tmp_path / "a")).where("kind = 'record'").collect()
    assert Counter(r.record_id for r in read) == ids(pages, "page_id")
    assert {r.payload_digest for r in read if r.record_id == 1} == {hashlib.sha256(page.encode()).hexdigest()}
