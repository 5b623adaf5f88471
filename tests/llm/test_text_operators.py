"""Each operator against a brute-force version or the exact inverse, on small rows made up for the test."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shardline.llm import bpe, main_text, mixing, near_duplicates, personal_data, quality, repeated_passages, similar_vectors, token_counts, warc
from shardline.llm.blocks import page_blocks
from shardline.llm.graphs import components
from shardline.llm.tables import possibly_in, word_count
from shardline.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def random_texts(seed):
    """Texts with shared passages, near-copies, exact copies, odd white space, and empty and null rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé中", k=rng.randint(1, 4)))
    passage = [word() for _ in range(90)]
    texts = [None, "", "  \n", "one", "a b c", "a b c", "A b C"]
    for i in range(40):
        words = [word() for _ in range(rng.choice([3, 49, 50, 51, 120]))]
        if i % 3 == 0:
            cut = rng.randint(0, 40)
            words[5:5] = passage[cut : cut + rng.randint(45, 90)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    near = [word() for _ in range(150)]
    for _ in range(12):
        changed = list(near)
        changed[rng.randrange(150)] = word()
        texts.append(" ".join(changed))
    return texts + texts[10:14]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(random_texts(4))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def groups(nodes, links):
    root = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 330)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups({n for p in links for n in p}, links)
    assert {n: found.get(n, n) for n in want} == want


def test_possibly_in_keeps_every_listed_row(spark):
    ids = spark.range(0, 3000, 7)
    kept = {r.id for r in possibly_in(spark.range(3000), "id", ids).collect()}
    assert set(range(0, 3000, 7)) <= kept and len(kept) < 1200


def test_repeated_passages(docs):
    texts = {i: WORD.findall(t) for i, t in texts_of(docs).items()}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][k : k + 50]), i)
    removed = 0
    for row in repeated_passages.without_repeats(docs).collect():
        words = texts[row.doc_id]
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < row.doc_id for j in range(50)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        removed += bool(gone)
    assert removed > 10


def test_passages_of_a_single_short_text():
    for n in range(61):
        text = " ".join(f"w{k}" for k in range(n))
        count, (_, windows, *_) = repeated_passages.paths(Words(pa.array([text])))
        assert len(count) == 1 and count[0] == len(windows) and windows.sum() == max(n - 49, 0)


def removed_words(rows):
    """Words left of each row (id, text), by comparing every window with those of smaller ids."""
    windows = lambda words: [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
    split = [(i, WORD.findall(text)) for i, text in rows]
    first = {}
    for i, words in split:
        for window in windows(words):
            first[window] = min(first.get(window, i), i)
    gone = lambda i, words: {k + j for k, window in enumerate(windows(words)) if first[window] < i for j in range(50)}
    return Counter((i, len(words), " ".join(w for k, w in enumerate(words) if k not in gone(i, words))) for i, words in split)


def test_passages_under_repeated_ids_and_in_loops(spark):
    """Random texts of few words, in runs and loops, cut from each other, with ids that several texts share."""
    rng = random.Random(11)
    loop = lambda n, size: (rng.choices("abcdefghijkl", k=size) * n)[:n]
    pool = [loop(400, size) for size in (1, 2, 7, 60, 399, 399, 399)]
    rows = []
    for _ in range(90):
        parts = [rng.choice(pool) for _ in range(rng.randint(1, 3))]
        cuts = [rng.randint(0, 200) for _ in parts]
        rows.append((rng.randint(0, 40), " ".join(w for part, cut in zip(parts, cuts) for w in part[cut : cut + rng.choice([30, 60, 150])])))
    rows += rows[:5]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    want = removed_words(rows)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert Counter((r.doc_id, r.n_words, r.kept_sha256) for r in found) == Counter({(i, n, digest(t)): c for (i, n, t), c in want.items()})
    assert sum(r.n_removed > 0 for r in found) > 40 and sum(r.n_removed == 0 for r in found) > 5


def test_words_with_equal_hashes_stay_apart(spark):
    """Two words whose letters follow a pattern that sums of powers modulo 2**64 cannot tell apart."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    words = Words(pa.array([one, other]))
    assert words.hashes[0] == words.hashes[1] and len(set(words.placed_hashes().tolist())) == 2
    rest = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*rest[:30], word, *rest[30:]])) for i, word in enumerate([one, other, one])]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 0, 1: 0, 2: 61}


def test_long_passages_are_one_span(spark):
    """A passage of 5000 words that three texts share is compared as a whole, not path by path."""
    passage = " ".join(f"p{i}" for i in range(5000))
    rows = [(i, " ".join(f"{i}x{k}" for k in range(60)) + f" {passage}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("mark", F.xxhash64("text"))
    spans = repeated_passages.repeated_windows(docs, repeated_passages.describe(docs)).where("digest is not null").collect()
    assert max(s.windows for s in spans) > 4800 and len(spans) < 10


def test_passages_of_a_table_with_one_short_text(spark):
    row = repeated_passages.without_repeats(spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")).first()
    assert (row.n_words, row.n_removed, row.kept_sha256) == (10, 0, hashlib.sha256(b"a b c d e f g h i j").hexdigest())


def test_near_duplicates(docs):
    sets = {}
    for i, t in texts_of(docs).items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    similar = lambda a, b: bool(a) and 100 * len(a & b) >= 85 * len(a | b)
    want = groups(sets, [(a, b) for a, b in itertools.combinations(sets, 2) if similar(sets[a], sets[b])])
    rows = near_duplicates.linked_groups(docs, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_corpus_drops_near_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(45)]
    texts = {1: words, 2: words[:-4] + ["x"] * 4, 3: words[:-6] + ["y"] * 6}  # 37 of 45 and 35 of 47 shingles in common with the first
    docs = spark.createDataFrame([(i, " ".join(w), "en", "a", 0) for i, w in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


@pytest.mark.parametrize(("least", "n_words"), [(0.85, 10), (0.8, 8)])
def test_short_texts_link_with_one_more_word(spark, least, n_words):
    rows = []
    for i in range(0, 300, 3):
        text = " ".join(f"w{i}x{k}" for k in range(n_words))
        rows += [(i, text), (i + 1, f"{text} more"), (i + 2, f"more {text}")]
    found = near_duplicates.linked_groups(spark.createDataFrame(rows, "doc_id long, text string"), least).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 3 for i, _ in rows}


@pytest.mark.parametrize("least", [0.8, 0.85])
def test_bands_join_pairs_at_the_threshold(least):
    rng, shared = np.random.default_rng(8), round(400 * least)
    missed = 0
    for _ in range(3000):
        hashes = rng.integers(0, 1 << 63, 400, np.uint64) * np.uint64(2)
        half = (400 + shared) // 2
        pair = [np.sort(hashes[:half]), np.sort(np.r_[hashes[:shared], hashes[half:]])]
        a, b = near_duplicates.band_keys(near_duplicates.registers(pair, near_duplicates.sketch_buckets(least)))
        missed += not (a == b).any()
    assert missed <= 1


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) if i % 4 else np.ones(8) + rng.normal(size=8) / 4).tolist()) for i in range(200)]
    rows += [(200, rows[0][1]), (201, None), (202, [0.0] * 8), (203, [float("nan")] * 8), (204, [1.0, 2.0])]
    usable = {i: np.array(v) for i, v in rows if i < 201}
    close = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if close(usable[a], usable[b])]
    counts, want = Counter(n for p in links for n in p), groups(range(205), links)
    found = similar_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.9).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (counts[i], want[i]) for i in range(205)}


def test_vectors_are_stored_once_and_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "CELL_VECTORS", 20)
    monkeypatch.setattr(similar_vectors, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 6))
    vectors = (centres[np.arange(300) % 9] + rng.normal(size=(300, 6)) / 3).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    classes = similar_vectors.usable_vectors(df).select("same", F.col("vec_id").alias("first"), F.lit(1).cast("long").alias("n"), "vector")
    pivots = similar_vectors.pick_pivots(similar_vectors.usable_vectors(df), "<f4")
    stored = similar_vectors.blocks(similar_vectors.with_cells(classes, pivots, "<f4"), "<f4").collect()
    assert len(pivots[24]) > 1 and max(len(r.ids) for r in stored) <= 16
    assert sorted(i for r in stored for i in r.ids) == list(range(300))
    unit = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    links = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1)).tolist()
    counts, want = Counter(n for p in links for n in p), groups(range(300), links)
    found = similar_vectors.linked_vectors(df, 0.9).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (counts[i], want[i]) for i in range(300)}


def test_ids_and_texts_are_handed_on_in_small_parts():
    path = bpe.tokenizer_path(None, "word_bpe_49k.json")
    texts = pa.array([f"text {i}" for i in range(1000)])
    ids = list(bpe.encoded(iter([texts]), path))
    decoded = list(bpe.decoded(iter([pa.concat_arrays(ids)]), path))
    assert max(map(len, ids + decoded)) <= bpe.BATCH_TEXTS
    assert sum(map(len, ids)) == sum(map(len, decoded)) == 1000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_match_the_library(spark, name):
    path = bpe.tokenizer_path(None, name)
    library, rng = Tokenizer.from_file(path), random.Random(1)
    parts = ["a", "The", "'s", " ", "   ", "\n", "é", "É", "Σ", "İ", "中", "½", "!", "<|endoftext|>", "aaaa", "\x1c", " \n "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(500)] + [None, "x" * 5000]
    blob = "".join(rng.choices("abcdefghijklmnopQRST", k=300_000))
    texts += [blob, f"a {blob[:2000]}é. b {blob[:1001]} {blob[:1000]} c{blob[5:3000]}'s"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    if name.startswith("byte"):
        assert [r.n_tokens for r in token_counts.count_tokens(df, "text", path).collect()] == list(map(len, want))
    else:
        rows = bpe.decode_ids(bpe.encode_texts(df, "text", path), "ids", path).collect()
        assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
        assert [r.decoded for r in rows] == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_source_mix(spark):
    rows = [(i, "w " * (i % 40 + 1), None if i % 5 == 0 else f"s{i % 5}") for i in range(2000)]
    sized = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", word_count("text"))
    sizes = mixing.cyclic_weights(mixing.source_sizes(sized, "size", "source"), (5, 2, 1))
    mixed = mixing.repetitions(sized, mixing.source_targets(sizes, 1.5, 2), "doc_id", "source")
    by_source = mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"))
    found = by_source.collect()
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert all(r.target <= 2 * r["size"] + 1e-6 and abs(r.taken - r.target) < 0.15 * r.target for r in found)
    assert mixing.repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_archives_survive_damage(spark, tmp_path):
    page = "<p>" + "x" * 200
    rows = [(5, "u", page), (2, None, page), (9, "v", "short"), (7, "v", "short"), (8, "w", None)]
    pages = spark.createDataFrame(rows, "record_id long, target_uri string, html string").withColumn("payload", F.col("html").cast("binary"))
    warc.write_archives(warc.first_copies(pages, 100).coalesce(1), str(tmp_path / "a"))
    read = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in read.items()} == {5: ("revisit", 2), 2: ("response", None), 9: ("response", None), 7: ("response", None), 8: ("response", None)}
    assert all(r.payload_digest == hashlib.sha256((h or "").encode()).hexdigest() for i, _, h in rows for r in [read[i]])
    # Deliberately corrupted: bytes inside the second of three records are overwritten.
    for pack in (warc.gzip_member, bytes):
        parts = [pack(warc.record_bytes(i, "u", f"page {i}".encode() * 20, None)) for i in range(3)]
        parts[1] = parts[1][:40] + b"\0" * 30 + parts[1][70:]
        found = list(warc.salvage(b"junk" + b"".join(parts)))
        assert [(r["kind"], r.get("record_id")) for r in found] == [("gap", None), ("record", 0), ("gap", None), ("record", 2)]
        assert found[2]["length"] == len(parts[1])


def test_quality_statistics_and_outliers(spark):
    rng = random.Random(5)
    good = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(80)) for _ in range(300)]
    rows = [(i, t, "en") for i, t in enumerate(good)] + [(900, good[0].replace(" ", "### "), "en"), (901, None, None), (902, "l x\nl x\n\nl x", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.outlier_distance(quality.text_statistics(docs, ["doc_id", "lang"]), ["lang"]).collect()}
    assert len(found) == len(rows) and found[900].distance > 50 and max(found[i].distance for i in range(300)) < 50
    assert (found[902].n_words, found[902].n_dup_lines, found[902].n_repeat_words, found[901].n_words) == (6, 2, 6, 0)


def test_small_languages_are_judged_by_their_own_kind(spark):
    """Regular documents stay whatever their language's share; junk goes even from small sources."""
    rng = random.Random(6)
    alphabets = {"en": ("abcdefgh", 600), "ru": ("абвгдежз", 60), "zh": ("的一是不了人我在", 60), "xx": ("klmn", 3)}
    rows = []
    for lang, (letters, n) in alphabets.items():
        for i in range(n):
            size = (1, 3) if lang == "zh" else (2, 9)
            words = ["".join(rng.choices(letters, k=rng.randint(*size))) for _ in range(80)]
            text = " ".join(w.capitalize() + "." if k % 9 == 0 else w for k, w in enumerate(words))
            rows.append((len(rows), text, lang, f"s{i % 7}", False))
    for lang in ("en", "ru", "zh"):
        rows += [(len(rows) + k, "$$ ## ~A%B& || " * 40, lang, "s1", True) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")
    found = quality.outlier_distance(quality.text_statistics(docs, ["doc_id", "lang", "source", "junk"]), ["lang", "source"]).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if r.distance > 50} == {r.doc_id for r in found if r.junk}


def test_personal_data(spark):
    """The numbers and addresses are made up."""
    known = [(i, f"please call Tel.: +49 30 {1234500 + i} now") for i in range(30)]
    more = [(100, "or Tel.: 030-1234567 ok"), (101, "a@b.cd 1.2.3.4 1.2.3.999; 4111111111111111; 4111111111111112"), (102, None)]
    docs = spark.createDataFrame(known + more, "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert spans[100] == [("phone", 9, 20)] and spans[102] == []
    assert spans[101] == [("email", 0, 6), ("ip", 7, 14), ("card", 26, 42)]
    masked = {r.doc_id: r.text for r in personal_data.mask_texts(docs).collect()}
    assert masked[100] == "or Tel.: [PHONE] ok" and masked[3] == "please call Tel.: [PHONE] now" and masked[102] is None


def test_masks_stay_with_their_row(spark):
    """Rows that share an id, or have none, are masked by their own text. The numbers are made up."""
    known = [(i, f"please call Tel.: +49 30 {1234500 + i} now") for i in range(30)]
    odd = {(100, "or Tel.: 030-1234567 ok"): "or Tel.: [PHONE] ok", (100, "an entirely different text of some length"): None,
           (None, "so Tel.: 030-7654321"): "so Tel.: [PHONE]", (None, "nothing to hide in this one"): None, (None, None): None}
    docs = spark.createDataFrame([*known, *odd, *odd], "doc_id long, text string")
    got = Counter((r.doc_id, r.text) for r in personal_data.mask_texts(docs).where("doc_id is null or doc_id >= 100").collect())
    assert got == {(i, masked or text): 2 for (i, text), masked in odd.items()}


def test_main_text_on_held_out_pages():
    model, rng, right, total = main_text.trained_model(), random.Random(77), 0, 0
    for _ in range(200):
        blocks, labels = main_text.labelled_blocks(rng)
        right += sum(a == bool(b) for a, b in zip(main_text.best_labels(blocks, model), labels, strict=True))
        total += len(labels)
    assert right / total > 0.98
    assert main_text.main_text("", model) == main_text.main_text("<script>x</script>", model) == ""
    assert main_text.main_text("<nav><a>Home</a></nav><article><h1>A &amp; b</h1><p>Some  long\ntext, here.<p>More.</article>", model) == "A & b\nSome long text, here.\nMore."


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.linked_groups(none, 0.85).count() == repeated_passages.without_repeats(none).count() == 0
    assert personal_data.personal_data(none).count() == 0
    assert quality.outlier_distance(quality.text_statistics(none, ["lang"]), ["lang"]).count() == 0


def test_address_with_control_characters_comes_back():
    record = warc.record_bytes(1, "http://a/\x0b\x01\x7f", b"x", None)
    assert [(r["kind"], r["target_uri"]) for r in warc.salvage(record)] == [("record", "http://a/%0B%01%7F")]


def test_text_after_self_closed_and_unclosed_drawings():
    assert [b.text for b in page_blocks('<p>A<svg width="1"/>B</p><svg><path>x<p>C')] == ["AB", "C"]
