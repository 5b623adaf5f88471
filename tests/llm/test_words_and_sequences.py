"""Phrases, spelling variants and packed sequences against brute-force versions, on small rows made up for the test."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shardline.llm import packing, phrases, spelling
from shardline.llm.bpe import tokenizer_path

CLASHING = ["prefix", "next", "phrase", "word", "id", "root", "form", "piece", "start", "length", "offset", "sequence_id", "_n", "n"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(5)
    words = ["the", "The", "red", "fox", "colour", "color", "Colours", "naïve", "naive", "aabbaa", "aabaa", "été", "straße", "a b", "中"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "; "]
    chance = rng.dirichlet(np.ones(len(words)))
    texts = ["".join(w + m for w, m in zip(rng.choice(words, n, p=chance), rng.choice(marks, n), strict=True)) for n in rng.integers(0, 80, 150)]
    texts += [None, "", " \n ", "New York city hall " * 40, "new york! " * 3000, "x" * 70_000, *["q" * 3000] * 5, *["q" * 2999 + "r"] * 30]
    rows = [(i // 2 if i % 9 else None, t, [None, "en", "fr", "", "und"][i % 5]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({c: F.lit("clash") for c in CLASHING})


def phrases_by_hand(rows, least, top):
    counts, total = Counter(), Counter()
    for r in rows:
        lang = "und" if r.lang is None else r.lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(r.text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = lambda p: {(p[0], *p[i:j]) for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)} - {p}
    dropped = {q for p, a in found.items() for q in inside(p) if 100 * a >= 80 * found[q]}
    best = defaultdict(list)
    for p in found.keys() - dropped:
        parts = [(counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
        score, _, (l, r) = min((2_000_000 * found[p] // sum(part), k, part) for k, part in enumerate(parts))
        best[p[0]].append((-score, -found[p], " ".join(p[1:]).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for lang, ps in best.items() for i, (s, a, p, l, r) in enumerate(sorted(ps)[:top])}


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases(docs, top):
    want = phrases_by_hand(docs.collect(), 10, top)
    assert len(want) > 20 and set(map(tuple, phrases.best_phrases(docs, least=10, top=top).collect())) == want


def test_stripes_count_what_follows_a_prefix():
    full_table = [np.full(1, ~np.uint64(0))]
    counted = phrases.Stripes("en", 2, full_table)
    counted.add([b"a b A", b"b a, b"])
    counted.add([b"a c"])
    found = {}
    for row in counted.rows().to_pylist():
        for prefix, after, n in zip(row["prefix"].split("\n"), row["next"].split("\n"), row["n"], strict=True):
            assert after not in found.setdefault(prefix, {})
            found[prefix][after] = n
    assert found == {"a": {"b": 1, "c": 1}, "b": {"a": 2}}


def spelling_by_hand(rows):
    counts = Counter(w for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", lowered(r.text or "")) if len(w) >= 6)
    n = {w: c for w, c in counts.items() if c >= 5}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]

    close = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in close.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n[w], len(close[w]), form.get(w), n[form[w]] if w in form else None, root(w)) for w in n}


def test_spelling_variants(docs, spark):
    more = ["danner " * 200 + "banner " * 30 + "banners " * 5 + "banana " * 6 + "bananna " * 30 + "bannana " * 30 + "llamas " * 9 + "lamass " * 9 + "lllamas " * 50]
    rows = docs.select("text").unionByName(spark.createDataFrame([(t,) for t in more], "text string"))
    want = spelling_by_hand(rows.collect())
    found = spelling.spelling_variants(rows).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)
    assert {r.word: r.root for r in found}["banners"] == "danner" and any(len(r.word) == 3000 and r.form for r in found)


def test_packed_sequences(docs):
    path = tokenizer_path(None, "byte_bpe_50k.json")
    library, size = Tokenizer.from_file(path), 64
    pieces = packing.token_pieces(docs.select("doc_id", "text", *set(CLASHING) - {"start", "piece", "length"}), "text", path, size, end=0)
    placed = packing.packed(pieces, "length", size).cache()
    whole = Counter()
    for r in docs.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        cuts = range(len(ids), 0, -size)
        for i, at in enumerate(reversed(cuts)):
            start = max(at - size, 0)
            whole[r.doc_id, i, start, at - start, zlib.crc32(np.array(ids[start:at], "<u4").tobytes())] += 1
    rows = placed.collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in rows) == whole
    together = defaultdict(list)
    for r in rows:
        together[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    for parts in together.values():
        parts.sort()
        assert [o for o, _, _ in parts] == np.cumsum([0] + [n for _, n, _ in parts])[:-1].tolist() and sum(n for _, n, _ in parts) <= size
    assert len(together) <= 1.01 * sum(r.length for r in rows) / size + 1
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(placed).collect()}
    assert joined == {i: b"".join(ids for _, _, ids in parts) for i, parts in together.items()}


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_places_every_piece(seed):
    rng = np.random.default_rng(seed)
    histogram = (rng.integers(0, 2000, 101) * (rng.random(101) < (1, 0.5, 0.05, 0)[seed])).astype(np.int64)
    histogram[0] = 0
    patterns = packing.few_patterns(100)
    assert (patterns.sum(1) == 100).all()
    used = np.bincount(patterns.ravel(), np.repeat(packing.repeat_counts(patterns, histogram), patterns.shape[1]), 101)[1:]
    assert (used <= histogram[1:]).all() and (seed or used.sum() > 0.5 * histogram.sum())
    plan = packing.packing_plan(histogram)
    assert set(plan[:, 0].tolist()) == set(np.flatnonzero(histogram).tolist())


def test_empty_tables(docs):
    none = docs.limit(0)
    assert phrases.best_phrases(none).count() == spelling.spelling_variants(none).count() == 0
    pieces = packing.token_pieces(none.select("doc_id", "text"), "text", tokenizer_path(None, "byte_bpe_50k.json"), 64, 0)
    assert packing.packed(pieces, "length", 64).count() == 0
